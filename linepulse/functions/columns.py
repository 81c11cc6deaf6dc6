"""General-purpose column helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this keeps NaN and can be pushed down."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Catalyst pushes a filter through a projection by inlining the projected expression.
    It cannot do so through a generator, so the expression is wrapped in a single-row ``explode``.
    """
    return df.select("*", explode(array(expression)).alias(name))
