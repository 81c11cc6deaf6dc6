"""Apply a numeric function to each group of a DataFrame."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size.

    The result is cast to ``schema`` because Spark passes timestamps in the session time zone
    but requires the returned ones to be in UTC.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())
    return df.groupBy(*keys).applyInArrow(
        lambda group: func(group).cast(arrow_schema), schema.toNullable()
    )
