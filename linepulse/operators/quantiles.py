"""Compute exact quantiles without collecting a group's values into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from linepulse.operators.scans import partition_aggregate, running_sum
from linepulse.operators.timeline import Timeline
from linepulse.storage import materialize


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, to aggregate with ``percentile`` or ``median``.

    ``count`` is the value's frequency, ``up_to`` is the cumulative count including that value,
    and ``of`` is the group size.
    """
    histogram = materialize(df.groupBy(*keys, value_col).count(), "histogram")
    timeline = Timeline.of(histogram, keys, [value_col])
    return timeline.annotate(
        up_to=running_sum("count"), of=partition_aggregate(F.sum, "count")
    ).result()


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative count reaches ``percent`` percent of the group."""
    return F.min(when(col("up_to") * 100 >= col("of") * percent, col(value_col)))


def median(value_col: str) -> Column:
    """Return the median, averaging the two middle values for an even-sized group."""
    upper_median = F.min(when(col("up_to") * 2 > col("of"), col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2
