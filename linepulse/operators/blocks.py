"""Range-partition ordered rows into contiguous blocks of roughly equal size.

Split points are sampled, as in Spark's own range partitioning. They only affect how work is
distributed: every row is assigned to exactly one block, whichever split points are chosen.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, least, lit, sort_array, when

from linepulse.storage import Folder

SPLIT_POINTS = "_cuts"
SLICE = "slice"

MIN_BLOCK_ROWS_SETTING = "spark.linepulse.minBlockRows"
_MIN_BLOCK_ROWS = 50_000
_BLOCKS_PER_TASK = 6
_SAMPLES_PER_BLOCK = 24


def min_block_rows(df: DataFrame) -> int:
    """Return the row count below which splitting a key is not worth the overhead."""
    return int(df.sparkSession.conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> pa.Table | None:
    """Return keys larger than one block with their sorted ``SPLIT_POINTS``, or None if none exist.

    A block is a fixed fraction of an average shuffle task. The number of split points, and hence
    all per-block state, is therefore bounded by ``spark.sql.shuffle.partitions`` and does not
    grow with the data. The input is scanned once.
    """
    min_rows = min_block_rows(df)
    stride = min(min_rows, _SAMPLES_PER_BLOCK)
    max_blocks = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _BLOCKS_PER_TASK
    )
    sample = (
        df.select(*keys, sort_key.alias(SPLIT_POINTS))
        .sample(stride / min_rows, seed=0)
        .persist()
    )
    try:
        sample_count = sample.count()
        if sample_count <= stride:
            return None
        capped_sample = sample.sample(
            min(1.0, max_blocks * stride / sample_count), seed=1 << 32
        )
        hot_keys = _sample_split_points(capped_sample, keys, stride).toArrow()
    finally:
        sample.unpersist()
    return hot_keys if hot_keys.num_rows else None


def find_split_points(df: DataFrame, sort_key: Column, size: int) -> pa.Table:
    """Return at most one row of global ``SPLIT_POINTS`` for blocks of about ``size`` rows."""
    stride = min(size, _SAMPLES_PER_BLOCK)
    sample = df.select(sort_key.alias(SPLIT_POINTS)).sample(stride / size, seed=0)
    return _sample_split_points(sample, [], stride).toArrow()


def _sample_split_points(
    sample: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    sorted_values = sort_array(collect_list(SPLIT_POINTS))
    split_points = F.filter(
        sorted_values, lambda _, index: (index > 0) & (index % stride == 0)
    )
    return (
        sample.groupBy(*keys)
        .agg(split_points.alias(SPLIT_POINTS))
        .where(F.size(SPLIT_POINTS) > 0)
    )


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    split_points: Column,
    sort_key: Column,
    max_splits: int,
) -> DataFrame:
    """Add the bucket index: the number of sorted ``split_points`` <= ``sort_key``, or 0 if none.

    The binary search is unrolled into one projection per bit, so it stays in whole-stage codegen.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        step = 1 << bit
        in_upper_half = get(split_points, col(output_col) + (step - 1)) <= sort_key
        df = df.withColumn(
            output_col, col(output_col) + when(in_upper_half, step).otherwise(0)
        )
    return df


def write_slices(
    df: DataFrame,
    sort_key: Column,
    split_points: DataFrame,
    num_slices: int,
    target: Folder,
    partition_cols: Sequence[str] = (),
) -> list[Folder]:
    """Write ``num_slices`` range partitions without a shuffle, using one row of ``SPLIT_POINTS``.

    Returns the slice folders in order. No folder is created for an empty slice.
    """
    bucketed = with_bucket_index(
        df, SLICE, split_points.scalar(), sort_key, num_slices - 1
    )
    target.write_new(
        bucketed.withColumn(SLICE, least(SLICE, lit(num_slices - 1))),
        SLICE,
        *partition_cols,
    )
    return [target / f"{SLICE}={index}" for index in range(num_slices)]
