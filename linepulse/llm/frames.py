"""Skew-resistant joins and prefix sums, implemented with the DataFrame API only."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from linepulse.operators.blocks import min_block_rows
from linepulse.storage import materialize

MAX_BROADCAST_SETTING = "spark.linepulse.llm.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 4 * 2**20
_BITMAP_WORDS = 2**18
_SAMPLES_PER_BLOCK = 24
_HOT_KEYS_PER_TASK = 4


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null document key that sorts by id, with null ids last."""
    return struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized ``lookup_df`` with few rows per key.

    ``how`` is ``inner``, ``semi`` or ``left``. The lookup table is broadcast if its estimated size
    is small enough. Otherwise hot keys are salted, and only their lookup rows are replicated.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    if how != "left":
        df, _ = split_by_key_bitmap(df, lookup_df, key)
    salt = temp_column_name("salt")
    hot_keys = broadcast(_hot_keys(df, key, salt))
    num_salts = coalesce(salt, lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        salt, spark_partition_id() % num_salts
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(salt, all_salts)
    return salted_df.join(replicated_df, [key, salt], how).drop(salt)


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    The keys are hashed into a fixed-size broadcast bitmap (a single-hash Bloom filter). The false
    positive rate grows as the bitmap fills, but there are no false negatives.
    """
    word_col = temp_column_name("word")
    bits_col = temp_column_name("bits")
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)))
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined = df.join(broadcast(bitmap), word_index == col(word_col), "left")
    hit = coalesce(col(bits_col).bitwiseAND(bit_mask) != 0, lit(False))
    return joined.where(hit).drop(word_col, bits_col), joined.where(~hit).drop(
        word_col, bits_col
    )


def prefiltered_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a wide ``df`` to a materialized lookup; most unmatched rows skip the shuffle."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    hits, misses = split_by_key_bitmap(df, lookup_df, key)
    return skew_join(hits, lookup_df, key, "left").unionByName(
        misses, allowMissingColumns=True
    )


def bounded_sample(df: DataFrame, size: int, row_hash: Column) -> DataFrame:
    """Sample up to ``size`` rows of a materialized ``df`` by lowest 64-bit ``row_hash``.

    Prefilters to about twice ``size`` rows; otherwise every task would emit ``size`` rows.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def with_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    id_column: str,
    keys: Sequence[str] = (),
    tier: Column | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` per ``keys`` group. Scans ``df`` twice.

    Rows are ordered by the low-cardinality ``tier``, then pseudorandomly by the unique
    ``id_column``. Each group is summed in blocks, and only the block totals go to a single task.
    """
    block = temp_column_name("block")
    base = temp_column_name("base")
    num_buckets = shuffle_partitions(df)
    bucket = pmod(xxhash64(id_column, lit(name)), lit(num_buckets))
    df = df.withColumn(block, bucket if tier is None else tier * num_buckets + bucket)

    def exclusive_sum(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    block_offsets = (
        df.groupBy(*keys, block)
        .agg(F.sum(weight).alias(base))
        .withColumn(
            base, exclusive_sum(col(base), Window.partitionBy(*keys).orderBy(block))
        )
    )
    local_sum = exclusive_sum(
        weight, Window.partitionBy(*keys, block).orderBy(id_column)
    )
    joined = df.join(block_offsets, [*keys, block])
    return joined.withColumn(name, col(base) + local_sum).drop(block, base)


def _is_broadcastable(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(_MAX_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(_bytes(struct("*"), df.schema))).first()[0] or 0) <= max_bytes


def _bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(data_type, StructType):
        size = sum(_bytes(value[field.name], field.dataType) for field in data_type) + 8
    elif isinstance(data_type, ArrayType):
        overhead = lit(16).cast("long")
        size = aggregate(
            value, overhead, lambda acc, x: acc + _bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, StringType | BinaryType):
        size = octet_length(value)
    else:
        size = lit(0)
    return coalesce(size, lit(0)).cast("long") + 8


def _hot_keys(df: DataFrame, key: str, salts: str) -> DataFrame:
    """Return the keys with more than one block of rows, and the number of salts for each.

    Counts are estimated from a sample, which affects only partitioning, not results. The number of
    keys is capped relative to the task count: any further key is a small part of one task's load.
    """
    block_rows = min_block_rows(df)
    num_tasks = shuffle_partitions(df)
    samples_per_block = min(block_rows, _SAMPLES_PER_BLOCK)
    sample = df.select(key).sample(samples_per_block / block_rows, seed=0)
    sizes = sample.groupBy(key).agg(ceil(count("*") / samples_per_block).alias(salts))
    top = (
        sizes.where(col(salts) > 1)
        .orderBy(desc(salts))
        .limit(_HOT_KEYS_PER_TASK * num_tasks)
    )
    return materialize(
        top.withColumn(salts, least(salts, lit(num_tasks)).cast("int")), "hot"
    )
