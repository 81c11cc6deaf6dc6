"""Offset tracking for recurring jobs that process a topic incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One [partition, first applied offset, last applied offset] entry per partition.
OffsetRanges = list[list[int]]


def filter_unapplied(
    messages_df: DataFrame, applied_ranges: OffsetRanges | None
) -> DataFrame:
    """Return the messages outside ``applied_ranges``, using a predicate that can be pushed down."""
    if not applied_ranges:
        return messages_df
    known_partitions = ", ".join(str(partition) for partition, _, _ in applied_ranges)
    predicates = [
        f"msg_partition = {partition} AND (msg_offset < {first} OR msg_offset > {last})"
        for partition, first, last in applied_ranges
    ]
    return messages_df.where(
        " OR ".join([f"msg_partition NOT IN ({known_partitions})", *predicates])
    )


def extend_offset_ranges(
    applied_ranges: OffsetRanges | None, messages_df: DataFrame
) -> OffsetRanges:
    """Return ``applied_ranges`` extended to cover the stored messages in ``messages_df``.

    A bus never backfills a gap between two offsets, so one range per partition is enough.
    """
    new_ranges_df = messages_df.groupBy("msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    partition_bounds: dict[int, list[int]] = {}
    for partition, *offsets in [*(applied_ranges or []), *new_ranges_df.collect()]:
        partition_bounds.setdefault(partition, []).extend(offsets)
    return [
        [partition, min(bounds), max(bounds)]
        for partition, bounds in sorted(partition_bounds.items())
    ]
