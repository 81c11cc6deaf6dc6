"""Streaming deduplication using the anchor-based rule from ``operators.throttle``.

An anchor is the key and timestamp of an accepted row. Spark's state store would send all rows for
a key to one task and call Python once per key. Instead, each micro-batch is prepended with the
stored anchors for its keys and passed to the batch operator, which splits hot keys. Only the key,
time and ordering columns are shuffled.

Each batch writes only its own results, as a delta. Deltas are periodically compacted into an anchor
snapshot partitioned by key hash, so batches read few files and small batches read few partitions.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from linepulse.functions.instants import DAY, micros, shift
from linepulse.operators.throttle import ThrottleRule, apply_throttle
from linepulse.schemas import ARRIVAL_ORDER, INT, build_schema, select_fields
from linepulse.storage import Folder

_NUM_BUCKETS = 32
_LATEST = "_latest"

# A message resent by a producer retry has the same origin as the original.
REDELIVERY_RULE = ThrottleRule(("topic", "origin"), hold=30 * DAY, time="msg_time")


class StreamDeduplicator:
    """Deduplicates rows across the labelled micro-batches of one stream.

    Args:
        folder: The state directory for anchors, usually inside the checkpoint.
        rule: The rule that defines a duplicate.
        order: Non-null columns that uniquely identify a row and define the stream order.
        overdue_after: The allowed lateness. An anchor expires once only rows this far behind the
            stream's latest timestamp could duplicate it. By default anchors never expire.
        merge_every: The number of batches between compactions. Compaction also evicts expired
            anchors, so it runs sooner if stream time has advanced by a quarter of the anchor TTL.
    """

    def __init__(
        self,
        folder: Folder,
        rule: ThrottleRule,
        order: Sequence[str],
        overdue_after: timedelta | None = None,
        merge_every: int = 32,
    ):
        self.folder = folder
        self.rule = rule
        self.order = list(order)
        self.life = (
            None if overdue_after is None else overdue_after + rule.hold + rule.tick
        )
        self.merge_every = merge_every
        self._written: list[Folder] = []

    @contextmanager
    def kept(self, batch: DataFrame, label: str) -> Iterator[DataFrame]:
        """Yield the deduplicated batch, keeping the input cached until the context exits.

        Rows that the rule does not apply to pass through. Labels must increase monotonically,
        though the latest label may be retried and gives the same result.
        """
        batch.persist()
        try:
            candidates = batch.where(self.rule.applies).select(
                self.rule.columns(self.order)
            )
            stats = self._extent(candidates)
            if stats.buckets:
                duplicates = self._refused(candidates, label, stats)
                yield batch.join(duplicates, self.order, "left_anti").select(
                    batch.columns
                )
            else:
                yield batch
        finally:
            batch.unpersist()

    def anchors(self, schema: StructType) -> DataFrame | None:
        """Return all stored anchors (even superseded ones) with ``bucket``, or None if empty."""
        schema = select_fields(schema, *self.rule.keys, self.rule.time)
        snapshots, deltas = self._tables()
        dfs = [table.read(build_schema(schema, bucket=INT)) for table in snapshots]
        if paths := [
            partition.path
            for table in deltas
            for partition in table.glob("accepted=true")
        ]:
            accepted = self.folder.spark.read.schema(schema).parquet(*paths)
            dfs.append(accepted.select(*schema.names, self._bucket().alias("bucket")))
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def _refused(self, candidates: DataFrame, label: str, stats: Row) -> DataFrame:
        delta_dir = self.folder / f"verdicts-{label}"
        if not delta_dir.exists():
            self._merge_if_due(candidates.schema)
            combined = candidates.withColumn("is_new", lit(True))
            if (anchors := self.anchors(candidates.schema)) is not None:
                stored = self._of_keys(anchors, candidates, stats).withColumn(
                    "is_new", lit(False)
                )
                combined = combined.unionByName(stored, allowMissingColumns=True)
            # Stored anchors have no stream position, so time is the tiebreaker between them.
            order = list(dict.fromkeys(["is_new", *self.order, self.rule.time]))
            flagged = (
                apply_throttle(combined, self.rule, order)
                .where("is_new")
                .drop("is_new")
            )

            def write_results(staging: Folder) -> None:
                staging.write_new(flagged, "accepted")
                staging.remember(_LATEST, str(stats.latest))

            delta_dir.fill_once(write_results)
            self._written.append(delta_dir)
        return (delta_dir / "accepted=false").read(candidates.schema)

    def _of_keys(
        self, anchors: DataFrame, candidates: DataFrame, stats: Row
    ) -> DataFrame:
        """Return the anchors for the candidates' keys, pruning the scan by bucket and key range."""
        keys = list(self.rule.keys)
        range_filters = (col(key).between(*stats.ranges[key]) for key in keys)
        bucket_filter = expr(f"bucket IN ({', '.join(map(str, stats.buckets))})")
        pruned = anchors.where(reduce(and_, range_filters, bucket_filter)).drop(
            "bucket"
        )
        return pruned.join(candidates.select(keys).distinct(), keys, "left_semi")

    def _merge_if_due(self, schema: StructType) -> None:
        _, deltas = self._tables()
        if len(deltas) < self.merge_every and not self._has_aged(deltas):
            return
        time_col = self.rule.time
        stored = self.anchors(schema)
        if self.life is not None:
            stored = stored.where(
                shift(time_col, self.life) >= stored.agg(F.max(time_col)).scalar()
            )
        latest = stored.groupBy("bucket", *self.rule.keys).agg(
            F.max(time_col).alias(time_col)
        )
        latest = latest.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.rule.keys
        )
        snapshot_dir = self.folder / f"anchors-{_parse_batch_label(deltas[-1])}"
        snapshot_dir.fill_once(lambda staging: staging.write_new(latest, "bucket"))
        for superseded in self._written:
            superseded.remove()
        self._written = [snapshot_dir]

    def _has_aged(self, deltas: list[Folder]) -> bool:
        if self.life is None or len(deltas) < 2:
            return False
        first_us, last_us = (
            int(table.recall(_LATEST)) for table in (deltas[0], deltas[-1])
        )
        return 4 * (last_us - first_us) >= micros(self.life)

    def _tables(self) -> tuple[list[Folder], list[Folder]]:
        """Return the latest anchor snapshot, if any, and the deltas written after it."""
        snapshots = self.folder.glob("anchors-*")[-1:]
        snapshot_label = _parse_batch_label(snapshots[0]) if snapshots else ""
        return snapshots, [
            table
            for table in self.folder.glob("verdicts-*")
            if _parse_batch_label(table) > snapshot_label
        ]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.rule.keys), lit(_NUM_BUCKETS)).cast("int")

    def _extent(self, candidates: DataFrame) -> Row:
        key_ranges = (
            array(F.min(key), F.max(key)).alias(key) for key in self.rule.keys
        )
        return candidates.agg(
            collect_set(self._bucket()).alias("buckets"),
            struct(*key_ranges).alias("ranges"),
            F.max(unix_micros(self.rule.time)).alias("latest"),
        ).first()


def create_redelivery_deduplicator(state_dir: Folder) -> StreamDeduplicator:
    """Create a consumer-side deduplicator for redeliveries. Messages with no origin are kept."""
    return StreamDeduplicator(
        state_dir / "origins", REDELIVERY_RULE, ARRIVAL_ORDER, overdue_after=DAY
    )


def _parse_batch_label(table: Folder) -> str:
    return table.name.partition("-")[2]
