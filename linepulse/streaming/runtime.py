"""Helpers for running streaming queries with exactly-once output."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linepulse.functions.instants import interval_text
from linepulse.operators.blocks import SPLIT_POINTS, find_split_points, write_slices
from linepulse.storage import Folder, materialize, scratch_folder, temporary_tables

BatchHandler = Callable[[DataFrame, str], None]
StartedQueries = StreamingQuery | Sequence[StreamingQuery]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and chunking settings for a streaming query.

    Attributes:
        checkpoint: A checkpoint directory on shared storage, used only by this query.
        every: The trigger interval. If None, the query processes all available input and stops,
            which suits scheduled runs; the next run resumes from the checkpoint.
        step_rows: Larger micro-batches are split into chunks of about this many rows. Chunks are
            processed in global stream order, so results are unaffected. None disables chunking.
            Change this only after a clean shutdown.
    """

    checkpoint: str
    every: timedelta | None = None
    step_rows: int | None = None

    def stage(self, name: str) -> StreamConfig:
        """Return the config for one pipeline stage, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def notes(self, spark: SparkSession) -> Folder:
        """Return the checkpoint subdirectory for application state that Spark does not manage."""
        return Folder(spark, self.checkpoint) / "linepulse"

    def saved_state(self, spark: SparkSession, **options: str) -> DataFrame | None:
        """Read the state store as of the last committed batch, or return None if there is none."""
        if not Folder(spark, self.checkpoint).count("commits/[0-9]*"):
            return None
        return (
            spark.read.format("statestore")
            .options(**options)
            .load(self.checkpoint)
            .select("value.*")
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: BatchHandler,
        mode: str = "append",
        order: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start calling ``handler`` with each micro-batch (or chunk, in ``order``) and its label.

        A failed batch is retried with the same label, which sinks use as an idempotency key. Labels
        increase monotonically and include a checkpoint ID, as batch IDs reset in a new checkpoint.
        """
        state_dir = self.notes(stream.sparkSession)
        checkpoint_id = state_dir.remember("identity", uuid.uuid4().hex[:12])

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"{name}-{checkpoint_id}-{batch_id:010d}"
            with temporary_tables():
                if order and self.step_rows:
                    _process_in_chunks(
                        batch, label, handler, order, self.step_rows, state_dir
                    )
                else:
                    handler(batch, label)

        return self._writer(stream).outputMode(mode).foreachBatch(process_batch).start()

    def append_to(self, stream: DataFrame, destination: str) -> StreamingQuery:
        """Start appending a stream to a Parquet table using Spark's built-in file sink."""
        return self._writer(stream).format("parquet").start(destination)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=interval_text(self.every))


def _process_in_chunks(
    batch: DataFrame,
    label: str,
    handler: BatchHandler,
    order: Sequence[str],
    chunk_size: int,
    state_dir: Folder,
) -> None:
    """Process a micro-batch in ordered chunks of about ``chunk_size`` rows.

    Split points and completion markers are checkpointed, so a retry resumes at the failed chunk.
    """
    batch = materialize(batch, "batch")
    if batch.count() <= chunk_size:
        handler(batch, label)
        return
    spark = batch.sparkSession
    sort_key = struct(*order)
    plan_dir = state_dir / "steps" / label
    plan_dir.fill_once(
        lambda staging: staging.write_new(
            spark.createDataFrame(find_split_points(batch, sort_key, chunk_size))
        )
    )
    split_points = spark.read.parquet(plan_dir.path)
    chunks_dir = scratch_folder(spark, "steps")
    num_chunks = 1 + sum(
        size for [size] in split_points.select(F.size(SPLIT_POINTS)).collect()
    )
    chunks = write_slices(batch, sort_key, split_points, num_chunks, chunks_dir)
    try:
        for index, chunk in enumerate(chunks):
            if not (done_marker := plan_dir / f"_done-{index}").exists():
                handler(chunk.read(batch.schema), f"{label}-{index:010d}")
                done_marker.create()
    finally:
        chunks_dir.remove()


def start_chain(
    query_factories: Iterable[Callable[[], StreamingQuery]], progress: StreamConfig
) -> list[StreamingQuery]:
    """Start a chain of dependent queries in order, stopping them all if one fails to start.

    With the ``availableNow`` trigger, each query finishes before the next starts, so a single run
    drains the whole pipeline.
    """
    queries = []
    with ExitStack() as cleanup:
        for start in query_factories:
            queries.append(start())
            cleanup.callback(queries[-1].stop)
            if progress.every is None:
                queries[-1].awaitTermination()
        cleanup.pop_all()
    return queries


@contextmanager
def running(started: StartedQueries) -> Iterator[Sequence[StreamingQuery]]:
    """Yield one or more started queries as a sequence, and stop them all on exit."""
    queries = [started] if isinstance(started, StreamingQuery) else started
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def run_replay(deliveries: Iterator[int], start: Callable[[], StartedQueries]) -> None:
    """Run a replay through a query or chain of queries, with one micro-batch per delivery.

    The queries are restarted after the first delivery, so checkpoint recovery problems surface
    early in the replay.
    """
    next(deliveries)
    for remaining in ((), deliveries):
        with running(start()) as (first_query, *downstream_queries):
            first_query.processAllAvailable()
            for _ in remaining:
                first_query.processAllAvailable()
            for query in downstream_queries:
                query.processAllAvailable()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while its outputs are written.

    The batch is fully evaluated first, so its state is committed even if a retry skips every write.
    """
    batch.persist()
    try:
        batch.write.format("noop").mode("append").save()
        yield batch
    finally:
        batch.unpersist()
