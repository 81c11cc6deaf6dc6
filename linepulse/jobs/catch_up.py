"""Publish the edge databases' backlog after an outage, in bounded steps that keep sites in sync.

Each run first reads the rows that earlier runs have not seen and saves them as a *plan*:
consecutive slices ordered by time across all sites. It then publishes one slice per step. Planned
slices are immutable, so an interrupted run can be resumed by rerunning it.
"""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros

from linepulse.functions.instants import require_instant
from linepulse.operators import edge_logs
from linepulse.operators.blocks import SPLIT_POINTS, SLICE, write_slices
from linepulse.operators.scans import running_sum
from linepulse.operators.timeline import Timeline
from linepulse.schemas import (
    EDGE_LOG,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
    select_fields,
)
from linepulse.sinks.files import generate_batch_label
from linepulse.sources import edge_databases
from linepulse.sources.bus import open_bus
from linepulse.storage import Folder, materialize, create_empty_df, temporary_tables

_PLANNED_ROW = build_schema(
    select_fields(
        EDGE_LOG, *(name for name in EDGE_LOG.names if name != "received_at")
    ),
    received_at=TIMESTAMP,
)
_REPORT = build_schema(
    source_file=STRING, sent_rows=LONG, pending_rows=LONG, problem=STRING
)
# Samples per `limit` rows of a file when choosing step boundaries; fills steps to 75% of the limit.
_SAMPLES_PER_LIMIT = 4


def catch_up(
    spark: SparkSession,
    source: str,
    destination: str,
    state: str,
    start: datetime | str,
    cutoff: datetime | str,
    limit: int = 1000,
    max_steps: int | None = None,
) -> DataFrame:
    """Publish each log row after ``start`` and up to ``cutoff`` once, in steps, oldest first.

    Args:
        source: The folder of edge databases.
        destination: The bus to publish to. Each message goes to the topic named in its row.
        state: The checkpoint folder for this time range.
        start: The exclusive lower bound of the time range.
        cutoff: The inclusive upper bound of the time range.
        limit: The maximum number of rows published per file in each step.
        max_steps: The maximum number of steps to publish. The rest are left for the next run.

    Returns:
        Sent and pending row counts per source file, with any read error in ``problem``.
        An unreadable file's position does not advance, so a later run sends its rows.
    """
    time_range = require_instant(start, "the start"), require_instant(
        cutoff, "the cutoff"
    )
    if limit < 1:
        raise ValueError("the limit must be at least one row")
    state_dir = Folder(spark, state)
    requested_range = " to ".join(str(time.astimezone(UTC)) for time in time_range)
    if (saved_range := state_dir.remember("range", requested_range)) != requested_range:
        raise ValueError(
            f"{state} holds the progress from {saved_range}; use another folder"
        )
    databases = edge_databases.DatabaseFolder(source)
    bus = open_bus(spark, destination)
    _plan_new_rows(state_dir, databases, time_range, limit)

    run_id = state_dir.remember("label", generate_batch_label("catch-up"))
    steps = _list_steps(state_dir)
    sent_markers = state_dir / "sent"
    pending_steps = islice(enumerate(steps, start=1), sent_markers.count("*"), None)
    for step_number, step in islice(pending_steps, max_steps):
        bus.publish(
            edge_logs.build_envelopes(step.read(_PLANNED_ROW)),
            f"{run_id}-step-{step_number:010d}",
        )
        (sent_markers / str(step_number)).create()
    return _build_report(spark, steps, sent_markers.count("*"), databases.unreadable)


def _plan_new_rows(
    state_dir: Folder,
    databases: edge_databases.DatabaseFolder,
    time_range: tuple[datetime, datetime],
    limit: int,
) -> None:
    """Write a plan for the rows after each file's saved position, along with the new positions."""
    plans = state_dir.glob("plan-*")
    positions = json.loads(plans[-1].recall("_positions")) if plans else {}
    unread_ranges = [
        id_range.part(first_id, id_range.last)
        for id_range in databases.contents()
        if (first_id := positions.get(id_range.file.name, id_range.first - 1) + 1)
        <= id_range.last
    ]

    def write_plan(staging_dir: Folder) -> None:
        logs = edge_logs.with_receive_time(
            edge_databases.read_ranges(state_dir.spark, unread_ranges, time_range)
        )
        sendable = edge_logs.filter_sendable(logs, *time_range).select(
            *_PLANNED_ROW.names
        )
        backlog = materialize(sendable, "backlog").withColumn(
            "micros", unix_micros("received_at")
        )
        sort_key = struct("micros", *edge_logs.LOG_ROW_KEY)
        key_type = pa.struct(
            {"micros": pa.int64(), "source_file": pa.string(), "id": pa.int64()}
        )
        boundaries = list(_step_boundaries(backlog, limit))
        boundaries_df = state_dir.spark.createDataFrame(
            pa.table({SPLIT_POINTS: pa.array([boundaries], pa.list_(key_type))})
        )
        write_slices(backlog, sort_key, boundaries_df, len(boundaries) + 1, staging_dir)
        new_positions = {
            id_range.file.name: id_range.last for id_range in unread_ranges
        }
        staging_dir.remember("_positions", json.dumps(positions | new_positions))

    if unread_ranges:
        with temporary_tables():
            (state_dir / f"plan-{len(plans):06d}").fill_once(write_plan)


def _step_boundaries(backlog: DataFrame, limit: int) -> Iterator[tuple]:
    """Yield the sort keys at which new steps begin, in time order.

    Only every n-th row of each file is sampled. A step containing m samples from a file has fewer
    than (m + 1) * n rows from that file.
    """
    stride = max((limit + 1) // _SAMPLES_PER_LIMIT, 1)
    max_samples = (limit + 1) // stride - 1
    sort_keys = backlog.select("micros", *edge_logs.LOG_ROW_KEY)
    timeline = Timeline.of(sort_keys, ["source_file"], ["micros", "id"])
    ranked = timeline.annotate(rank=running_sum(lit(1))).result()
    samples = ranked.where(col("rank") % stride == 0).select(sort_keys.columns)
    sample_counts: Counter[str] = Counter()
    for sample in samples.orderBy(sort_keys.columns).toLocalIterator():
        if sample_counts[sample.source_file] == max_samples:
            yield tuple(sample)
            sample_counts.clear()
        sample_counts[sample.source_file] += 1


def _list_steps(state_dir: Folder) -> list[Folder]:
    slices = state_dir.glob(f"plan-*/{SLICE}=*")
    return sorted(
        slices, key=lambda step: (step.parent.name, int(step.name.partition("=")[2]))
    )


def _build_report(
    spark: SparkSession, steps: list[Folder], num_sent: int, read_errors: dict[str, str]
) -> DataFrame:
    df = create_empty_df(spark, _REPORT)
    for name, step_dirs in (
        ("sent_rows", steps[:num_sent]),
        ("pending_rows", steps[num_sent:]),
    ):
        if step_dirs:
            reader = spark.read.schema(_PLANNED_ROW).option("recursiveFileLookup", True)
            step_rows = reader.parquet(*(step.path for step in step_dirs)).select(
                "source_file"
            )
            df = df.unionByName(
                step_rows.withColumn(name, lit(1)), allowMissingColumns=True
            )
    if read_errors:
        errors = pa.table(
            {"source_file": list(read_errors), "problem": list(read_errors.values())}
        )
        df = df.unionByName(spark.createDataFrame(errors), allowMissingColumns=True)
    counts = (count(name).alias(name) for name in ("sent_rows", "pending_rows"))
    return df.groupBy("source_file").agg(*counts, F.max("problem").alias("problem"))
