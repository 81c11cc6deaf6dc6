"""Capture the late events that a watermark would drop, which Spark itself only counts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from linepulse.functions.instants import shift
from linepulse.schemas import TIMESTAMP, build_schema
from linepulse.sinks.files import append_once
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources.datasets import stream_table
from linepulse.storage import Folder
from linepulse.streaming.runtime import StreamConfig, StartedQueries, start_chain

_CLOCK_STATE = build_schema(edge_ingest_time=TIMESTAMP)


def start_with_late_event_capture(
    events_df: DataFrame,
    start: Callable[[DataFrame], StreamingQuery],
    expiry_time: Column,
    grace_period: timedelta,
    progress: StreamConfig,
    late_to: str | None,
) -> StartedQueries:
    """Start a watermarked monitor, preceded by a late-event capture stage if ``late_to`` is set.

    An event is late, and appended to the table ``late_to``, if the maximum event time of earlier
    batches has reached its ``expiry_time`` plus ``grace_period``. The monitor receives only on-time
    events, so its watermark is never ahead of the capture stage's event time, and every event
    reaches either the table or the monitor.
    """
    if late_to is None:
        return start(events_df)
    spark = events_df.sparkSession
    capture_config = progress.stage("late")
    max_time_table = VersionedTable(capture_config.notes(spark) / "clock", _CLOCK_STATE)
    on_time_dir = (capture_config.notes(spark) / "on-time").create()

    def get_max_event_time(df: DataFrame) -> DataFrame:
        return df.agg(F.max("edge_ingest_time").alias("edge_ingest_time"))

    def route_batch(batch_df: DataFrame, batch_label: str) -> None:
        is_late = coalesce(
            shift(expiry_time, grace_period) <= max_time_table.read().scalar(),
            lit(False),
        )
        append_once(batch_df.where(is_late), Folder(spark, late_to), batch_label)
        append_once(batch_df.where(~is_late), on_time_dir, batch_label)
        max_time_table.merge_once(batch_df, batch_label, get_max_event_time)

    stages = [
        lambda: capture_config.for_each_batch(events_df, "late", route_batch),
        lambda: start(stream_table(spark, on_time_dir.path, events_df.schema)),
    ]
    return start_chain(stages, progress)
