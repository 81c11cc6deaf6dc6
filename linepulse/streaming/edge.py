"""Streaming ingestion of the edge logs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from linepulse.functions.instants import require_instant
from linepulse.jobs.support import run_concurrently
from linepulse.operators import edge_logs
from linepulse.sinks.files import append_once
from linepulse.sources import edge_databases
from linepulse.sources.bus import open_bus
from linepulse.sources.datasets import stream_edge_logs
from linepulse.storage import Folder
from linepulse.streaming.runtime import StreamConfig, computed_once


def start_edge_sender(
    spark: SparkSession,
    source: str,
    destination: str,
    audit: str,
    progress: StreamConfig,
    start: datetime | str | None = None,
) -> StreamingQuery:
    """Publish each new log row received after ``start`` once, as a device-keyed envelope.

    Args:
        source: A directory of edge databases, or of Parquet files with edge logs.
        destination: The output bus; each message is published to its row's topic.
        audit: The directory whose ``set_aside`` table holds rows with no usable timestamp or topic.
        progress: The checkpoint and trigger settings.
        start: Defaults to the first launch time, which is persisted in the checkpoint so that rows
            logged during an outage are still sent. Earlier rows are left to the backfill.
    """
    if start is None:
        start = progress.notes(spark).remember(
            "first-launch", datetime.now(UTC).isoformat()
        )
    start_time = require_instant(start, "the start time")
    bus = open_bus(spark, destination)
    quarantine_dir = Folder(spark, audit) / "set_aside"

    def publish_batch(batch_df: DataFrame, batch_label: str) -> None:
        with computed_once(batch_df) as logs_df:
            envelopes_df = edge_logs.build_envelopes(
                edge_logs.filter_sendable(logs_df, start_time)
            )
            run_concurrently(
                spark,
                [
                    lambda: bus.publish(envelopes_df, batch_label),
                    lambda: append_once(
                        edge_logs.filter_unsendable(logs_df),
                        quarantine_dir,
                        batch_label,
                    ),
                ],
            )

    logs_df = edge_logs.with_receive_time(stream_edge_logs(spark, source, start_time))
    filtered_df = logs_df.where(
        (col("received_at") > start_time) | edge_logs.unsendable_reason().isNotNull()
    )
    return progress.for_each_batch(
        filtered_df, "edge", publish_batch, order=edge_logs.LOG_ORIGIN.names
    )


def start_log_collector(
    spark: SparkSession, source: str, destination: str, progress: StreamConfig
) -> StreamingQuery:
    """Stream every row from a directory of edge databases into a single typed log table."""
    logs_df = edge_logs.with_receive_time(edge_databases.tail(spark, source))

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        append_once(batch_df, Folder(spark, destination), batch_label)

    return progress.for_each_batch(
        logs_df, "logs", append_batch, order=["id", "source_file"]
    )
