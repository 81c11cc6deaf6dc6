"""Queries on the edge logs."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linepulse.analytics.payloads import link_quality, profile_payloads
from linepulse.functions.instants import EPOCH
from linepulse.jobs.edge import backfill_edge_logs
from linepulse.jobs.end_to_end import backfill_everything
from linepulse.operators import edge_logs, parsing
from linepulse.operators.edge_logs import LOG_ROW_KEY
from linepulse.operators.kpi import KPI_COLUMNS
from linepulse.plans.trial import RunContext
from linepulse.schemas import ROUTING
from linepulse.sources.datasets import read_dataset, read_for_parsing
from linepulse.streaming.edge import start_edge_sender

LIVE_START = datetime(2025, 3, 17, tzinfo=UTC)
BACKFILL_CUTOFF = datetime(2025, 3, 19, tzinfo=UTC)
REBUILD_CUTOFF = datetime(2025, 3, 20, tzinfo=UTC)


def edge_backfill_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_CUTOFF
) -> DataFrame:
    """Backfill the edge logs up to ``cutoff`` and return the published envelopes."""
    context = RunContext(spark, data_dir)
    backfill_edge_logs(
        spark, context.source("raw_logs"), context.topics, context.set_aside, cutoff
    )
    return _unpack_envelopes(context.published())


def edge_realtime_job(
    spark: SparkSession, data_dir: str, start: datetime = LIVE_START
) -> DataFrame:
    """Stream the edge logs from ``start``, across restarts, and return the published envelopes."""
    context = RunContext(spark, data_dir)
    start_sender = partial(
        start_edge_sender,
        source=context.inbox,
        destination=context.topics,
        audit=context.set_aside,
        progress=context.progress,
        start=start,
    )
    context.replay_logs(start_sender)
    return _unpack_envelopes(context.published())


def end_to_end_backfill_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = REBUILD_CUTOFF
) -> DataFrame:
    """Rebuild all topics and tables from the edge logs, and return the loaded KPI table."""
    context = RunContext(spark, data_dir)
    return backfill_everything(
        spark, context.source("raw_logs"), context.output, cutoff
    ).select(*KPI_COLUMNS)


def page_edge_logs(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_CUTOFF
) -> DataFrame:
    """Return the earliest page of each edge log file."""
    logs_df = edge_logs.prefilter_time_range(
        read_dataset(spark, data_dir, "raw_logs"), EPOCH, cutoff
    )
    page_df = edge_logs.page_logs(edge_logs.with_receive_time(logs_df), EPOCH, cutoff)
    return page_df.select(*LOG_ROW_KEY, "page_rank", "received_at", "topic", "payload")


def replay_progress(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_CUTOFF
) -> DataFrame:
    """Report a backfill's sent, pending and unusable row counts and last sent time per file."""
    return edge_logs.replay_progress(_read_timestamped_logs(spark, data_dir), cutoff)


def cursor_skip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows that a sender with a timestamp-only cursor could skip."""
    return edge_logs.rows_behind_cursor(_read_timestamped_logs(spark, data_dir))


def parse_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's device, frame counter, event time and frame text, or a parse error."""
    fields = ("event_time", "dev_eui", "device_name", "f_cnt", "frame_text")
    return parsing.nullify_failed_rows(_read_uplinks(spark, data_dir), fields).select(
        *LOG_ROW_KEY, "error", *fields
    )


def decode_sensor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode battery, temperature and humidity from each log row that has a frame."""
    frames_df = parsing.decode_frames(
        _read_uplinks(spark, data_dir).where(col("frame_text").isNotNull())
    )
    return frames_df.select(
        *LOG_ROW_KEY, "battery_mv", "battery_status", "temperature", "humidity"
    )


def extract_metric_values(
    spark: SparkSession,
    data_dir: str,
    values: parsing.PayloadValuePaths = parsing.SCALES_AND_MACHINES,
) -> DataFrame:
    """Extract each log row's value from its frame or from the payload path mapped to its metric."""
    readings_df = parsing.select_metric_value(
        parsing.decode_frames(_read_uplinks(spark, data_dir)), values
    )
    return readings_df.select(*LOG_ROW_KEY, "metric", "value_num", "value_bool")


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types that each device type sends."""
    return profile_payloads(read_for_parsing(spark, data_dir, "raw_logs"))


def gateway_link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize signal strength per device and receiving gateway."""
    return link_quality(read_for_parsing(spark, data_dir, "raw_logs"))


def _read_timestamped_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_logs.with_receive_time(read_dataset(spark, data_dir, "raw_logs"))


def _read_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_uplinks(read_for_parsing(spark, data_dir, "raw_logs"))


def _unpack_envelopes(envelopes_df: DataFrame) -> DataFrame:
    received_at = col("edge_ingest_time").alias("received_at")
    return parsing.parse_envelopes(envelopes_df).select(
        "topic", "msg_key", received_at, *ROUTING, "payload"
    )
