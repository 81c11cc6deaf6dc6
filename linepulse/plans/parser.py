"""Queries on the raw topics and their dead letters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linepulse.analytics import messages
from linepulse.jobs import normalize
from linepulse.operators import kpi, parsing, records, validation
from linepulse.plans.trial import RunContext
from linepulse.schemas import (
    ARRIVAL,
    CANONICAL_FIELDS,
    KPI_WITH_WINDOW,
    PARSED_TOPIC,
    POSITION,
    RAW_TOPICS,
    ROUTING,
)
from linepulse.sinks.warehouse import open_warehouse
from linepulse.sources.datasets import read_dataset, read_for_parsing
from linepulse.storage import Folder
from linepulse.streaming.end_to_end import start_all_stages
from linepulse.streaming.parser import (
    ACCEPTED_UPLINK,
    start_bounded_dedup,
    start_parser,
)

_PUBLISHED_EVENT_COLUMNS = (*POSITION, "msg_key", *CANONICAL_FIELDS)


def normalize_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw topics into events and dead letters in one batch; return the events."""
    ctx = RunContext(spark, data_dir)
    deduplicated_df = normalize.backfill_events(
        spark, ctx.source("raw_messages"), ctx.topics, ctx.topics
    )
    return validation.valid_events(deduplicated_df).select(*_PUBLISHED_EVENT_COLUMNS)


def normalize_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming parser with restarts and return the published events."""
    ctx = RunContext(spark, data_dir)
    start_service = partial(
        start_parser,
        source=ctx.inbox,
        events_to=ctx.topics,
        dead_letters_to=ctx.topics,
        progress=ctx.progress,
    )
    ctx.replay_messages("raw_messages", RAW_TOPICS, start_service)
    events_df = records.decode_canonical(ctx.published(PARSED_TOPIC))
    return records.with_origin(events_df, ARRIVAL).select(*_PUBLISHED_EVENT_COLUMNS)


def end_to_end_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parser, KPI service and loader together; return each KPI's latest loaded value."""
    ctx = RunContext(spark, data_dir)
    start_service = partial(
        start_all_stages,
        source=ctx.inbox,
        bus=ctx.topics,
        destination=ctx.output,
        quarantine=ctx.set_aside,
        progress=ctx.progress,
    )
    ctx.replay_messages("raw_messages", RAW_TOPICS, start_service)
    return kpi.get_latest_values(
        open_warehouse(spark, ctx.output).read(KPI_WITH_WINDOW)
    )


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uplinks accepted by streaming deduplication that evicts old frame counter state."""
    ctx = RunContext(spark, data_dir)
    start_service = partial(
        start_bounded_dedup,
        source=ctx.inbox,
        destination=ctx.output,
        progress=ctx.progress,
    )
    ctx.replay_messages("raw_messages", RAW_TOPICS, start_service)
    return Folder(spark, ctx.output).read(ACCEPTED_UPLINK)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message's envelope and assign its stream time, keeping failed rows."""
    parsed_df = parsing.parse_envelopes(
        parsing.merge_raw_topics(_read_raw_messages(spark, data_dir))
    )
    cleaned_df = parsing.nullify_failed_rows(
        parsed_df, ["edge_ingest_time", *ROUTING, "payload"]
    )
    return parsing.assign_stream_time(cleaned_df).select(
        *POSITION, "error", "edge_ingest_time", "stream_time", *ROUTING, "payload"
    )


def dedup_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each uplink with a frame counter passes the 30-minute deduplication rule."""
    return messages.flag_retransmissions(_read_raw_messages(spark, data_dir))


def dedup_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings dropped because the deduplication key excludes the metric."""
    return messages.lost_readings(_read_raw_messages(spark, data_dir))


def stuck_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose stuck frame counter causes new readings to be dropped as duplicates."""
    return messages.stuck_counters(_read_raw_messages(spark, data_dir))


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages by processing outcome, per sender and day."""
    return messages.count_message_outcomes(_read_raw_messages(spark, data_dir))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure edge-to-broker latency against the two-minute grace period."""
    return messages.delivery_delays(_read_raw_messages(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter devices on each raw topic, with approximate message counts."""
    return messages.find_heavy_hitters(read_dataset(spark, data_dir, "raw_messages"))


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all rejected raw messages to the dead-letter topic and return them."""
    ctx = RunContext(spark, data_dir)
    dead_letters_df = normalize.backfill_dead_letters(
        spark, ctx.source("raw_messages"), ctx.topics
    )
    return dead_letters_df.select(*POSITION, "msg_key", "reason", "raw")


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the events recovered from dead letters with timestamp parse errors."""
    ctx = RunContext(spark, data_dir)
    return normalize.redrive_dead_letters(
        spark, ctx.source("dead_letters"), ctx.topics, ctx.output
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by day and root cause."""
    return messages.triage_dead_letters(
        read_for_parsing(spark, data_dir, "dead_letters")
    )


def _read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_messages")
