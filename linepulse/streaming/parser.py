"""Streaming parser that turns raw topics into canonical events and dead letters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from linepulse.jobs.normalize import outcome_messages
from linepulse.jobs.support import run_concurrently
from linepulse.operators.kpi import DEFAULT_RULES
from linepulse.operators.parsing import FRAMES_ONLY, PayloadValuePaths
from linepulse.operators.throttle import ThrottleRule
from linepulse.operators.validation import RETRANSMISSION_RULE, validate_messages
from linepulse.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    CANONICAL_EVENT,
    POSITION,
    RAW_TOPICS,
    build_schema,
    select_fields,
)
from linepulse.sinks.files import append_once
from linepulse.sources.bus import open_bus
from linepulse.storage import Folder
from linepulse.streaming.runtime import StreamConfig
from linepulse.streaming.throttle import StreamDeduplicator

# A message that arrives this late can no longer count towards a live KPI.
OVERDUE_AFTER = DEFAULT_RULES.window + DEFAULT_RULES.grace

ACCEPTED_UPLINK = select_fields(
    build_schema(ARRIVAL, CANONICAL_EVENT),
    *POSITION,
    "dev_eui",
    "f_cnt",
    "edge_ingest_time",
)


def start_parser(
    spark: SparkSession,
    source: str,
    events_to: str,
    dead_letters_to: str,
    progress: StreamConfig,
    values: PayloadValuePaths = FRAMES_ONLY,
    rule: ThrottleRule = RETRANSMISSION_RULE,
    keep_raw: bool = False,
) -> StreamingQuery:
    """Start the streaming version of ``jobs.normalize.backfill_events``, with identical output.

    Deduplication state is stored in the checkpoint, so duplicates are dropped across restarts.
    Each progress report counts valid and rejected messages under the observed metric ``parsed``.
    """
    event_bus = open_bus(spark, events_to)
    dead_letter_bus = open_bus(spark, dead_letters_to)
    deduplicator = StreamDeduplicator(
        progress.notes(spark) / "anchors", rule, ARRIVAL_ORDER
    )

    def publish_batch(batch: DataFrame, label: str) -> None:
        with deduplicator.kept(batch, label) as deduped:
            events, dead_letters = outcome_messages(deduped)
            writes = [
                lambda: event_bus.publish(events, f"{label}-events"),
                lambda: dead_letter_bus.publish(dead_letters, f"{label}-dead-letters"),
            ]
            run_concurrently(spark, writes)

    validated = validate_messages(
        open_bus(spark, source).stream(RAW_TOPICS), values, keep_raw
    )
    observed = validated.observe(
        "parsed",
        count_if(isnull("reason")).alias("valid"),
        count("reason").alias("rejected"),
    )
    return progress.for_each_batch(
        observed, "parser", publish_batch, order=ARRIVAL_ORDER
    )


def start_bounded_dedup(
    spark: SparkSession,
    source: str,
    destination: str,
    progress: StreamConfig,
    overdue_after: timedelta = OVERDUE_AFTER,
) -> StreamingQuery:
    """Deduplicate uplinks with bounded state, appending their position, key and time to a table.

    Deduplication is exact except for messages that are late by ``overdue_after`` or more.
    """
    validated = validate_messages(open_bus(spark, source).stream(RAW_TOPICS))
    uplinks = validated.where(RETRANSMISSION_RULE.applies).select(
        "msg_time", *ACCEPTED_UPLINK.names
    )
    state_dir = progress.notes(spark) / "anchors"
    table = Folder(spark, destination)
    deduplicator = StreamDeduplicator(
        state_dir, RETRANSMISSION_RULE, ARRIVAL_ORDER, overdue_after
    )

    def append_batch(batch: DataFrame, label: str) -> None:
        with deduplicator.kept(batch, label) as deduped:
            append_once(deduped.drop("msg_time"), table, label)

    return progress.for_each_batch(uplinks, "dedup", append_batch, order=ARRIVAL_ORDER)
