"""Batch jobs that parse raw messages and redrive dead letters."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sha2

from linepulse import schemas
from linepulse.jobs.support import run_concurrently
from linepulse.operators import records, validation
from linepulse.operators.parsing import FRAMES_ONLY, PayloadValuePaths, parse_messages
from linepulse.operators.throttle import ThrottleRule
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources.bus import Bus, open_bus, publish_new
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder, materialize

_PUBLISHED_TEXT = schemas.build_schema(digest=schemas.STRING)


def backfill_events(
    spark: SparkSession,
    source: str,
    events_to: str,
    dead_letters_to: str,
    values: PayloadValuePaths = FRAMES_ONLY,
    rule: ThrottleRule = validation.RETRANSMISSION_RULE,
    keep_raw: bool = False,
) -> DataFrame:
    """Parse the raw topics, drop retransmissions, and publish events and dead letters.

    Args:
        source: The bus or table that holds the raw topics.
        events_to: The bus for canonical events.
        dead_letters_to: The bus for rejected messages.
        values: The payload paths of metric values that are not encoded in the frame.
        rule: The rule that identifies retransmissions.
        keep_raw: Also keep the raw payload of messages that parsed but lack a required field.

    Returns:
        The deduplicated messages, as input for ``valid_events`` and ``dead_letters``.
    """
    messages = open_bus(spark, source).read(schemas.RAW_TOPICS)
    validated = validation.validate_messages(messages, values, keep_raw)
    deduplicated = validation.drop_retransmissions(validated, rule)
    publish_outcomes(
        deduplicated, open_bus(spark, events_to), open_bus(spark, dead_letters_to)
    )
    return deduplicated


def outcome_messages(
    validated: DataFrame, origin_columns: Sequence[str] = schemas.ARRIVAL_ORDER
) -> tuple[DataFrame, DataFrame]:
    """Split validated messages into outgoing events and dead letters, preserving message keys."""
    events = validation.valid_events(validated, origin_columns)
    dead_letters = validation.dead_letters(validated, datetime.now(UTC), origin_columns)
    return (
        records.to_canonical_messages(events, "msg_key", origin_columns),
        records.to_dead_letter_messages(dead_letters, origin_columns),
    )


def publish_outcomes(
    validated: DataFrame,
    event_bus: Bus,
    dead_letter_bus: Bus,
    origin_columns: Sequence[str] = schemas.ARRIVAL_ORDER,
) -> None:
    """Publish the ``outcome_messages`` that are not already on their target bus."""
    events, dead_letters = outcome_messages(validated, origin_columns)
    run_concurrently(
        validated.sparkSession,
        [
            lambda: publish_new(event_bus, events, "events", [schemas.PARSED_TOPIC]),
            lambda: publish_new(
                dead_letter_bus, dead_letters, "letters", [schemas.DEAD_LETTER_TOPIC]
            ),
        ],
    )


def backfill_dead_letters(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Publish and return only the dead letters of ``backfill_events``.

    Valid messages still take part in deduplication, but their value columns are pruned.
    """
    rule = validation.RETRANSMISSION_RULE
    validated = validation.validate_messages(
        open_bus(spark, source).read(schemas.RAW_TOPICS)
    )
    pruned = validated.select(
        *schemas.ARRIVAL_ORDER, *rule.keys, rule.time, "msg_key", "reason", "raw"
    )
    rejected = validation.dead_letters(
        validation.drop_retransmissions(pruned), datetime.now(UTC)
    )
    dead_letters = materialize(rejected, "dead-letters")
    messages = records.to_dead_letter_messages(dead_letters)
    publish_new(
        open_bus(spark, destination), messages, "letters", [schemas.DEAD_LETTER_TOPIC]
    )
    return dead_letters


def redrive_dead_letters(
    spark: SparkSession, source: str, destination: str, store: str
) -> DataFrame:
    """Recover events from dead letters that failed only on timestamp parsing.

    Timestamps without a time zone are treated as UTC, and a device timestamp that still cannot be
    parsed is omitted. Malformed JSON is not repaired.

    Args:
        source: The table of dead letters.
        destination: The bus for recovered events.
        store: The state folder. It tracks ``published`` payloads so that reruns do not resend
            them, and holds the ``unrecovered`` dead letters.

    Returns:
        One row per recovered payload: ``raw``, the number of dead letters that contained it
        (``letters``), and its canonical fields.
    """
    dead_letters = read_table(spark, source, schemas.STORED_DEAD_LETTER)
    is_retryable = (col("reason") == schemas.PARSE_FAILED) & col("raw").isNotNull()
    payloads = (
        dead_letters.where(is_retryable).groupBy("raw").agg(count("*").alias("letters"))
    )
    reparsed = parse_messages(
        payloads.withColumn("msg_value", col("raw")), assume_utc=True
    )
    is_parsed = col("fault").isNull() | (col("fault") == "BAD_EVENT_TIME")
    events = reparsed.where(is_parsed & validation.has_required_fields())
    recovered = materialize(
        events.select("raw", "letters", *schemas.CANONICAL_FIELDS), "recovered"
    )

    still_failed = dead_letters.where(is_retryable).join(
        recovered.select("raw"), "raw", "left_anti"
    )
    unrecovered = still_failed.unionByName(dead_letters.where(~is_retryable))
    run_concurrently(
        spark,
        [
            lambda: _publish_once(
                recovered, open_bus(spark, destination), Folder(spark, store)
            ),
            lambda: unrecovered_dead_letter_table(spark, store).commit(
                unrecovered, "redrive"
            ),
        ],
    )
    return recovered


def unrecovered_dead_letter_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of dead letters that the latest redrive could not recover."""
    return VersionedTable(
        Folder(spark, store) / "unrecovered", schemas.STORED_DEAD_LETTER
    )


def _publish_once(recovered: DataFrame, bus: Bus, store: Folder) -> None:
    """Publish new events, then record their digests to deduplicate beyond broker retention."""
    publish_log = store / "published"
    run_number = publish_log.count("run=*")
    hashed = recovered.withColumn("digest", sha2("raw", 256))
    unpublished = hashed.join(publish_log.read(_PUBLISHED_TEXT), "digest", "left_anti")
    messages = records.to_canonical_messages(
        unpublished, "dev_eui", ["edge_ingest_time", "digest"]
    )
    publish_new(bus, messages, "redrive", [schemas.PARSED_TOPIC])
    run_folder = publish_log / f"run={run_number}"
    run_folder.fill_once(
        lambda staging: unpublished.select("digest").write.parquet(staging.path)
    )
