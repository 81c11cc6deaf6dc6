"""Validate messages and classify each as an event, a dead letter or a dropped duplicate."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import MILLISECOND
from linepulse.functions.json_text import to_wire
from linepulse.functions.uplinks import device_key
from linepulse.operators.edge_logs import LOG_ORIGIN, envelope
from linepulse.operators.parsing import (
    FRAMES_ONLY,
    PayloadValuePaths,
    merge_raw_topics,
    parse_messages,
    parse_payloads,
)
from linepulse.operators.throttle import ThrottleRule, apply_throttle
from linepulse.schemas import ARRIVAL_ORDER, CANONICAL_FIELDS, NULL_EVENT, PARSE_FAILED
from linepulse.storage import materialize

REQUIRED_FIELDS = ("edge_ingest_time", "dev_eui", "metric")

# A radio retransmission repeats the device's frame counter.
RETRANSMISSION_RULE = ThrottleRule(
    ("dev_eui", "f_cnt"), hold=timedelta(minutes=30), tick=MILLISECOND
)


def has_required_fields() -> Column:
    """Check that all required event fields are non-null. Empty strings count as present."""
    return all_not_null(*REQUIRED_FIELDS)


def validate_messages(
    messages_df: DataFrame,
    values: PayloadValuePaths = FRAMES_ONLY,
    keep_raw: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse the raw topics into arrival columns, key, canonical fields, ``reason`` and ``raw``.

    ``reason`` is null for a valid message. ``raw`` holds the text of a message that failed to
    parse and, with ``keep_raw``, of an incomplete one. A parse failure nulls the ingest time to
    exclude the message from deduplication; an incomplete message can still suppress later
    retransmissions. ``carry`` lists additional passthrough columns.
    """
    parsed_df = parse_messages(merge_raw_topics(messages_df), values)
    return _with_validation_result(parsed_df, keep_raw, [*ARRIVAL_ORDER, *carry])


def validate_logs(
    logs_df: DataFrame, values: PayloadValuePaths = FRAMES_ONLY
) -> DataFrame:
    """Validate sendable log rows as ``validate_messages`` would validate their envelopes.

    Rows are identified by their log origin columns. An envelope is only serialized for a row that
    fails to parse, as the text of its dead letter.
    """
    df = merge_raw_topics(logs_df).withColumn("edge_ingest_time", col("received_at"))
    message_cols = {
        "msg_key": device_key(col("payload")),
        "msg_value": to_wire(envelope()),
    }
    return _with_validation_result(
        parse_payloads(df, values).withColumns(message_cols), False, LOG_ORIGIN.names
    )


def _with_validation_result(
    parsed_df: DataFrame, keep_raw: bool, carry: Sequence[str]
) -> DataFrame:
    parse_failed = col("fault").isNotNull()
    reason = when(parse_failed, PARSE_FAILED).when(~has_required_fields(), NULL_EVENT)
    raw = when(
        reason.isNotNull() if keep_raw else parse_failed,
        coalesce("msg_value", lit("null")),
    )
    ingest_time = when(~parse_failed, col("edge_ingest_time"))
    output_cols = dict.fromkeys([*carry, "msg_key", *CANONICAL_FIELDS, "reason", "raw"])
    validation_cols = {"reason": reason, "raw": raw, "edge_ingest_time": ingest_time}
    return parsed_df.withColumns(validation_cols).select(*output_cols)


def mark_retransmissions(
    validated_df: DataFrame,
    rule: ThrottleRule = RETRANSMISSION_RULE,
    order: Sequence[str] = ARRIVAL_ORDER,
    recall: Sequence[str] = (),
) -> DataFrame:
    """Add an ``accepted`` flag; rows with a null key or timestamp bypass the rule and are accepted.

    The input is materialized first so that its JSON is parsed once; pass only the columns needed.
    """
    materialized_df = materialize(validated_df, "inspected")
    bypassed_df = materialized_df.where(~rule.applies).withColumn("accepted", lit(True))
    flagged_df = apply_throttle(materialized_df, rule, order, recall)
    return flagged_df.unionByName(bypassed_df, allowMissingColumns=True)


def drop_retransmissions(
    validated_df: DataFrame,
    rule: ThrottleRule = RETRANSMISSION_RULE,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Drop the rows that are duplicates under ``rule``; ``order`` must uniquely identify a row.

    The input is materialized once. Only the key, timestamp and ordering columns are shuffled for
    deduplication, and an anti join removes the few duplicates whenever the result is read.
    """
    materialized_df = materialize(validated_df, "inspected")
    flagged_df = apply_throttle(
        materialized_df.select(rule.columns(order)), rule, order
    )
    duplicates_df = materialize(
        flagged_df.where("NOT accepted").select(*order), "refused"
    )
    return materialized_df.join(duplicates_df, list(order), "left_anti").select(
        materialized_df.columns
    )


def valid_events(
    validated_df: DataFrame, origin_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the valid canonical events with the origin columns and key of their messages."""
    return validated_df.where(col("reason").isNull()).select(
        *origin_cols, "msg_key", *CANONICAL_FIELDS
    )


def dead_letters(
    validated_df: DataFrame, now: datetime, origin_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the rejected messages, with ``now`` as their rejection timestamp."""
    rejected_df = validated_df.where(col("reason").isNotNull())
    return rejected_df.select(
        *origin_cols, "msg_key", "reason", "raw", lit(now).alias("occurred_at")
    )
