"""Parse envelope JSON into canonical event fields.

Every step is a projection, so it works on both batch and streaming DataFrames. Steps never raise on
bad input; they record the first error in the ``fault`` column and leave their output fields null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get_json_object,
    lit,
    when,
)

from linepulse.functions.columns import with_column_evaluated_once
from linepulse.functions.instants import MILLISECOND, parse_instant, period_start
from linepulse.functions.json_text import is_malformed, parse_json_fields
from linepulse.functions.numbers import finite_or_null, parse_number
from linepulse.functions.uplinks import frame_counter, frame_readings, frame_words
from linepulse.schemas import PARSE_FAILED, RAW_TOPICS, ROUTING

# Maps each metric encoded in the binary frame to its frame field.
FRAME_METRICS = {
    "TEMP": "temperature",
    "HUMIDITY": "humidity",
    "BATTERY_MV": "battery_mv",
}

# A string field reads a nested object as raw JSON, so both string and object payloads are supported.
_ENVELOPE_SCHEMA = ", ".join(
    f"{name} string" for name in ("received_at", *ROUTING, "payload")
)
# The variant type distinguishes a missing field (SQL null) from an explicit JSON null.
_UPLINK_SCHEMA = (
    "eventTime variant, time string, deviceInfo struct<devEui: string, deviceName: string>, "
    "fCnt variant, data string"
)


@dataclass(frozen=True)
class PayloadValuePaths:
    """Uplink JSON paths, keyed by metric, for readings that are not in the binary frame."""

    numbers: Mapping[str, str] = field(default_factory=dict)
    booleans: Mapping[str, str] = field(default_factory=dict)


FRAMES_ONLY = PayloadValuePaths()
SCALES_AND_MACHINES = PayloadValuePaths(
    numbers={"WEIGHT": "$.object.value", "OIL_TEMP": "$.object.value"},
    booleans={"RUNNING": "$.object.value"},
)


def merge_raw_topics(messages: DataFrame) -> DataFrame:
    """Return the messages from the three raw topics as one DataFrame."""
    return messages.where(col("topic").isin(*RAW_TOPICS))


def parse_messages(
    messages: DataFrame,
    value_paths: PayloadValuePaths = FRAMES_ONLY,
    assume_utc: bool = False,
) -> DataFrame:
    """Add all canonical fields and a ``fault`` to messages whose ``msg_value`` is an envelope."""
    return parse_payloads(
        parse_envelopes(messages, assume_utc), value_paths, assume_utc
    )


def parse_payloads(
    df: DataFrame,
    value_paths: PayloadValuePaths = FRAMES_ONLY,
    assume_utc: bool = False,
) -> DataFrame:
    """Like ``parse_messages``, but for rows that already have the envelope columns."""
    uplinks = parse_uplinks(df, assume_utc)
    return with_source_id(select_metric_value(decode_frames(uplinks), value_paths))


def parse_envelopes(messages: DataFrame, assume_utc: bool = False) -> DataFrame:
    """Add ``edge_ingest_time``, the routing fields and ``payload`` from ``msg_value``.

    Fault codes: ``NULL_MESSAGE``, ``BAD_ENVELOPE``, ``BAD_RECEIVED_AT``. With ``assume_utc``, a
    timestamp without a time zone is parsed as UTC instead of being rejected.
    """
    msg_value = col("msg_value")
    df = _with_fault(messages, msg_value.isNull(), "NULL_MESSAGE")
    df = _with_parsed_json(df, msg_value, _ENVELOPE_SCHEMA, "BAD_ENVELOPE")
    envelope = col("_members")
    df = df.withColumns({name: envelope[name] for name in (*ROUTING, "payload")})
    df = _with_parsed_timestamp(
        df, "edge_ingest_time", envelope["received_at"], "BAD_RECEIVED_AT", assume_utc
    )
    return df.drop("_members")


def parse_uplinks(df: DataFrame, assume_utc: bool = False) -> DataFrame:
    """Add ``event_time``, ``dev_eui``, ``device_name``, ``f_cnt`` and ``frame_text``.

    The event time is the payload's ``eventTime`` if present (even if null), otherwise its ``time``.
    Fault codes: ``BAD_PAYLOAD``, ``BAD_EVENT_TIME``.
    """
    df = _with_parsed_json(df, col("payload"), _UPLINK_SCHEMA, "BAD_PAYLOAD")
    uplink = col("_members")
    df = df.withColumns(
        {
            "dev_eui": uplink["deviceInfo"]["devEui"],
            "device_name": uplink["deviceInfo"]["deviceName"],
            "f_cnt": frame_counter(uplink["fCnt"]),
            "frame_text": uplink["data"],
        }
    )
    raw_event_time = uplink["eventTime"]
    time_text = when(raw_event_time.isNull(), uplink["time"]).otherwise(
        raw_event_time.try_cast("string")
    )
    return _with_parsed_timestamp(
        df, "event_time", time_text, "BAD_EVENT_TIME", assume_utc
    ).drop("_members")


def decode_frames(df: DataFrame) -> DataFrame:
    """Decode the four readings in ``frame_text``. An invalid frame yields nulls, not a fault."""
    words_df = df.withColumn("_words", frame_words(col("frame_text")))
    return words_df.withColumns(frame_readings(col("_words"))).drop("_words")


def select_metric_value(
    df: DataFrame, value_paths: PayloadValuePaths = FRAMES_ONLY
) -> DataFrame:
    """Add ``value_num`` and ``value_bool`` with the reading for each row's metric."""
    metric = col("metric")
    raw_value = col("_stated")
    is_valid_payload = ~col("fault").eqNullSafe("BAD_PAYLOAD")
    json_values = [
        when((metric == name) & is_valid_payload, get_json_object("payload", path))
        for name, path in {**value_paths.numbers, **value_paths.booleans}.items()
    ]
    frame_values = [
        when(metric == name, col(column)) for name, column in FRAME_METRICS.items()
    ]
    is_boolean = metric.isin(list(value_paths.booleans)) & raw_value.isin(
        "true", "false"
    )
    return (
        df.withColumn("_stated", coalesce(*json_values, lit(None).cast("string")))
        .withColumn(
            "_number",
            when(metric.isin(list(value_paths.numbers)), parse_number(raw_value)),
        )
        .withColumns(
            {
                "value_num": coalesce(finite_or_null("_number"), *frame_values),
                "value_bool": when(is_boolean, raw_value == "true"),
            }
        )
        .drop("_stated", "_number")
    )


def with_source_id(df: DataFrame) -> DataFrame:
    """Add ``source_id``: the routing fields joined by dots, with nulls replaced by ``UNKNOWN``."""
    parts = [coalesce(name, lit("UNKNOWN")) for name in ROUTING]
    return df.withColumn("source_id", concat_ws(".", *parts))


def assign_stream_time(df: DataFrame) -> DataFrame:
    """Add ``stream_time``: the edge ingest time (broker time if null), truncated to milliseconds."""
    timestamp = coalesce("edge_ingest_time", "msg_time")
    return df.withColumn("stream_time", period_start(timestamp, MILLISECOND))


def nullify_failed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``error`` to ``PARSE_FAILED`` and null out ``columns`` on rows that have a fault."""
    has_fault = col("fault").isNotNull()
    nullified_cols = {name: when(~has_fault, col(name)) for name in columns}
    return df.withColumns({"error": when(has_fault, PARSE_FAILED), **nullified_cols})


def _with_fault(df: DataFrame, condition: Column, fault: str) -> DataFrame:
    existing_fault = [col("fault")] if "fault" in df.columns else []
    return df.withColumn("fault", coalesce(*existing_fault, when(condition, fault)))


def _with_parsed_json(
    df: DataFrame, text: Column, schema_ddl: str, fault: str
) -> DataFrame:
    """Parse ``text`` into the ``_members`` struct; malformed JSON yields null and records ``fault``."""
    parsed_df = with_column_evaluated_once(
        df, "_members", parse_json_fields(text, schema_ddl)
    )
    flagged_df = parsed_df.withColumn("_malformed", is_malformed(col("_members")))
    return (
        _with_fault(flagged_df, col("_malformed"), fault)
        .withColumn("_members", when(~col("_malformed"), col("_members")))
        .drop("_malformed")
    )


def _with_parsed_timestamp(
    df: DataFrame, name: str, text: Column, fault: str, assume_utc: bool
) -> DataFrame:
    """Parse ``text`` into a timestamp column. Null or empty input yields null, not a fault."""
    timestamp = parse_instant(text)
    if assume_utc:
        timestamp = coalesce(timestamp, parse_instant(concat(text, lit("Z"))))
    return _with_fault(
        with_column_evaluated_once(df, name, timestamp),
        (text != "") & col(name).isNull(),
        fault,
    )
