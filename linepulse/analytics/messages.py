"""Raw topic diagnostics: message outcomes, delivery latency and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get_json_object,
    inline,
    lit,
    spark_partition_id,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from linepulse.functions.instants import MILLISECOND, utc_date
from linepulse.operators import parsing, validation
from linepulse.operators.kpi import DEFAULT_RULES, KpiRules
from linepulse.operators.quantiles import cumulative_counts, percentile
from linepulse.operators.throttle import ThrottleRule, apply_throttle
from linepulse.operators.validation import RETRANSMISSION_RULE
from linepulse.schemas import (
    ARRIVAL_ORDER,
    NULL_EVENT,
    PARSE_FAILED,
    POSITION,
    RAW_TOPICS,
)
from linepulse.storage import materialize

OUTCOMES = ("ignored", "parse_failed", "duplicates", "null_events", "published")

_SKETCH_MERGE_BUCKETS = 256


def flag_retransmissions(
    messages: DataFrame, rule: ThrottleRule = RETRANSMISSION_RULE
) -> DataFrame:
    """Return the ``accepted`` flag and ``anchor_time`` of each uplink that the rule applies to."""
    anchor_time = col(f"anchor_{rule.time}").alias("anchor_time")
    return _flag_duplicates(messages, rule).select(
        *POSITION, *rule.keys, rule.time, anchor_time, "accepted"
    )


def lost_readings(
    messages: DataFrame, rule: ThrottleRule = RETRANSMISSION_RULE
) -> DataFrame:
    """Return readings dropped as duplicates of a message with a different or null metric."""
    has_different_metric = col("metric").isNotNull() & ~col("metric").eqNullSafe(
        col("anchor_metric")
    )
    return (
        _flag_duplicates(messages, rule, "metric")
        .where(~col("accepted") & has_different_metric)
        .select(
            *POSITION,
            *rule.keys,
            "metric",
            rule.time,
            col("anchor_metric").alias("accepted_metric"),
            col(f"anchor_{rule.time}").alias("accepted_time"),
        )
    )


def stuck_counters(
    messages: DataFrame, rule: ThrottleRule = RETRANSMISSION_RULE
) -> DataFrame:
    """Find frame counter values for which new readings were wrongly dropped as retransmissions.

    A retransmission has the same device time as the original uplink. A dropped message whose device
    time differs from its anchor's is a new reading from a device with a stuck counter. If either
    device time is null, the readings (frame and reported value) are compared instead.
    """
    is_new_reading = expr(
        "coalesce(event_time != anchor_event_time, reading != anchor_reading)"
    )
    reading_key = struct("event_time", when(col("event_time").isNull(), col("reading")))
    return (
        _flag_duplicates(messages, rule, "event_time", "reading")
        .where(~col("accepted") & is_new_reading)
        .groupBy(*rule.keys)
        .agg(
            count("*").alias("dropped_messages"),
            count_distinct(reading_key).alias("dropped_readings"),
            F.min(rule.time).alias("first_drop_at"),
            F.max(rule.time).alias("last_drop_at"),
        )
    )


def _flag_duplicates(
    messages: DataFrame, rule: ThrottleRule, *recall: str
) -> DataFrame:
    uplinks = validation.validate_messages(messages, carry=["frame_text", "payload"])
    uplinks = uplinks.where(rule.applies)
    reported_value = get_json_object("payload", "$.object.value")
    uplinks = uplinks.withColumn(
        "reading", xxhash64("frame_text", lit("|"), reported_value)
    )
    staged = materialize(
        uplinks.select(*ARRIVAL_ORDER, *rule.keys, rule.time, *recall), "uplinks"
    )
    return apply_throttle(staged, rule, ARRIVAL_ORDER, [rule.time, *recall])


def count_message_outcomes(
    messages: DataFrame, rule: ThrottleRule = RETRANSMISSION_RULE
) -> DataFrame:
    """Count the messages with each of the ``OUTCOMES`` per topic, message key and day."""
    validated = validation.validate_messages(messages)
    projected = validated.select(
        *ARRIVAL_ORDER, *rule.keys, rule.time, "msg_key", "reason"
    )
    outcome = (
        when(col("reason") == PARSE_FAILED, "parse_failed")
        .when(~col("accepted"), "duplicates")
        .when(col("reason") == NULL_EVENT, "null_events")
        .otherwise("published")
    )
    key_cols = ["topic", "msg_key", utc_date("msg_time").alias("event_date")]
    flagged = validation.mark_retransmissions(projected, rule)
    ignored = messages.where(~col("topic").isin(*RAW_TOPICS))
    return (
        flagged.select(*key_cols, outcome.alias("outcome"))
        .unionByName(ignored.select(*key_cols, lit("ignored").alias("outcome")))
        .groupBy("topic", "msg_key", "event_date")
        .agg(
            count("*").alias("messages"),
            *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Summarize dead letters by day, reason and ``cause`` (the first parse error in their text)."""
    raw = col("raw")
    cause = (
        when(raw.isNull(), "NO_TEXT")
        .when(raw == "null", "NULL_MESSAGE")
        .otherwise(coalesce("fault", lit("OTHER")))
    )
    return (
        parsing.parse_uplinks(
            parsing.parse_envelopes(dead_letters.withColumn("msg_value", raw))
        )
        .groupBy(
            utc_date("occurred_at").alias("event_date"), "reason", cause.alias("cause")
        )
        .agg(
            count("*").alias("letters"),
            count_distinct("msg_key").alias("devices"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )


def delivery_delays(messages: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Compute exact percentiles of edge-to-broker latency per tenant, topic and day."""
    group_keys = ["tenant_id", "topic", "event_date"]
    delays = (
        parsing.parse_envelopes(parsing.merge_raw_topics(messages))
        .where(col("edge_ingest_time").isNotNull())
        .withColumn("event_date", utc_date("edge_ingest_time"))
        .withColumn("delay", unix_millis("msg_time") - unix_millis("edge_ingest_time"))
    )
    over_grace = when(
        col("delay") > rules.grace // MILLISECOND, col("count")
    ).otherwise(0)
    return (
        cumulative_counts(delays, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("messages"),
            *(
                percentile("delay", percent).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
            F.max("delay").alias("max_ms"),
            F.sum(over_grace).alias("over_grace"),
        )
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least ``min_share`` of a raw topic's messages.

    The result is approximate, but never includes a key with less than half of ``min_share``.
    Tasks shuffle one frequent-items sketch per topic instead of a count per key, and the sketches
    are merged in two stages so that no single task receives them all. The sketch is sized to keep
    the estimation error below a tenth of ``min_share``.
    """
    sketch_size = math.ceil(30 / min_share)
    sketch = expr(f"approx_top_k_accumulate(msg_key, {sketch_size})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {sketch_size})")
    top_keys = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        parsing.merge_raw_topics(messages)
        .where(col("msg_key").isNotNull())
        .withColumn("lot", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("topic", "lot")
        .agg(sketch.alias("sketch"), count("*").alias("count"))
        .groupBy("topic")
        .agg(merged_sketch.alias("sketch"), F.sum("count").alias("topic_messages"))
        .select(
            "topic", inline(top_keys).alias("msg_key", "messages"), "topic_messages"
        )
        .where(col("messages") >= 0.75 * min_share * col("topic_messages"))
    )
