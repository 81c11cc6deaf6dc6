"""Device health alerts computed from a stream of archived events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, when
from pyspark.sql.streaming import StreamingQuery

from linepulse.functions.instants import DAY, HOUR, period_number, shift
from linepulse.operators.kpi import WEIGHT
from linepulse.operators.throttle import ThrottleRule
from linepulse.schemas import (
    ARCHIVED_EVENT,
    LINE_KEY,
    STRING,
    TIMESTAMP,
    TIME_ORDER,
    build_schema,
    select_fields,
)
from linepulse.sinks.files import append_once
from linepulse.sinks.versioned import VersionedTable
from linepulse.storage import Folder
from linepulse.streaming.runtime import StreamConfig, computed_once
from linepulse.streaming.throttle import StreamDeduplicator

LOW_BATTERY_STATES = ("LOW", "ULTRA_LOW")
BATTERY_ALERT = select_fields(
    ARCHIVED_EVENT,
    "arrival_seq",
    "dev_eui",
    "battery_status",
    "battery_mv",
    "edge_ingest_time",
    *LINE_KEY,
)
SILENCE_ALERT = build_schema(
    dev_eui=STRING, last_seen=TIMESTAMP, alert_at=TIMESTAMP, resumed_at=TIMESTAMP
)

# ``alerted_for`` is the ``last_seen`` timestamp for which the device's latest alert was raised.
_SILENCE_STATE = build_schema(
    dev_eui=STRING, last_seen=TIMESTAMP, alerted_for=TIMESTAMP
)


def low_batteries(events: DataFrame) -> DataFrame:
    """Return the events with a low battery status, which may trigger an alert."""
    is_low = col("battery_status").isin(*LOW_BATTERY_STATES)
    return events.where(is_low).select(*BATTERY_ALERT.names)


def regular_reports(events: DataFrame) -> DataFrame:
    """Return the events that act as heartbeats, excluding scales as they report only when used."""
    return events.where(col("metric") != WEIGHT).select(
        "dev_eui", "metric", *TIME_ORDER
    )


def start_battery_alerts(
    events: DataFrame,
    destination: str,
    progress: StreamConfig,
    repeat_after: timedelta = DAY,
) -> StreamingQuery:
    """Append an alert per device and low battery state, at most once every ``repeat_after``."""
    spark = events.sparkSession
    order_cols = ["arrival_seq"]
    rule = ThrottleRule(("dev_eui", "battery_status"), hold=repeat_after)
    deduplicator = StreamDeduplicator(
        progress.notes(spark) / "anchors", rule, order_cols
    )

    def write_alerts(batch_df: DataFrame, batch_label: str) -> None:
        with deduplicator.kept(batch_df, batch_label) as alerts_df:
            append_once(alerts_df, Folder(spark, destination), batch_label)

    return progress.for_each_batch(
        low_batteries(events), "battery", write_alerts, order=order_cols
    )


def start_silence_alerts(
    events: DataFrame,
    destination: str,
    progress: StreamConfig,
    limit: timedelta = 2 * HOUR,
) -> StreamingQuery:
    """Append an alert when a device is silent for longer than ``limit``, and again when it resumes.

    The current time is the maximum event time across all devices, at microsecond precision, so an
    alert neither waits for the silent device nor depends on the wall clock.
    """
    spark = events.sparkSession
    alerts_dir = Folder(spark, destination)
    state_table = VersionedTable(progress.notes(spark) / "devices", _SILENCE_STATE)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if state_table.has(batch_label):
            return
        with computed_once(
            _find_candidate_gaps(state_table.read(), batch_df, limit)
        ) as gaps_df:
            max_event_time = gaps_df.agg(F.max("last_seen")).scalar()
            is_open = col("resumed_at").isNull()
            last_seen = col("last_seen")
            is_silent = coalesce("resumed_at", max_event_time) > col("alert_at")
            is_unreported = ~is_open | ~last_seen.eqNullSafe(col("alerted_for"))
            alerts_df = gaps_df.where(is_silent & is_unreported).select(
                *SILENCE_ALERT.names
            )
            state_df = gaps_df.where(is_open).withColumn(
                "alerted_for", when(is_silent, last_seen)
            )
            append_once(alerts_df, alerts_dir, batch_label)
            state_table.commit(state_df, batch_label)

    return progress.for_each_batch(regular_reports(events), "silence", process_batch)


def _find_candidate_gaps(
    state_df: DataFrame, reports_df: DataFrame, limit: timedelta
) -> DataFrame:
    """Return every reporting gap that may exceed ``limit``, including each device's open gap.

    No such gap fits inside a time bucket of that length, so each bucket is first aggregated to
    its earliest and latest timestamp, regardless of how many events a device sent.
    """
    event_time = col("edge_ingest_time")
    buckets_df = (
        reports_df.groupBy("dev_eui", period_number(event_time, limit).alias("period"))
        .agg(F.min(event_time).alias("since"), F.max(event_time).alias("last_seen"))
        .drop("period")
    )
    device_window = Window.partitionBy("dev_eui").orderBy("since", "last_seen")
    return (
        state_df.withColumn("since", col("last_seen"))
        .unionByName(buckets_df, allowMissingColumns=True)
        .select(
            "dev_eui",
            F.max("last_seen").over(device_window).alias("last_seen"),
            F.max("alerted_for").over(device_window).alias("alerted_for"),
            lead("since").over(device_window).alias("resumed_at"),
        )
        .withColumn("alert_at", shift("last_seen", limit))
    )


def read_silence_alerts(spark: SparkSession, destination: str) -> DataFrame:
    """Return one row per silent period; ``resumed_at`` is null while it is ongoing."""
    alerts_df = Folder(spark, destination).read(SILENCE_ALERT)
    grouped_alerts = alerts_df.groupBy("dev_eui", "last_seen", "alert_at")
    return grouped_alerts.agg(F.max("resumed_at").alias("resumed_at"))
