"""Tables of current values, upserted after every micro-batch.

The table is the only state. Each batch is merged with it and committed as its next version under
the batch's label, which makes retries idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from linepulse import schemas
from linepulse.analytics.kpi_history import KPI_SERIES
from linepulse.jobs.support import run_concurrently
from linepulse.operators import records
from linepulse.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from linepulse.sinks.files import append_once
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources.bus import open_bus
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder
from linepulse.streaming.runtime import StreamConfig, computed_once

# Each struct starts with its event's time and arrival sequence, so ``max`` selects the latest.
_LAST_SEEN_STATE = build_schema(
    last_seen=TIMESTAMP,
    last_seq=LONG,
    tenant_id=STRING,
    line_id=STRING,
    device_name=STRING,
    f_cnt=INT,
)
_BATTERY_STATE = build_schema(
    battery_at=TIMESTAMP, battery_seq=LONG, battery_mv=INT, battery_status=STRING
)
_DEVICE_STATE = build_schema(
    build_schema(dev_eui=STRING, first_seen=TIMESTAMP, events=LONG),
    _LAST_SEEN_STATE,
    _BATTERY_STATE,
)


def current_kpi_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding the latest value of each line's KPIs."""
    return VersionedTable(Folder(spark, path), schemas.KPI_SNAPSHOT)


def start_current_kpis(
    spark: SparkSession,
    history: str,
    source: str,
    destination: str,
    quarantine: str,
    progress: StreamConfig,
) -> StreamingQuery:
    """Upsert into ``current_kpi_table``; a late or duplicate update never replaces a newer one.

    Args:
        history: The KPI snapshots used to initialize the table if it does not exist yet.
        source: The bus with the KPI topic.
        destination: The table's directory.
        quarantine: The table for undecodable and incomplete records.
        progress: The checkpoint and trigger settings.
    """
    table = current_kpi_table(spark, destination)
    quarantine_dir = Folder(spark, quarantine)
    if table.version == 0:
        table.commit(
            _get_latest_values(read_table(spark, history, schemas.KPI_SNAPSHOT)),
            "history",
        )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        with computed_once(batch_df) as decoded_df:
            updates_df = records.valid_records(decoded_df)
            run_concurrently(
                spark,
                [
                    lambda: table.merge_once(
                        updates_df, batch_label, _get_latest_values
                    ),
                    lambda: append_once(
                        records.failed_records(decoded_df), quarantine_dir, batch_label
                    ),
                ],
            )

    decoded_df = records.decode_kpi_events(
        open_bus(spark, source).stream([schemas.KPI_TOPIC])
    )
    validated_df = records.require_fields(
        decoded_df, ["snapshot_time", "kpi_type", "kpi_key"]
    )
    return progress.for_each_batch(
        records.clear_valid_msg_values(validated_df),
        "current-kpis",
        upsert_batch,
        order=schemas.ARRIVAL_ORDER,
    )


def _get_latest_values(snapshots: DataFrame) -> DataFrame:
    latest_value = F.max(struct("snapshot_time", "value_num")).alias("newest")
    return (
        snapshots.groupBy(*KPI_SERIES).agg(latest_value).select(*KPI_SERIES, "newest.*")
    )


def device_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of each device's first and last event time, location and battery state."""
    return VersionedTable(Folder(spark, path), _DEVICE_STATE)


def device_reports(events: DataFrame) -> DataFrame:
    """Select the event columns that describe device state."""
    health_cols = ("f_cnt", "battery_mv", "battery_status")
    return events.select(
        "dev_eui", *schemas.TIME_ORDER, *schemas.LINE_KEY, "device_name", *health_cols
    )


def start_device_state(
    events: DataFrame, destination: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert into ``device_table``; a late event is counted but never overwrites newer state."""
    event_time = col("edge_ingest_time")
    arrival_seq = col("arrival_seq")
    reports_df = device_reports(events)
    state_updates_df = reports_df.withColumns(
        {
            "first_seen": event_time,
            "events": lit(1).cast("long"),
            "last_seen": event_time,
            "last_seq": arrival_seq,
            "battery_at": event_time,
            "battery_seq": arrival_seq,
        }
    ).select(*_DEVICE_STATE.names)
    table = device_table(events.sparkSession, destination)
    return progress.for_each_batch(
        state_updates_df,
        "devices",
        lambda batch_df, batch_label: table.merge_once(
            batch_df, batch_label, _merge_states
        ),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    battery_state = when(col("battery_mv").isNotNull(), struct(*_BATTERY_STATE.names))
    return (
        states.groupBy("dev_eui")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("events").alias("events"),
            F.max(struct(*_LAST_SEEN_STATE.names)).alias("sighting"),
            F.max(battery_state).alias("battery"),
        )
        .select("dev_eui", "first_seen", "events", "sighting.*", "battery.*")
    )
