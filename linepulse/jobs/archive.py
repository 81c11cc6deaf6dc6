"""Batch jobs that merge into the event archive, republish it and load tables from it."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from linepulse import schemas
from linepulse.analytics.devices import assignment_history
from linepulse.functions.instants import utc_date
from linepulse.jobs.support import run_concurrently
from linepulse.operators import records
from linepulse.operators.routing import route_by_process
from linepulse.operators.validation import REQUIRED_FIELDS
from linepulse.sinks import warehouse
from linepulse.sinks.files import append_new_rows
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources import offsets
from linepulse.sources.bus import open_bus, publish_new
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder, materialize

EVENT_KEY = ("dev_eui", "metric", "edge_ingest_time", "f_cnt")

_MERGED_EVENT = schemas.build_schema(
    schemas.CANONICAL_EVENT, merge_action=schemas.STRING
)
_READINGS = {
    schemas.SENSOR_ENV: ("temperature",),
    schemas.SENSOR_SCALE: ("weight",),
    schemas.MACHINE: ("value", "value_bool"),
}


def republish_archive(spark: SparkSession, source: str, destination: str) -> None:
    """Publish the archive to the parsed topic, preserving arrival order per device."""
    events = read_table(spark, source, schemas.ARCHIVED_EVENT)
    messages = records.to_canonical_messages(events, "dev_eui", ["arrival_seq"])
    publish_new(
        open_bus(spark, destination), messages, "republish", [schemas.PARSED_TOPIC]
    )


def quarantine_undecodable(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Append records the loader cannot decode to a quarantine table, and return the table."""
    messages = open_bus(spark, source).read(schemas.LOADED_TOPICS)
    failed_events = records.failed_records(records.decode_canonical(messages))
    failed_kpis = records.failed_records(records.decode_kpi_events(messages))
    table = Folder(spark, destination)
    append_new_rows(failed_events.unionByName(failed_kpis), table, schemas.POSITION)
    return table.read(schemas.QUARANTINED_MESSAGE)


def load_raw_tables(events: DataFrame, tables: warehouse.Warehouse) -> None:
    """Overwrite the events' dates in all three raw tables, even where a table gets no new rows."""
    days = warehouse.days_of(events, "edge_ingest_time")
    loads = route_by_process(events).items()
    run_concurrently(
        events.sparkSession,
        [partial(tables.replace_days, *load, days) for load in loads],
    )


def rebuild_tables(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Bulk-load the three raw tables from the archive and return daily statistics per table."""
    tables = warehouse.open_warehouse(spark, destination)
    load_raw_tables(read_table(spark, source, schemas.CANONICAL_EVENT), tables)
    table_dfs = [
        tables.read(table).select(
            lit(table.name).alias("target"),
            "edge_ingest_time",
            "dev_eui",
            reduce(or_, (col(name).isNotNull() for name in value_columns)).alias(
                "valued"
            ),
        )
        for table, value_columns in _READINGS.items()
    ]
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("target", utc_date("edge_ingest_time").alias("event_date"))
        .agg(
            count("*").alias("loaded_rows"),
            count_if("valued").alias("valued_rows"),
            count_distinct("dev_eui").alias("devices"),
            F.min("edge_ingest_time").alias("first_time"),
            F.max("edge_ingest_time").alias("last_time"),
        )
    )


def store_assignment_history(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Commit the device assignment history as a new version of the history table."""
    history = assignment_history(read_table(spark, source, schemas.ARCHIVED_EVENT))
    table = VersionedTable(Folder(spark, destination), history.schema)
    table.commit(history, "history")
    return table.read()


def merged_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Open the merged archive, which holds one row per ``EVENT_KEY``."""
    return VersionedTable(
        Folder(spark, path), _MERGED_EVENT, day=utc_date("edge_ingest_time")
    )


def merge_into_archive(
    spark: SparkSession, archive: str, source: str, table: str, quarantine: str
) -> DataFrame:
    """Upsert new parsed messages into the merged archive, rewriting only the affected dates.

    Args:
        archive: The events used to initialize the table if it does not exist yet.
        source: The bus to read incoming events from. The latest arrival per event key is kept.
        table: The folder of the merged archive.
        quarantine: The table for undecodable and incomplete records.

    Returns:
        The full table, with this merge's action for each row in ``merge_action``.
    """
    target = merged_archive(spark, table)
    if target.version == 0:
        events = read_table(spark, archive, schemas.ARCHIVED_EVENT)
        target.commit(
            _deduplicate_events(events, col("arrival_seq"), lit("KEPT")), "archive"
        )

    applied_offsets = target.note
    messages = offsets.filter_unapplied(
        open_bus(spark, source).read([schemas.PARSED_TOPIC]), applied_offsets
    )
    validated = records.require_fields(
        records.decode_canonical(messages), REQUIRED_FIELDS
    )
    decoded = materialize(records.clear_valid_msg_values(validated), "incoming")
    updated_offsets = offsets.extend_offset_ranges(applied_offsets, decoded)
    if updated_offsets == (applied_offsets or []):
        return target.read().withColumn("merge_action", lit("KEPT"))
    append_new_rows(
        records.failed_records(decoded), Folder(spark, quarantine), schemas.POSITION
    )

    arrival = struct(*schemas.ARRIVAL_ORDER).alias("arrival")
    incoming = records.valid_records(decoded).select(*schemas.CANONICAL_FIELDS, arrival)
    days = target.days_of(incoming)
    combined = (
        target.read(days)
        .drop("merge_action")
        .unionByName(incoming, allowMissingColumns=True)
    )
    action = (
        when(count("arrival") == 0, "KEPT")
        .when(count("arrival") == count("*"), "INSERTED")
        .otherwise("REPLACED")
    )
    # Existing rows have a null arrival. Wrapping it in a struct sorts them before incoming rows.
    merged = _deduplicate_events(combined, struct("arrival"), action)
    target.commit(merged, "merge", note=updated_offsets)
    current_action = when(target.day.isin(days), col("merge_action")).otherwise("KEPT")
    return target.read().withColumn("merge_action", current_action)


def _deduplicate_events(events: DataFrame, order: Column, action: Column) -> DataFrame:
    non_key_cols = [name for name in schemas.CANONICAL_FIELDS if name not in EVENT_KEY]
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            max_by(struct(*non_key_cols), order).alias("winner"),
            action.alias("merge_action"),
        )
        .select(*EVENT_KEY, "winner.*", "merge_action")
    )
