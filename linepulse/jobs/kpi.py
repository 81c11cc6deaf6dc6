"""Batch jobs that compute, refresh, compact and correct the daily KPIs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linepulse import schemas
from linepulse.analytics.kpi_history import closing_values, reconcile
from linepulse.functions.instants import utc_date
from linepulse.operators import kpi, records
from linepulse.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from linepulse.sinks.files import generate_batch_label, overwrite_partitions
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources import offsets
from linepulse.sources.bus import Bus, open_bus
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder, materialize

# Each KPI row stores its accumulator so new weighings can be merged without rereading the archive.
_DAILY_KPI = build_schema(
    kpi.KPI_GROUP,
    kpi.KPI_ACCUMULATOR,
    old_value=DOUBLE,
    value_num=DOUBLE,
    new_weighings=LONG,
)
RESTATED_KPI = build_schema(
    tenant_id=STRING,
    line_id=STRING,
    kpi_date=DATE,
    kpi_type=STRING,
    reported_value=DOUBLE,
    value_num=DOUBLE,
    merge_action=STRING,
)


def backfill_kpis(
    spark: SparkSession,
    source: str,
    destination: str,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
) -> DataFrame:
    """Compute both KPIs from the archive at ``source``, publish them to a bus and return them.

    Unlike the streaming service, this counts every weighing, however late it arrived.
    """
    events = read_table(spark, source, schemas.CANONICAL_EVENT)
    aggregates = materialize(kpi.aggregate_windows(events, rules), "kpis")
    publish_changed_kpis(
        kpi.to_kpi_events(aggregates, datetime.now(UTC)), open_bus(spark, destination)
    )
    return kpi.kpi_report(aggregates)


def publish_changed_kpis(updates: DataFrame, bus: Bus) -> None:
    """Publish the KPI events whose value differs from the latest one on the bus."""
    if bus.may_hold([schemas.KPI_TOPIC]):
        published = records.decode_kpi_events(bus.read([schemas.KPI_TOPIC]))
        updates = kpi.get_changed_values(updates, records.valid_records(published))
    bus.publish(records.to_kpi_messages(updates), generate_batch_label("kpi-backfill"))


def daily_kpi_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the incrementally refreshed daily KPI table.

    ``old_value`` is a row's value at the initial load, and ``new_weighings`` counts the weighings
    added by later refreshes.
    """
    return VersionedTable(Folder(spark, path), _DAILY_KPI, day=utc_date("window_start"))


def refresh_daily_kpis(
    spark: SparkSession, archive: str, source: str, table: str
) -> DataFrame:
    """Merge the weighings on the bus ``source`` into the daily KPI table and return the table.

    The ``archive`` is read only for the initial load, when the table does not exist yet. A refresh
    decodes only new messages and rewrites only the date partitions with new weighings. Offsets are
    committed together with the data, so no message is applied twice.
    """
    kpi_table = daily_kpi_table(spark, table)
    if kpi_table.version == 0:
        events = read_table(spark, archive, schemas.CANONICAL_EVENT)
        kpi_table.commit(_initial_daily_kpis(events), "archive")

    applied_offsets = kpi_table.note
    messages = offsets.filter_unapplied(
        open_bus(spark, source).read([schemas.PARSED_TOPIC]), applied_offsets
    )
    required_columns = [*schemas.ARRIVAL_ORDER, *kpi.WEIGHING_FIELDS, "fault"]
    decoded = materialize(
        records.decode_canonical(messages).select(*required_columns), "decoded"
    )
    if (updated_offsets := offsets.extend_offset_ranges(applied_offsets, decoded)) != (
        applied_offsets or []
    ):
        new_weighings = kpi.extract_weighings(records.timed_events(decoded))
        refreshed = _add_weighings(
            kpi_table.read(kpi_table.days_of(new_weighings)), new_weighings
        )
        kpi_table.commit(refreshed, "refresh", note=updated_offsets)
    return kpi_table.read()


def _initial_daily_kpis(events: DataFrame) -> DataFrame:
    value = kpi.kpi_value()
    zero = lit(0).cast("long")
    aggregates = kpi.merge_accumulators(kpi.extract_weighings(events))
    return aggregates.withColumns(
        {"old_value": value, "value_num": value, "new_weighings": zero}
    )


def _add_weighings(daily_kpis: DataFrame, weighings: DataFrame) -> DataFrame:
    increments = weighings.select(*kpi.KPI_GROUP.names, *kpi.KPI_ACCUMULATOR.names)
    increments = increments.withColumn("new_weighings", col("weighings"))
    return (
        daily_kpis.unionByName(increments, allowMissingColumns=True)
        .groupBy(*kpi.KPI_GROUP.names)
        .agg(
            *kpi.accumulator_sums(),
            F.max("old_value").alias("old_value"),
            F.sum("new_weighings").alias("new_weighings"),
        )
        .withColumn("value_num", kpi.kpi_value())
    )


def compact_kpi_history(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Overwrite each day's partition with its closing KPI values and return the stored table."""
    closing_kpis = closing_values(read_table(spark, source, schemas.KPI_SNAPSHOT))
    table = Folder(spark, destination)
    overwrite_partitions(closing_kpis.hint("rebalance", "kpi_date"), table, "kpi_date")
    return table.read(closing_kpis.schema)


def restated_kpi_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of reconciled daily KPIs. Its journal logs every insert and correction."""
    return VersionedTable(Folder(spark, path), RESTATED_KPI, day=col("kpi_date"))


def restate_kpis(
    spark: SparkSession, snapshots: str, archive: str, table: str
) -> DataFrame:
    """Reconcile the reported KPIs against the archive, upsert the result and return it."""
    reported = read_table(spark, snapshots, schemas.KPI_SNAPSHOT)
    events = read_table(spark, archive, schemas.CANONICAL_EVENT)
    restated = materialize(reconcile(reported, events), "restated")

    kpi_table = restated_kpi_table(spark, table)
    changes = restated.subtract(kpi_table.read(kpi_table.days_of(restated)))
    if days := kpi_table.days_of(changes):
        keys = [*schemas.LINE_KEY, "kpi_date", "kpi_type"]
        old = kpi_table.read(days).alias("old")
        new = changes.alias("new")
        join_condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in keys
        ]
        upserted = old.join(new, join_condition, "left_anti").unionByName(changes)
        change_log = changes.where(col("merge_action").isin("INSERTED", "CORRECTED"))
        kpi_table.commit(
            upserted.hint("rebalance", "kpi_date"), "restatement", journal=change_log
        )
    return restated
