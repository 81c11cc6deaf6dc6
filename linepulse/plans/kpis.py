"""Queries for production and yield KPIs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linepulse.analytics import kpi_history, kpi_reports
from linepulse.jobs import kpi as kpi_jobs
from linepulse.operators import kpi, records
from linepulse.plans.trial import RunContext
from linepulse.schemas import KPI_TOPIC, PARSED_TOPIC
from linepulse.sources.datasets import read_archive, read_dataset
from linepulse.streaming.kpi_service import start_kpi_service
from linepulse.streaming.live_tables import current_kpi_table, start_current_kpis


def kpi_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish daily production and yield per line from the full archive."""
    ctx = RunContext(spark, data_dir)
    return kpi_jobs.backfill_kpis(spark, ctx.source("canonical_events"), ctx.topics)


def kpi_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI service with restarts and return the latest published value of each KPI."""
    ctx = RunContext(spark, data_dir)
    start_service = partial(
        start_kpi_service,
        source=ctx.inbox,
        destination=ctx.topics,
        quarantine=ctx.set_aside,
        progress=ctx.progress,
    )
    ctx.replay_messages("ingest_messages", [PARSED_TOPIC], start_service)
    return kpi.get_latest_values(records.decode_kpi_events(ctx.published(KPI_TOPIC)))


def stream_current_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates on top of the stored history and return current KPIs per line."""
    ctx = RunContext(spark, data_dir)
    start_service = partial(
        start_current_kpis,
        history=ctx.source("kpi_snapshots"),
        source=ctx.inbox,
        destination=ctx.output,
        quarantine=ctx.set_aside,
        progress=ctx.progress,
    )
    ctx.replay_messages("ingest_messages", [KPI_TOPIC], start_service)
    current_df = current_kpi_table(spark, ctx.output).read()
    return current_df.select(*kpi_history.KPI_SERIES, "snapshot_time", "value_num")


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the archive's daily KPI table from new messages and return it."""
    ctx = RunContext(spark, data_dir)
    inputs = ctx.source("canonical_events"), ctx.source("ingest_messages")
    return kpi_jobs.refresh_daily_kpis(spark, *inputs, ctx.output).drop(
        *kpi.KPI_ACCUMULATOR.names
    )


def kpi_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only KPI table to each day's closing values."""
    ctx = RunContext(spark, data_dir)
    return kpi_jobs.compact_kpi_history(spark, ctx.source("kpi_snapshots"), ctx.output)


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reported daily KPIs with the archive and correct the stored values."""
    ctx = RunContext(spark, data_dir)
    inputs = ctx.source("kpi_snapshots"), ctx.source("canonical_events")
    return kpi_jobs.restate_kpis(spark, *inputs, ctx.output)


def running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's cumulative daily production or yield after every weighing."""
    return kpi.running_kpis(read_archive(spark, data_dir))


def late_weighings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late weighings that the streaming job drops because their daily window has closed."""
    return kpi_reports.find_late_weighings(read_archive(spark, data_dir))


def late_data_kpi_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping late weighings affects each daily KPI under several grace periods."""
    return kpi_reports.grace_period_impact(read_archive(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up production and yield to line, tenant and fleet level, by day and overall."""
    return kpi_reports.roll_up_output(read_archive(spark, data_dir))


def kpi_by_local_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production and yield per eight-hour factory shift in local time."""
    return kpi_reports.output_by_shift(read_archive(spark, data_dir))


def worst_lines_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lines with the lowest yield for each day."""
    return kpi_reports.lowest_yield_lines(read_archive(spark, data_dir))


def kpi_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily closing KPI with the previous day's value and the prior seven-day mean."""
    return kpi_history.with_trailing_week_stats(
        read_dataset(spark, data_dir, "kpi_snapshots")
    )
