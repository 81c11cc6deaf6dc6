"""Queries on the production process: weights, machines and operating conditions."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.analytics import lines, weights
from linepulse.jobs.shifts import report_shifts
from linepulse.plans.trial import RunContext
from linepulse.sources.datasets import read_archive


def weight_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's daily process capability against the weight specification limits."""
    return weights.process_capability(read_archive(spark, data_dir))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weight percentiles for each line's pack and unit scales."""
    return weights.weight_quantiles(read_archive(spark, data_dir))


def weight_smoothing_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit scale's exponentially smoothed weight (EWMA) to reveal gradual drift."""
    return weights.smoothed_weights(read_archive(spark, data_dir))


def weight_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each unit scale's history at change points in its mean weight."""
    return weights.weight_segments(read_archive(spark, data_dir))


def machine_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's running and stopped intervals."""
    return lines.state_intervals(read_archive(spark, data_dir))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time between failures and time to repair for each machine."""
    return lines.reliability(read_archive(spark, data_dir))


def output_per_machine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packed weight and rejects per running or stopped interval of each line's fryer."""
    return lines.output_per_interval(read_archive(spark, data_dir))


def weighings_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each unit weighing to its line's latest oil temperature and humidity."""
    return lines.with_latest_conditions(read_archive(spark, data_dir))


def line_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize production, yield, availability and temperature in one row per line and day."""
    return lines.daily_scorecard(read_archive(spark, data_dir))


def shift_effectiveness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, performance, quality and their product (OEE) per planned shift."""
    ctx = RunContext(spark, data_dir)
    inputs = ctx.source("canonical_events"), ctx.source("shift_calendar")
    return report_shifts(spark, *inputs, ctx.output)
