"""Machine learning queries on the event archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linepulse.jobs import learning
from linepulse.models.activity_clusters import cluster_line_days
from linepulse.models.forecast import forecast_hourly_output
from linepulse.models.line_anomalies import score_line_hours
from linepulse.models.yield_causes import explain_poor_days
from linepulse.plans.trial import RunContext
from linepulse.sources.datasets import read_archive

TRAINING_END = datetime(2025, 3, 8, tzinfo=UTC)
FORECAST_DAY = datetime(2025, 3, 9, tzinfo=UTC)


def reject_risk_model(
    spark: SparkSession, data_dir: str, until: datetime = TRAINING_END
) -> DataFrame:
    """Train a model of out-of-spec weight risk and score units after the training cutoff."""
    ctx = RunContext(spark, data_dir)
    return learning.learn_reject_risk(
        spark, ctx.source("canonical_events"), ctx.output, until
    )


def machine_stop_early_warning(
    spark: SparkSession, data_dir: str, until: datetime = TRAINING_END
) -> DataFrame:
    """Train a model to predict machine stops and score running-state events after the cutoff."""
    ctx = RunContext(spark, data_dir)
    return learning.learn_stop_warning(
        spark, ctx.source("canonical_events"), ctx.output, until
    )


def production_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual hourly packed weight per line for the given day."""
    return forecast_hourly_output(read_archive(spark, data_dir), day)


def line_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster line-days by their time-of-day activity profile."""
    return cluster_line_days(read_archive(spark, data_dir))


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each line and hour."""
    return score_line_hours(read_archive(spark, data_dir))


def yield_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes of each line's low-yield days: conditions, stops and scale mean shifts."""
    return explain_poor_days(read_archive(spark, data_dir))
