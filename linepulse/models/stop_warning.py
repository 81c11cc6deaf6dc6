"""Predict the probability that a running machine stops by its next report.

Planned stops recur at the same time of day, and unplanned ones follow high oil temperatures. A
logistic regression combines the machine's stop rate for that time with the line's oil temperature.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, pmod, rint

from linepulse.functions.instants import DAY, HOUR, MINUTE, period_number
from linepulse.models import fitting
from linepulse.operators import signals
from linepulse.operators.joins import join_lookup, with_latest_readings
from linepulse.operators.scans import lead
from linepulse.operators.timeline import Timeline
from linepulse.schemas import LINE_KEY, TIME_ORDER
from linepulse.storage import materialize

_SLOT = 30 * MINUTE
_STOP_RATE_KEY = ["dev_eui", "slot"]
# Scale up the stop rate (``habit``) so that it is regularized less than the many oil features.
_FEATURES = [
    *fitting.linear_spline_basis("oil", fitting.OIL_KNOTS),
    "4 * habit",
    "4 * habit * habit",
]


def build_stop_examples(events: DataFrame) -> DataFrame:
    """Build point-in-time features and a ``stops`` label per running report with a successor."""
    readings = {"oil": signals.oil_temperature()}
    reports = with_latest_readings(
        events,
        LINE_KEY,
        signals.is_machine_state(),
        readings,
        max_age=3 * HOUR,
        strictly_before=True,
    ).select("dev_eui", *TIME_ORDER, "value_bool", rint("oil.value").alias("oil"))
    slot = pmod(period_number("edge_ingest_time", _SLOT), lit(DAY // _SLOT))
    return (
        Timeline.of(materialize(reports, "reports"), ["dev_eui"], TIME_ORDER)
        .annotate(still_runs=lead("value_bool"), known_at=lead("edge_ingest_time"))
        .rows.where(col("value_bool") & col("known_at").isNotNull())
        .select(
            "dev_eui",
            *TIME_ORDER,
            "oil",
            "known_at",
            slot.alias("slot"),
            (~col("still_runs")).alias("stops"),
        )
    )


@dataclass(frozen=True)
class StopWarningModel:
    """Historical stop counts per machine and time slot, and the regression that uses them."""

    habits: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def train(cls, examples: DataFrame, cutoff: datetime) -> StopWarningModel:
        """Train on the ``build_stop_examples`` rows whose label was known before ``cutoff``."""
        history = examples.where(col("known_at") < cutoff)
        count_aggs = count("*").alias("seen"), count_if("stops").alias("stopped")
        stop_counts = materialize(
            history.groupBy(*_STOP_RATE_KEY).agg(*count_aggs), "habits"
        )

        # Use a leave-one-out stop rate to avoid target leakage.
        stop_rate = _smoothed_stop_rate(
            col("stopped") - col("stops").cast("long"), col("seen") - 1
        )
        with_counts = join_lookup(
            history, stop_counts, _STOP_RATE_KEY, spread_by="arrival_seq"
        )
        training_data = with_counts.select("oil", stop_rate.alias("habit"), "stops")
        return cls(
            stop_counts,
            fitting.fit_logistic(training_data, "stops", _FEATURES, shrinkage=1.0),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.habits.write.parquet(f"{path}/habits")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StopWarningModel:
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/habits"),
            LogisticRegressionModel.load(f"{path}/regression"),
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``risk``. Machines with no history are scored on oil temperature alone."""
        risk = fitting.predict_probability(self.regression, _FEATURES)
        return (
            join_lookup(examples, self.habits, _STOP_RATE_KEY, spread_by="arrival_seq")
            .withColumn(
                "habit",
                coalesce(_smoothed_stop_rate(col("stopped"), col("seen")), lit(0.0)),
            )
            .select(*examples.columns, risk.alias("risk"))
        )


def _smoothed_stop_rate(stop_count: Column, report_count: Column) -> Column:
    """Return the stop rate, shrunk toward zero for small samples and rounded to two decimals."""
    return rint(100 * stop_count / (report_count + 1)) / 100
