"""Predict the probability that a unit falls outside the weight band, before it is weighed.

Oil temperature and humidity affect unit weight, and each scale adds its own offset. The model
predicts the weight from these and derives the risk from the prediction variance. Offsets drift as
scales are reset or bumped, so the variance grows with the time since a scale was last observed.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from linepulse.functions.instants import DAY, HOUR, elapsed
from linepulse.functions.numbers import ratio_or_zero
from linepulse.models import fitting
from linepulse.operators import kpi, signals
from linepulse.operators.joins import join_lookup, with_latest_readings
from linepulse.schemas import LINE_KEY, TIME_ORDER
from linepulse.storage import Folder, materialize

_CONDITIONS = [
    *fitting.linear_spline_basis("oil", fitting.OIL_KNOTS),
    *fitting.linear_spline_basis("humidity", fitting.HUMIDITY_KNOTS),
]

# A scale's offset is an exponentially weighted mean residual, shrunk toward zero for small samples.
_OFFSET_HALF_LIFE = 6 * HOUR
_OFFSET_PRIOR_UNITS = 3
_MIN_VARIANCE = 1e-4


def build_unit_examples(
    events: DataFrame, rules: kpi.KpiRules = kpi.DEFAULT_RULES
) -> DataFrame:
    """Build one labeled example per weighed unit, with its line's latest sensor readings.

    ``deviation`` is the signed distance from the band's midpoint, in half band widths. It is null
    for implausible readings, which carry no information about the process.
    """
    is_unit = kpi.is_weighing(kpi.UNIT_SCALE) & col("value_num").isNotNull()
    humidity = signals.air("humidity").only_if(col("metric") != kpi.WEIGHT)
    readings = {"oil": signals.oil_temperature(), "air": humidity}
    deviation = (col("value_num") - rules.target) / (rules.high - rules.target)
    return with_latest_readings(
        events, LINE_KEY, is_unit, readings, max_age=3 * HOUR
    ).select(
        *TIME_ORDER,
        "dev_eui",
        col("oil.value").alias("oil"),
        col("air.value").alias("humidity"),
        rules.out_of_band.alias("rejected"),
        when(rules.is_plausible, deviation).alias("deviation"),
    )


@dataclass(frozen=True)
class Uncertainty:
    """Uncertainty of a predicted deviation. All fields except ``misreading_share`` are variances.

    Attributes:
        noise: Residual variance of units around the prediction.
        drift_per_day: Variance added per day since the scale was last observed.
        unknown_scale: Variance added for a scale that was never observed.
        unknown_oil: Variance added when the line has no recent oil temperature.
        misreading_share: Fraction of weighings that are implausible regardless of conditions.
    """

    noise: float
    drift_per_day: float
    unknown_scale: float
    unknown_oil: float
    misreading_share: float


@dataclass(frozen=True)
class RejectRiskModel:
    """Regression of weight on line conditions, with per-scale offsets and residual uncertainty."""

    conditions: LinearRegressionModel
    offsets: DataFrame
    uncertainty: Uncertainty

    @classmethod
    def train(cls, examples: DataFrame, cutoff: datetime) -> RejectRiskModel:
        """Train in two passes over the ``build_unit_examples`` rows before ``cutoff``."""
        training_data = examples.where(col("edge_ingest_time") < cutoff)
        valid_examples = training_data.where(col("deviation").isNotNull())
        regression = fitting.fit_linear(valid_examples, "deviation", _CONDITIONS)
        predictions = training_data.withColumn(
            "effect", fitting.linear_score(regression, _CONDITIONS)
        )
        scale_days = materialize(
            _summarize_scale_days(predictions, cutoff), "scale-days"
        )
        offset = F.sum("recent_residual") / (
            F.sum("recent_units") + _OFFSET_PRIOR_UNITS
        )
        offset_aggs = offset.alias("offset"), F.max("as_of").alias("as_of")
        offsets = materialize(
            scale_days.groupBy("dev_eui").agg(*offset_aggs), "offsets"
        )
        return cls(regression, offsets, _estimate_uncertainty(scale_days))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.conditions.save(f"{path}/conditions")
        self.offsets.write.parquet(f"{path}/offsets")
        folder = Folder(self.offsets.sparkSession, path)
        folder.remember("uncertainty", json.dumps(asdict(self.uncertainty)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RejectRiskModel:
        """Load a model written by ``save``."""
        return cls(
            LinearRegressionModel.load(f"{path}/conditions"),
            spark.read.parquet(f"{path}/offsets"),
            Uncertainty(**json.loads(Folder(spark, path).recall("uncertainty"))),
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``risk``. Only an example's scale, time and conditions are used, never its weight."""
        uncertainty = self.uncertainty
        effect = fitting.linear_score(self.conditions, _CONDITIONS)
        expected = effect + coalesce("offset", lit(0.0))
        drift = uncertainty.drift_per_day * F.abs(
            elapsed("as_of", "edge_ingest_time", DAY)
        )
        stddev = sqrt(
            coalesce(drift, lit(uncertainty.unknown_scale))
            + when(col("oil").isNull(), uncertainty.unknown_oil).otherwise(0.0)
            + max(uncertainty.noise, _MIN_VARIANCE)
        )
        p_underweight = _approx_normal_cdf((-1 - expected) / stddev)
        p_in_band = _approx_normal_cdf((1 - expected) / stddev) - p_underweight
        risk = 1 - p_in_band * (1 - uncertainty.misreading_share)
        with_offsets = join_lookup(
            examples, self.offsets, ["dev_eui"], spread_by="arrival_seq"
        )
        return with_offsets.select(*examples.columns, risk.alias("risk"))


def _summarize_scale_days(predictions: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate residuals per scale and 24-hour window, counting back from ``cutoff``."""
    age_days = elapsed("edge_ingest_time", lit(cutoff), DAY)
    residual = col("deviation") - col("effect")
    decay_factor = when(
        residual.isNotNull(), F.pow(0.5, age_days * (DAY / _OFFSET_HALF_LIFE))
    )
    return predictions.groupBy("dev_eui", ceil(-age_days).alias("day")).agg(
        count("*").alias("weighings"),
        count(residual).alias("units"),
        avg(residual).alias("level"),
        (var_pop(residual) * count(residual)).alias("squares"),
        var_pop("effect").alias("effect_variance"),
        F.sum(decay_factor * residual).alias("recent_residual"),
        F.sum(decay_factor).alias("recent_units"),
        F.max("edge_ingest_time").alias("as_of"),
    )


def _estimate_uncertainty(scale_days: DataFrame) -> Uncertainty:
    """Compute method-of-moments estimates, modeling each scale's offset as a random walk.

    Two daily means ``d`` days apart differ by ``d - 1/3`` days of drift plus their sampling noise.
    Well-sampled pairs of days get more weight, but weights are bounded so that no scale dominates.
    """
    scale_window = Window.partitionBy("dev_eui").orderBy("day")
    sampling_factor = try_divide(lit(1), "units") + try_divide(
        lit(1), lag("units").over(scale_window)
    )
    steps = scale_days.withColumns(
        {
            "step": col("level") - lag("level").over(scale_window),
            "span": col("day") - lag("day").over(scale_window) - 1 / 3,
            "sampling": sampling_factor,
        }
    )
    step_weight = F.pow(col("sampling") + 0.1, -2)
    noise = ratio_or_zero(F.sum("squares"), F.sum("units") - count("level"))
    drift = F.sum(step_weight * F.pow("step", 2)) - noise * F.sum(
        step_weight * col("sampling")
    )
    estimate_exprs = {
        "noise": noise,
        "drift_per_day": ratio_or_zero(drift, F.sum(step_weight * col("span"))),
        "unknown_scale": avg(F.pow("level", 2)),
        "unknown_oil": avg("effect_variance"),
        "misreading_share": (F.sum("weighings") - F.sum("units") + 0.5)
        / (F.sum("weighings") + 1),
    }
    estimates = steps.agg(
        *(greatest(expr, lit(0.0)).alias(name) for name, expr in estimate_exprs.items())
    )
    return Uncertainty(**estimates.first().asDict())


def _approx_normal_cdf(z_score: Column) -> Column:
    """Approximate the normal CDF with a logistic function, whose heavier tails suit real scales."""
    return 1 / (1 + exp(-1.702 * z_score))
