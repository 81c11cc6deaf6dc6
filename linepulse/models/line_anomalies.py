"""Multivariate anomaly detection on each line's hourly signals.

Low oil temperature is normal while the fryer is stopped but anomalous while it runs, so per-signal
thresholds are not enough. A multivariate Gaussian is fitted to each line's hourly signals, and
each hour is scored by its Mahalanobis distance over its non-null signals.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import HOUR, period_start
from linepulse.functions.numbers import finite_or_null
from linepulse.operators import signals
from linepulse.operators.groups import apply_per_group
from linepulse.operators.kpi import PACK_SCALE, UNIT_SCALE, is_weighing
from linepulse.schemas import DOUBLE, LINE_KEY, STRING, build_schema

# Minimum standard deviation per signal, to avoid false positives on near-constant signals.
NOISE_FLOORS = {
    "oil_temp": 0.5,
    "air_temp": 0.2,
    "humidity": 1.0,
    "unit_weight": 0.05,
    "pack_weight": 1.0,
    "running_share": 0.15,
}
_FIT_TAIL_PERCENT = 2.5
_FIT_PASSES = 8
_RIDGE = 0.01


def hourly_signals(events: DataFrame) -> DataFrame:
    """Average each signal per line and hour, dropping hours where all signals are null."""
    signal_exprs = {
        "oil_temp": signals.oil_temperature().or_null,
        "air_temp": signals.air("temperature").or_null,
        "humidity": signals.air("humidity").or_null,
        "unit_weight": when(is_weighing(UNIT_SCALE), finite_or_null("value_num")),
        "pack_weight": when(is_weighing(PACK_SCALE), finite_or_null("value_num")),
        "running_share": when(
            signals.is_machine_state(), col("value_bool").cast("double")
        ),
    }
    return (
        events.where(all_not_null(*LINE_KEY))
        .groupBy(*LINE_KEY, period_start("edge_ingest_time", HOUR).alias("hour_start"))
        .agg(
            *(
                finite_or_null(avg(signal_exprs[name])).alias(name)
                for name in NOISE_FLOORS
            )
        )
        .dropna(how="all", subset=list(NOISE_FLOORS))
    )


def score_line_hours(events: DataFrame, anomaly_threshold: float = 4.0) -> DataFrame:
    """Return ``hourly_signals`` with ``anomaly_score``, ``leading_signal`` and ``is_anomaly``.

    The score is an approximate z-score, regardless of which signals are present. The leading
    signal is the one least well predicted by the others. Each task holds one line's hourly means,
    so its memory use is bounded by the time range rather than the event volume.
    """
    hours = hourly_signals(events)
    schema = build_schema(hours.schema, anomaly_score=DOUBLE, leading_signal=STRING)
    scored = apply_per_group(hours, LINE_KEY, _score_line, schema)
    return scored.withColumn("is_anomaly", col("anomaly_score") > anomaly_threshold)


def _score_line(hours: pa.Table) -> pa.Table:
    signal_names = [
        name for name in NOISE_FLOORS if hours[name].null_count < hours.num_rows
    ]
    values = np.column_stack([hours[name].to_numpy() for name in signal_names])
    observed = ~np.isnan(values)

    # Winsorize before fitting so that outliers do not inflate the variance.
    percentiles = [_FIT_TAIL_PERCENT, 100 - _FIT_TAIL_PERCENT]
    winsorized = np.clip(
        values, *np.nanpercentile(values, percentiles, axis=0, method="nearest")
    )
    center = np.nanmean(winsorized, axis=0)
    noise_floors = np.array([NOISE_FLOORS[name] for name in signal_names])
    scale = np.hypot(np.nanstd(winsorized, axis=0), noise_floors)
    mean, covariance = _fit_gaussian(
        (winsorized - center) / scale, observed, (noise_floors / scale) ** 2 + _RIDGE
    )

    deviations = np.where(
        observed, np.clip((values - center) / scale - mean, -1e12, 1e12), 0.0
    )
    precision = _observed_precision(covariance, observed)
    weighted_deviations = np.einsum("hij,hj->hi", precision, deviations)
    conditional_z_sq = weighted_deviations**2 / np.where(
        observed, np.einsum("hii->hi", precision), 1.0
    )
    leading_signal = np.array(signal_names)[
        np.where(observed, conditional_z_sq, -1.0).argmax(axis=1)
    ]

    # The Wilson-Hilferty transform converts a chi-squared distance to an approximate z-score.
    dof = observed.sum(axis=1)
    variance = 2 / (9 * dof)
    score = (
        np.cbrt((weighted_deviations * deviations).sum(axis=1) / dof) - 1 + variance
    ) / np.sqrt(variance)
    scored = hours.append_column("anomaly_score", pa.array(score))
    return scored.append_column("leading_signal", pa.array(leading_signal, pa.string()))


def _fit_gaussian(
    values: np.ndarray, observed: np.ndarray, noise_variance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate mean and covariance by expectation-maximization, which handles missing values."""
    mean = np.zeros(len(noise_variance))
    covariance = np.eye(len(noise_variance))
    for _ in range(_FIT_PASSES):
        gain = covariance @ _observed_precision(covariance, observed)
        imputed = mean + np.einsum(
            "hij,hj->hi", gain, np.where(observed, values - mean, 0.0)
        )
        conditional_cov = (covariance - gain @ covariance).mean(axis=0)
        mean = imputed.mean(axis=0)
        sample_cov = (imputed - mean).T @ (imputed - mean) / len(values)
        covariance = (
            sample_cov
            + conditional_cov
            + np.diag(noise_variance * observed.mean(axis=0))
        )
    return mean, covariance


def _observed_precision(covariance: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Return each hour's precision matrix over its observed signals, zeroing the missing ones."""
    pair_mask = observed[:, :, None] & observed[:, None, :]
    return (
        np.linalg.inv(np.where(pair_mask, covariance, np.eye(len(covariance))))
        * pair_mask
    )
