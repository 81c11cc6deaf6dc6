"""Baseline mean and standard deviation per series, computed by iterative sigma clipping."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from linepulse.analytics.series import DEVICE_SERIES
from linepulse.functions.numbers import finite_or_null, is_finite
from linepulse.operators.joins import join_lookup
from linepulse.storage import materialize, materialize_step

# Dividing finite doubles by this factor keeps their sum from overflowing at any row count.
_HEADROOM = 2.0**64
_LARGEST_EXPONENT = 1023


def sigma_clipped_baselines(events: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Drop values more than ``n_sigma`` standard deviations from the mean until convergence.

    Each series is first reduced to a histogram of distinct values. Each iteration then aggregates
    the remaining values of the unconverged series, so no series has to fit in a single task.
    """
    readings = events.where(is_finite("value_num")).select(
        struct(*DEVICE_SERIES).alias("series"), col("value_num").alias("value")
    )
    histogram = readings.groupBy("series", "value").count()
    return materialize_step(lambda: _sigma_clip(histogram, n_sigma), "baselines")


def _sigma_clip(histogram: DataFrame, n_sigma: float) -> DataFrame:
    histogram = materialize(histogram, "histogram")
    # Divide first to avoid intermediate overflow when the bound itself fits in a double.
    scaled_mean = col("mean_value") / (1 + n_sigma)
    margin = col("sd_value") * (n_sigma / (1 + n_sigma))
    low = (scaled_mean - margin) * (1 + n_sigma)
    high = (scaled_mean + margin) * (1 + n_sigma)
    min_value = col("least")
    max_value = col("greatest")
    has_outliers = (min_value < max_value) & ((min_value < low) | (max_value > high))

    remaining = histogram.withColumn("total", lit(None).cast("long"))
    converged = []
    for iteration in count():
        moments = materialize(_moments(remaining), "moments")
        converged.append(
            moments.where(~has_outliers).withColumn("rounds", lit(iteration))
        )
        bounds = moments.where(has_outliers).withColumns({"low": low, "high": high})
        if bounds.isEmpty():
            break
        bounds = bounds.select("series", "total", "low", "high")
        with_bounds = join_lookup(
            remaining.select(histogram.columns), bounds, ["series"], "value"
        )
        remaining = materialize(
            with_bounds.where("value BETWEEN low AND high"), "histogram"
        )
    removed_count = (col("total") - col("kept")).alias("removed")
    return reduce(DataFrame.union, converged).select(
        "series.*", "kept", removed_count, "rounds", "mean_value", "sd_value"
    )


def _moments(histogram: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and sample standard deviation per series without overflow.

    Deviations are scaled by a power of two near the series' largest magnitude before squaring.
    """
    value = col("value")
    weight = col("count")
    n_values = F.sum("count")
    mean = coalesce(
        when(F.min(value) == F.max(value), F.min(value)),
        finite_or_null(F.sum(value * weight) / n_values),
        F.sum(value / _HEADROOM * weight) / n_values * _HEADROOM,
    )
    exponent = least(floor(log2(F.max(F.abs(value)))), lit(_LARGEST_EXPONENT))
    series_means = histogram.groupBy("series").agg(
        mean.alias("mean_value"), F.pow(2.0, exponent).alias("unit")
    )
    deviation = value / col("unit") - col("mean_value") / col("unit")
    variance = try_divide(F.sum(deviation * deviation * weight), n_values - 1)
    return (
        join_lookup(
            histogram, materialize(series_means, "centres"), ["series"], "value"
        )
        .groupBy("series", "mean_value", "unit")
        .agg(
            n_values.alias("kept"),
            coalesce(F.max("total"), n_values).alias("total"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (sqrt(variance) * col("unit")).alias("sd_value"),
        )
    )
