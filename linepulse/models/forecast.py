"""Forecast each line's hourly packed weight over one day."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    when,
)

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import DAY, EPOCH, HOUR, micros, period_number, shift
from linepulse.functions.numbers import finite_or_null, floor_divide, is_finite
from linepulse.operators.kpi import PACK_SCALE, is_weighing
from linepulse.schemas import LINE_KEY

_HOURS = DAY // HOUR


def forecast_hourly_output(
    events: DataFrame, start: datetime, half_life: timedelta = 7 * DAY
) -> DataFrame:
    """Return forecast and actual weights for the 24 hours from ``start``, per line with history.

    Lines follow shift schedules, so the forecast is the line's typical pack count for that hour
    times its mean pack weight, both exponentially weighted by recency. The count is the median of
    a Poisson distribution at the historical rate, since the median minimizes absolute error.
    """
    decay = 0.5 ** (DAY / half_life)
    line_window = Window.partitionBy(*LINE_KEY)
    effective_days = (1 - F.pow(decay, "days_known")) / (1 - decay)
    median_packs = floor(col("packs") / effective_days + 1 / 3)
    pack_weight = try_divide(
        F.sum("weight").over(line_window), F.sum("packs").over(line_window)
    )
    hour_start = timestamp_micros(col("hour") * micros(HOUR) + micros(start - EPOCH))
    return _history_by_hour(events, start, decay).select(
        *LINE_KEY,
        hour_start.alias("hour_start"),
        coalesce("actual", lit(0.0)).alias("actual_weight"),
        greatest(finite_or_null(median_packs * pack_weight), lit(0.0)).alias(
            "forecast_weight"
        ),
    )


def _history_by_hour(events: DataFrame, start: datetime, decay: float) -> DataFrame:
    """Sum decayed ``packs`` and ``weight``, and ``actual``, for all 24 hours of each known line."""
    ingest_time = col("edge_ingest_time")
    weight = col("value_num")
    age_days = col("days_back")
    hour_offset = period_number(shift(ingest_time, EPOCH - start), HOUR)
    decay_factor = when(age_days > 0, F.pow(decay, age_days - 1))
    metrics = struct(
        F.sum(decay_factor).alias("packs"),
        F.sum(decay_factor * weight).alias("weight"),
        F.sum(when(age_days == 0, weight)).alias("actual"),
    )
    metrics_by_hour = map_from_entries(collect_list(struct("hour", "figures")))
    return (
        events.where(
            is_weighing(PACK_SCALE) & is_finite(weight) & all_not_null(*LINE_KEY)
        )
        .where(ingest_time < start + DAY)
        .withColumn("days_back", -floor_divide(hour_offset, _HOURS))
        .groupBy(*LINE_KEY, pmod(hour_offset, lit(_HOURS)).alias("hour"))
        .agg(metrics.alias("figures"), F.max(age_days).alias("days_known"))
        .groupBy(*LINE_KEY)
        .agg(metrics_by_hour.alias("by_hour"), F.max("days_known").alias("days_known"))
        .where(col("days_known") > 0)
        .withColumn("hour", explode(sequence(lit(0).cast("long"), lit(_HOURS - 1))))
        .withColumn("figures", try_element_at("by_hour", "hour"))
        .select(*LINE_KEY, "days_known", "hour", "figures.*")
    )
