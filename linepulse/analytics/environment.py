"""Ambient temperature and humidity reports for production lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from linepulse.functions.instants import HOUR, period_start
from linepulse.functions.numbers import finite_or_null, is_finite
from linepulse.operators.runs import find_runs
from linepulse.operators.signals import is_environment
from linepulse.schemas import LINE_KEY, TIME_ORDER

# Allowed range (inclusive) for each quantity, in degrees Celsius and percent respectively.
ALLOWED_BANDS = {"temperature": (18.0, 32.0), "humidity": (30.0, 70.0)}


def hourly_environment_stats(events: DataFrame) -> DataFrame:
    """Compute hourly temperature, humidity and battery statistics per line."""
    agg_exprs = [
        agg_func(finite_or_null(quantity)).alias(f"{name}_{quantity}")
        for quantity in ("temperature", "humidity")
        for name, agg_func in {"min": F.min, "mean": avg, "max": F.max}.items()
    ]
    return (
        events.where(is_environment())
        .groupBy(*LINE_KEY, period_start("edge_ingest_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            count_distinct("dev_eui").alias("devices"),
            *agg_exprs,
            F.min("battery_mv").alias("min_battery_mv"),
        )
    )


def detect_excursions(
    events: DataFrame, bands: Mapping[str, tuple[float, float]] = ALLOWED_BANDS
) -> DataFrame:
    """Find each sensor's runs of readings above or below the allowed band, with their peaks."""
    quantities = [
        struct(
            lit(name).alias("quantity"),
            col(name).alias("value"),
            when(col(name) < low, "LOW").when(col(name) > high, "HIGH").alias("side"),
        )
        for name, (low, high) in bands.items()
    ]
    sign = when(col("side") == "LOW", -1).otherwise(1)
    readings = (
        events.where(is_environment())
        .select("dev_eui", *TIME_ORDER, inline(array(*quantities)))
        .where(is_finite("value"))
        .withColumn("outward", sign * col("value"))
    )
    runs = find_runs(
        readings,
        ["dev_eui", "quantity"],
        ["side"],
        from_first=["arrival_seq"],
        greatest=["outward"],
    )
    return runs.where(col("side").isNotNull()).select(
        "quantity",
        col("arrival_seq").alias("first_seq"),
        "dev_eui",
        "side",
        "started_at",
        "ended_at",
        col("events").alias("readings"),
        (sign * col("outward")).alias("peak_value"),
    )
