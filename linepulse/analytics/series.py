"""Generic time series reports: catalog, resampling, spike detection and correlations."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    nanvl,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
)

from linepulse.functions import statistics
from linepulse.functions.columns import all_not_null, with_column_evaluated_once
from linepulse.functions.instants import (
    HOUR,
    MICROSECOND,
    MINUTE,
    micros,
    period_number,
    shift,
)
from linepulse.functions.numbers import finite_or_null, is_finite
from linepulse.operators.kpi import WEIGHT
from linepulse.operators.timeline import CARRIED_OVER, Timeline
from linepulse.schemas import LINE_KEY, ROUTING, TIME_ORDER

DEVICE_SERIES = ("dev_eui", "metric")


def catalog(events: DataFrame) -> DataFrame:
    """Summarize each series: event and device counts, time span, null counts and value range."""
    return events.groupBy(*ROUTING).agg(
        count("*").alias("events"),
        count_distinct("dev_eui").alias("devices"),
        F.min("edge_ingest_time").alias("first_seen"),
        F.max("edge_ingest_time").alias("last_seen"),
        count_if(isnull("value_num") & isnull("value_bool")).alias("without_value"),
        count_if(isnull("event_time")).alias("without_event_time"),
        count_if(isnull("f_cnt")).alias("without_counter"),
        F.min(finite_or_null("value_num")).alias("min_value"),
        F.max(finite_or_null("value_num")).alias("max_value"),
    )


def resample(
    events: DataFrame, step: timedelta = 15 * MINUTE, max_age: timedelta = HOUR
) -> DataFrame:
    """Resample sensor readings to a regular grid, forward-filling each for less than ``max_age``.

    Only the latest reading as of each grid time is used, so each series is first reduced to one
    row per step. Window partition size then depends on the time range, not on the event volume.
    """
    first_step = period_number(shift("edge_ingest_time", step - MICROSECOND), step)
    last_fresh_step = period_number(
        shift("latest.edge_ingest_time", max_age - MICROSECOND), step
    )
    next_step = lead("first_step").over(
        Window.partitionBy(*DEVICE_SERIES).orderBy("first_step")
    )
    return (
        events.where(is_finite("value_num") & (col("metric") != WEIGHT))
        .groupBy(*DEVICE_SERIES, first_step.alias("first_step"))
        .agg(F.max(struct(*TIME_ORDER, "value_num")).alias("latest"))
        .withColumn("last_step", least(last_fresh_step, next_step - 1))
        .where(col("last_step") >= col("first_step"))
        .withColumn("step", explode(sequence("first_step", "last_step")))
        .select(
            *DEVICE_SERIES,
            timestamp_micros(col("step") * micros(step)).alias("grid_time"),
            "latest.value_num",
            col("latest.edge_ingest_time").alias("observed_at"),
        )
    )


def detect_spikes(
    events: DataFrame, lookback: int = 30, threshold: float = 4.0
) -> DataFrame:
    """Return readings whose absolute rolling z-score exceeds ``threshold``.

    The baseline mean and standard deviation come from the preceding ``lookback`` readings.
    """
    cols = ("arrival_seq", *DEVICE_SERIES, "edge_ingest_time", "value_num")
    readings = events.where(is_finite("value_num")).select(*cols)
    timeline = Timeline.of(readings, DEVICE_SERIES, TIME_ORDER).with_history(lookback)
    # Lag columns keep the arithmetic in codegen; a sliding window frame is several times slower.
    window = timeline.window()
    lags = {
        f"back_{n}": lag("value_num", n).over(window) for n in range(1, lookback + 1)
    }
    mean = expr(" + ".join(lags)) / lookback
    sum_squares = expr(" + ".join(f"pow({name} - baseline_mean, 2)" for name in lags))
    z_score = try_divide(col("value_num") - col("baseline_mean"), "baseline_sd")
    has_variance = least(*lags) < greatest(*lags)
    candidates = timeline.rows.withColumns(lags).where(
        ~col(CARRIED_OVER) & has_variance
    )
    return (
        with_column_evaluated_once(candidates, "baseline_mean", mean)
        .select(
            *cols,
            "baseline_mean",
            sqrt(sum_squares / (lookback - 1)).alias("baseline_sd"),
        )
        .withColumn("z_score", z_score)
        .where(nanvl(F.abs("z_score"), lit(0.0)) > threshold)
    )


def signal_correlations(events: DataFrame, min_hours: int = 12) -> DataFrame:
    """Correlate the hourly means of each pair of signals (device type and metric) on a line.

    The self-join runs after aggregating to hourly means and dropping signals with fewer than
    ``min_hours`` hours. The cost per line and hour therefore depends on the number of distinct
    signals, not on the number of devices or readings.
    """
    signal = concat_ws(".", "device_type", "metric").alias("signal")
    hourly = (
        events.where(is_finite("value_num") & all_not_null(*LINE_KEY, "device_type"))
        .groupBy(
            *LINE_KEY, signal, period_number("edge_ingest_time", HOUR).alias("hour")
        )
        .agg(statistics.mean("value_num").alias("mean"))
        .withColumn("hours", count("*").over(Window.partitionBy(*LINE_KEY, "signal")))
        .where(col("hours") >= min_hours)
        .drop("hours")
    )
    left = hourly.withColumnsRenamed({"signal": "signal_a", "mean": "a"})
    right = hourly.withColumnsRenamed({"signal": "signal_b", "mean": "b"})
    return (
        left.join(right, [*LINE_KEY, "hour"])
        .where(col("signal_a") < col("signal_b"))
        .groupBy(*LINE_KEY, "signal_a", "signal_b")
        .agg(
            count("*").alias("shared_hours"),
            statistics.correlation("a", "b").alias("correlation"),
        )
        .where(col("shared_hours") >= min_hours)
    )
