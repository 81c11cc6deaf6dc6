"""Line-level reports combining machine states, operating conditions and output."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    least,
    lit,
    try_divide,
    unix_micros,
    when,
)

from linepulse.analytics.kpi_reports import output_metrics
from linepulse.functions.instants import (
    DAY,
    HOUR,
    SECOND,
    elapsed,
    micros,
    period_start,
    shift,
    utc_date,
)
from linepulse.operators import kpi, signals
from linepulse.operators.joins import sum_over_intervals, with_latest_readings
from linepulse.operators.kpi import DEFAULT_RULES, KpiRules
from linepulse.operators.runs import find_runs
from linepulse.operators.scans import lead
from linepulse.operators.timeline import Timeline
from linepulse.schemas import LINE_KEY, TIME_ORDER
from linepulse.storage import materialize


def state_intervals(events: DataFrame) -> DataFrame:
    """Return each machine's alternating running and stopped intervals; the last is open-ended."""
    states = events.where(signals.is_machine_state())
    return find_runs(
        states, ["dev_eui"], ["value_bool"], from_first=[*LINE_KEY, "device_type"]
    ).select(
        "dev_eui",
        col("run_no").alias("interval_no"),
        *LINE_KEY,
        "device_type",
        col("value_bool").alias("running"),
        "started_at",
        "ended_at",
        elapsed("started_at", "ended_at").alias("duration_s"),
        col("events").alias("readings"),
    )


def state_validity_intervals(
    events: DataFrame, state_ttl: timedelta = HOUR
) -> DataFrame:
    """Return machine state reports with the end of their validity interval in ``held_until``.

    A state is valid until ``next_report``, for at most ``state_ttl``. If no new report arrives
    by then, the machine's state is unknown.
    """
    ingest_time = col("edge_ingest_time")
    reports = events.where(signals.is_machine_state()).select(
        "dev_eui", *TIME_ORDER, *LINE_KEY, "value_bool"
    )
    timeline = Timeline.of(reports, ["dev_eui"], TIME_ORDER).annotate(
        next_report=lead(ingest_time)
    )
    return timeline.result().withColumn(
        "held_until", least("next_report", shift(ingest_time, state_ttl))
    )


def reliability(
    events: DataFrame,
    min_planned_stop: timedelta = 4 * HOUR,
    state_ttl: timedelta = HOUR,
) -> DataFrame:
    """Compute each machine's mean time between failures (MTBF) and to repair (MTTR), in hours.

    Running time comes from ``state_validity_intervals``, so time in an unknown state is excluded.
    A stop of at least ``min_planned_stop`` is treated as a break between shifts, not a failure.
    Each machine's latest report and any ongoing stop are excluded.
    """
    uptime = when(col("value_bool"), elapsed("edge_ingest_time", "held_until", HOUR))
    reports = state_validity_intervals(events, state_ttl).where(
        col("next_report").isNotNull()
    )
    stop_hours = col("stop_hours")
    stops = state_intervals(events).where(~col("running") & col("ended_at").isNotNull())
    stops = stops.select(
        "dev_eui", elapsed("started_at", "ended_at", HOUR).alias("stop_hours")
    )
    return (
        reports.select("dev_eui", uptime.alias("running_hours"))
        .unionByName(stops, allowMissingColumns=True)
        .groupBy("dev_eui")
        .agg(
            coalesce(F.sum("running_hours"), lit(0.0)).alias("running_hours"),
            count_if(stop_hours >= min_planned_stop / HOUR).alias("planned_stops"),
            count_if(stop_hours < min_planned_stop / HOUR).alias("failures"),
            avg(when(stop_hours < min_planned_stop / HOUR, stop_hours)).alias(
                "mttr_hours"
            ),
        )
        .withColumn("mtbf_hours", try_divide("running_hours", "failures"))
    )


def output_per_interval(
    events: DataFrame, device_type: str = signals.FRYER, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate line output and rejects over each state interval of the given machine type."""
    cols = ("dev_eui", "interval_no", *LINE_KEY, "running", "started_at", "ended_at")
    intervals = (
        state_intervals(events).where(col("device_type") == device_type).select(*cols)
    )
    measures = ("total_weight", "ok_count", "reject_count")
    weighings = kpi.extract_weighings(events, rules).select(
        *LINE_KEY, *TIME_ORDER, *measures
    )
    totals = sum_over_intervals(
        materialize(intervals, "intervals"),
        weighings,
        LINE_KEY,
        "edge_ingest_time",
        measures,
    )
    return totals.select(*cols, *output_metrics())


def with_latest_conditions(events: DataFrame, max_age: timedelta = HOUR) -> DataFrame:
    """As-of join each unit weighing to the latest oil temperature and humidity on its line."""
    readings = {"oil": signals.oil_temperature(), "air": signals.air("humidity")}
    is_unit = kpi.is_weighing(kpi.UNIT_SCALE)
    return with_latest_readings(events, LINE_KEY, is_unit, readings, max_age).select(
        "arrival_seq",
        *LINE_KEY,
        "edge_ingest_time",
        col("value_num").alias("weight"),
        col("oil.value").alias("oil_temp"),
        col("oil.time").alias("oil_time"),
        col("air.value").alias("humidity"),
        col("air.time").alias("humidity_time"),
    )


def daily_scorecard(
    events: DataFrame, state_ttl: timedelta = HOUR, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Compute production, yield, availability and air temperature per line and day.

    A machine's state is valid until its next report, capped at ``state_ttl`` and truncated at
    midnight.
    """
    ingest_time = col("edge_ingest_time")
    key_cols = [*LINE_KEY, utc_date(ingest_time).alias("kpi_date")]
    terms = kpi.accumulator_terms(rules)
    is_unit = kpi.is_weighing(kpi.UNIT_SCALE)
    readings = events.select(
        *key_cols,
        when(kpi.is_weighing(kpi.PACK_SCALE), terms["total_weight"]).alias(
            "total_weight"
        ),
        when(is_unit, terms["ok_count"]).alias("ok_count"),
        when(is_unit, terms["reject_count"]).alias("reject_count"),
        signals.air("temperature").or_null.alias("temperature"),
    )

    valid_until = least("held_until", shift(period_start(ingest_time, DAY), DAY))
    duration = unix_micros(valid_until) - unix_micros(ingest_time)
    states = state_validity_intervals(events, state_ttl).select(
        *key_cols,
        duration.alias("observed"),
        when(col("value_bool"), duration).alias("running"),
    )

    sums = [
        F.sum(name).alias(name) for name in ("total_weight", "ok_count", "reject_count")
    ]
    duration_sums = [
        (coalesce(F.sum(name), lit(0)) / micros(SECOND)).alias(f"{name}_s")
        for name in ("observed", "running")
    ]
    return (
        readings.unionByName(states, allowMissingColumns=True)
        .groupBy(*LINE_KEY, "kpi_date")
        .agg(*sums, *duration_sums, avg("temperature").alias("mean_temperature"))
        .select(
            *LINE_KEY,
            "kpi_date",
            "total_weight",
            when(col("ok_count").isNotNull(), kpi.yield_ratio()).alias("yield_ratio"),
            "observed_s",
            "running_s",
            try_divide("running_s", "observed_s").alias("availability"),
            "mean_temperature",
        )
    )
