"""Overall equipment effectiveness (OEE) per line and planned shift.

Calendar entries, machine states and weighings are merged into one timeline per line, where running
sums track the active intervals (a sweep line). Shifts are never joined to individual events, so
cost scales with the row count even for overlapping shifts or a high-volume line.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from linepulse.analytics.lines import state_validity_intervals
from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import HOUR, SECOND, micros
from linepulse.operators import kpi
from linepulse.operators.joins import sum_over_intervals
from linepulse.operators.scans import lead, running_sum
from linepulse.operators.timeline import Timeline
from linepulse.schemas import LINE_KEY
from linepulse.storage import materialize

# Calendar entry kinds.
SHIFT, PLANNED_STOP = "SHIFT", "PLANNED_STOP"

_ACTIVE_COUNTERS = ("shifts", "planned_stops", "reports", "stop_reports")
_DURATIONS = ("planned", "observed", "running")
_COUNTS = ("packs", "units", "ok_count")


def calendar_entry_error() -> Column:
    """Return the validation error code for a calendar entry, or null if it is valid."""
    return (
        when(
            ~coalesce(col("kind").isin(SHIFT, PLANNED_STOP), lit(False)), "UNKNOWN_KIND"
        )
        .when(~all_not_null(*LINE_KEY), "NO_LINE")
        .when(~all_not_null("starts_at", "ends_at"), "NO_TIME")
        .when(col("ends_at") <= col("starts_at"), "NO_DURATION")
    )


def shift_effectiveness(
    events: DataFrame,
    calendar: DataFrame,
    state_ttl: timedelta = HOUR,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
) -> DataFrame:
    """Compute availability, performance, quality and their product ``oee`` for each valid shift.

    Only planned time counts: time within a shift and outside any planned stop. A line is observed
    while any of its machines has a valid state (see ``state_validity_intervals``), and running if
    none of those states is stopped. Performance is the pack count times the shift's ideal cycle
    time, divided by the running time. A ratio with a zero denominator is null.
    """
    valid_entries = calendar.where(calendar_entry_error().isNull())
    shifts = valid_entries.where(col("kind") == SHIFT).select(
        "entry_id",
        *LINE_KEY,
        col("starts_at").alias("started_at"),
        col("ends_at").alias("ended_at"),
        "ideal_cycle_s",
    )
    deltas = materialize(
        _build_deltas(events, valid_entries, state_ttl, rules), "changes"
    )
    planned_intervals = _planned_intervals(deltas)
    totals = sum_over_intervals(
        shifts, planned_intervals, LINE_KEY, "at", [*_DURATIONS, *_COUNTS]
    )

    ideal_cycle_s = when(col("ideal_cycle_s") > 0, col("ideal_cycle_s").cast("double"))
    ratios = {
        "availability": try_divide("running_s", "planned_s"),
        "performance": try_divide(col("packs") * ideal_cycle_s, "running_s"),
        "quality": try_divide("ok_count", "units"),
    }
    return (
        totals.select(
            "entry_id",
            *LINE_KEY,
            col("started_at").alias("starts_at"),
            col("ended_at").alias("ends_at"),
            *((col(name) / micros(SECOND)).alias(f"{name}_s") for name in _DURATIONS),
            *_COUNTS,
            "ideal_cycle_s",
        )
        .withColumns(ratios)
        .drop("ideal_cycle_s")
        .withColumn("oee", col("availability") * col("performance") * col("quality"))
    )


def _build_deltas(
    events: DataFrame, entries: DataFrame, state_ttl: timedelta, rules: kpi.KpiRules
) -> DataFrame:
    """Compute the net change in active intervals and the weighing counts per line and timestamp."""

    def to_deltas(
        df: DataFrame, start_col: str, end_col: str, **counters: Column
    ) -> DataFrame:
        endpoints = [
            struct(col(time_col).alias("at"), lit(delta).alias("n"))
            for time_col, delta in ((start_col, 1), (end_col, -1))
        ]
        deltas = (
            when(condition, col("n")).alias(name)
            for name, condition in counters.items()
        )
        return df.select("*", inline(array(endpoints))).select(*LINE_KEY, "at", *deltas)

    is_shift = col("kind") == SHIFT
    is_unit = kpi.is_weighing(kpi.UNIT_SCALE)
    count_flags = [
        ~is_unit,
        is_unit & col("value_num").isNotNull(),
        is_unit & rules.in_band,
    ]
    state_flags = {"reports": lit(True), "stop_reports": ~col("value_bool")}
    delta_dfs = [
        to_deltas(
            entries, "starts_at", "ends_at", shifts=is_shift, planned_stops=~is_shift
        ),
        to_deltas(
            state_validity_intervals(events, state_ttl),
            "edge_ingest_time",
            "held_until",
            **state_flags,
        ),
        events.where(kpi.is_weighing()).select(
            *LINE_KEY,
            col("edge_ingest_time").alias("at"),
            *(
                flag.cast("int").alias(name)
                for name, flag in zip(_COUNTS, count_flags, strict=True)
            ),
        ),
    ]
    merged = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), delta_dfs)
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*_ACTIVE_COUNTERS, *_COUNTS)
    )
    return merged.where(all_not_null(*LINE_KEY)).groupBy(*LINE_KEY, "at").agg(*sums)


def _planned_intervals(deltas: DataFrame) -> DataFrame:
    """Return each timestamp in planned time with the microseconds until the next timestamp."""
    counters = {name: running_sum(name) for name in _ACTIVE_COUNTERS}
    intervals = (
        Timeline.of(deltas, LINE_KEY, ["at"])
        .annotate(until=lead("at"), **counters)
        .rows
    )
    duration = unix_micros("until") - unix_micros("at")
    is_observed = col("reports") > 0
    planned = intervals.where("shifts > 0 AND planned_stops = 0").select(
        *LINE_KEY,
        "at",
        duration.alias("planned"),
        when(is_observed, duration).otherwise(0).alias("observed"),
        when(is_observed & (col("stop_reports") == 0), duration)
        .otherwise(0)
        .alias("running"),
        *_COUNTS,
    )
    return materialize(planned, "moments")
