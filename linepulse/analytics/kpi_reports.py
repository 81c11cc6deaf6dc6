"""Production and yield reports: rollups, shift totals, yield rankings and late-data impact."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    shift,
    utc_date,
)
from linepulse.operators import kpi
from linepulse.operators.kpi import DEFAULT_RULES, KpiRules
from linepulse.operators.rollups import rollup
from linepulse.schemas import LINE_KEY

_GRAINS = {
    "LINE": LINE_KEY,
    "TENANT_DAY": ("tenant_id", "kpi_date"),
    "TENANT": ("tenant_id",),
    "DAY": ("kpi_date",),
    "ALL": (),
}


def output_metrics() -> list[Column]:
    """Return the report columns for a KPI accumulator covering both pack and unit scales."""
    sums = map(col, ("total_weight", "ok_count", "reject_count"))
    return [*sums, kpi.yield_ratio().alias("yield_ratio")]


def roll_up_output(events: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Roll up output by line, tenant and day, tenant, day, and overall.

    Ratios are recomputed at each grain, never averaged.
    """
    daily_totals = (
        kpi.extract_weighings(events, rules)
        .groupBy(*LINE_KEY, utc_date("edge_ingest_time").alias("kpi_date"))
        .agg(*kpi.accumulator_sums())
    )
    totals = rollup(daily_totals, _GRAINS, kpi.accumulator_sums())
    return totals.select("grain", *LINE_KEY, "kpi_date", *output_metrics())


def output_by_shift(
    events: DataFrame,
    utc_offset: timedelta = 9 * HOUR,
    first_shift_start: timedelta = 6 * HOUR,
    shifts_per_day: int = 3,
    rules: KpiRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate output per line and factory shift, assigning each shift to its local start date."""
    offset_time = shift("edge_ingest_time", utc_offset - first_shift_start)
    shift_idx = pmod(
        period_number(offset_time, DAY / shifts_per_day), lit(shifts_per_day)
    )
    return (
        kpi.extract_weighings(events, rules)
        .withColumns(
            {
                "shift_date": utc_date(offset_time),
                "shift_no": (shift_idx + 1).cast("int"),
            }
        )
        .groupBy(*LINE_KEY, "shift_date", "shift_no")
        .agg(*kpi.accumulator_sums())
        .select(*LINE_KEY, "shift_date", "shift_no", *output_metrics())
    )


def lowest_yield_lines(
    events: DataFrame,
    top_n: int = 5,
    min_units: int = 20,
    rules: KpiRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``top_n`` lowest-yield lines per day, with underweight and overweight counts."""
    weight, units = col("value_num"), col("units")
    rank_window = Window.partitionBy("kpi_date").orderBy("yield_ratio", *LINE_KEY)
    return (
        events.where(
            kpi.is_weighing(kpi.UNIT_SCALE) & all_not_null("value_num", *LINE_KEY)
        )
        .groupBy(utc_date("edge_ingest_time").alias("kpi_date"), *LINE_KEY)
        .agg(
            count("*").alias("units"),
            count_if(weight < rules.low).alias("underweight"),
            count_if(weight > rules.high).alias("overweight"),
        )
        .where(units >= min_units)
        .withColumn(
            "yield_ratio", (units - col("underweight") - col("overweight")) / units
        )
        .withColumn("yield_rank", row_number().over(rank_window))
        .where(col("yield_rank") <= top_n)
        .select(
            "kpi_date",
            "yield_rank",
            *LINE_KEY,
            "units",
            "underweight",
            "overweight",
            "yield_ratio",
        )
    )


def find_late_weighings(
    events: DataFrame, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Return the weighings that the live KPI service drops because their window has closed."""
    cols = ("arrival_seq", *LINE_KEY, "device_type", "edge_ingest_time", "value_num")
    late = kpi.with_stream_time(kpi.extract_weighings(events, rules)).where(
        kpi.is_late(rules)
    )
    return late.select(
        *cols, shift("window_start", rules.window).alias("window_end"), "stream_time"
    )


def grace_period_impact(
    events: DataFrame,
    grace_minutes: Sequence[int] = (2, 60, 1440),
    rules: KpiRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each KPI's live value under several grace periods with its value including late data.

    Weighings are pre-aggregated by the grace periods they miss, so only aggregates are exploded.
    """
    late_flags = [
        struct(
            lit(minutes).alias("grace_minutes"),
            kpi.is_late(replace(rules, grace=minutes * MINUTE)).alias("late"),
        )
        for minutes in grace_minutes
    ]
    is_late = col("late")
    live_sums = struct(
        *(
            F.sum(when(~is_late, col(name))).alias(name)
            for name in kpi.KPI_ACCUMULATOR.names
        )
    )
    return (
        kpi.with_stream_time(kpi.extract_weighings(events, rules))
        .groupBy(*kpi.KPI_GROUP.names, array(*late_flags).alias("verdicts"))
        .agg(*kpi.accumulator_sums())
        .select("*", inline("verdicts"))
        .groupBy(*kpi.KPI_GROUP.names, "grace_minutes")
        .agg(*kpi.accumulator_sums(), live_sums.alias("live"))
        .select(
            *kpi.KPI_GROUP.names,
            "grace_minutes",
            "weighings",
            (col("weighings") - coalesce("live.weighings", lit(0))).alias(
                "late_weighings"
            ),
            when(col("live.weighings") > 0, kpi.kpi_value("live.")).alias("live_value"),
            kpi.kpi_value().alias("full_value"),
        )
    )
