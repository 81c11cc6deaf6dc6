"""Root cause analysis for a line's low-yield days.

For each line, unit weight is regressed on line conditions using the variation within each
scale-day. The residual of the daily mean is that scale's shift. Each cause is then attributed the
rejects that would not have occurred without its effect.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pandas_udf,
    percentile_approx,
    regr_sxy,
    row_number,
    struct,
    when,
)

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import HOUR, utc_date
from linepulse.operators import kpi, signals
from linepulse.operators.joins import join_lookup, with_latest_readings
from linepulse.schemas import LINE_KEY
from linepulse.storage import materialize

# Maximum deviation from the median per measured condition; anything larger is a sensor fault.
_PLAUSIBLE_CHANGE = {
    "oil_temperature": 25.0,
    "air_temperature": 20.0,
    "air_humidity": 40.0,
}
_CONDITIONS = (*_PLAUSIBLE_CHANGE, "machine_stop")
CAUSES = (*_CONDITIONS, "scale_shift", "misreading")

_LINE_DAY = (*LINE_KEY, "kpi_date")
_RIDGE_UNITS = 5


def explain_poor_days(
    events: DataFrame,
    yield_threshold: float = 0.9,
    min_units: int = 20,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
) -> DataFrame:
    """Rank the ``CAUSES`` for each low-yield line-day with at least ``min_units`` weighed units.

    ``rejects_explained`` is negative for a cause that happened to offset another.
    The sign of ``mean_effect_g`` shows whether the cause made rejected units lighter or heavier.
    """
    centered_units = _center_conditions(
        materialize(_units_with_conditions(events, rules), "units")
    )
    scale_days = materialize(_scale_day_moments(centered_units), "scale-days")
    poor_days = materialize(
        _poor_scale_days(scale_days, yield_threshold, min_units, rules), "poor-days"
    )

    effects = {
        name: col("slopes")[index] * col(name) for index, name in enumerate(_CONDITIONS)
    }
    effects["scale_shift"] = col("shift")
    impacts = [
        _estimate_cause_impact(name, effect, rules) for name, effect in effects.items()
    ]
    misreading_count = count_if(col("weight").isNull())
    impacts.append(
        _cause_impact_struct("misreading", misreading_count, lit(None).cast("double"))
    )

    units = col("units")
    rejects_explained = col("rejects_explained")
    rank_order = rejects_explained.desc(), F.abs("mean_effect_g").desc(), "cause"
    rank_window = Window.partitionBy(*_LINE_DAY).orderBy(*rank_order)
    return (
        join_lookup(
            centered_units, poor_days, [*_LINE_DAY, "dev_eui"], spread_by="arrival_seq"
        )
        .where(col("slopes").isNotNull())
        .groupBy(*_LINE_DAY)
        .agg(
            count("*").alias("units"),
            count_if("rejected").alias("rejects"),
            array(*impacts).alias("found"),
        )
        .withColumn("yield_ratio", 1 - col("rejects") / units)
        .select(*_LINE_DAY, "units", "rejects", "yield_ratio", inline("found"))
        .withColumn("yield_without", col("yield_ratio") + rejects_explained / units)
        .withColumn("cause_rank", row_number().over(rank_window))
    )


def _poor_scale_days(
    scale_days: DataFrame, yield_threshold: float, min_units: int, rules: kpi.KpiRules
) -> DataFrame:
    """Return each scale's ``shift`` and its line's ``slopes`` for every low-yield line-day."""
    poor_days = (
        scale_days.groupBy(*_LINE_DAY)
        .agg(
            F.sum("weighed").alias("units"),
            (F.sum("accepted") / F.sum("weighed")).alias("ratio"),
        )
        .where((col("units") >= min_units) & (col("ratio") < yield_threshold))
        .join(_fit_line_slopes(scale_days), list(LINE_KEY))
    )
    slopes, means = col("slopes"), col("means")
    expected = rules.target + sum(
        slopes[index] * means[index] for index in range(len(_CONDITIONS))
    )
    shift = (col("mean_weight") - expected).alias("shift")
    return scale_days.join(poor_days, list(_LINE_DAY)).select(
        *_LINE_DAY, "dev_eui", slopes, shift
    )


def _estimate_cause_impact(cause: str, effect: Column, rules: kpi.KpiRules) -> Column:
    """Compute actual minus counterfactual rejects without ``effect``, excluding misreadings."""
    is_true_reject = col("rejected") & col("weight").isNotNull()
    is_counterfactual_reject = ~(col("weight") - effect).between(rules.low, rules.high)
    rejects_explained = count_if(is_true_reject) - count_if(is_counterfactual_reject)
    return _cause_impact_struct(
        cause, rejects_explained, avg(when(is_true_reject, effect))
    )


def _cause_impact_struct(
    cause: str, rejects_explained: Column, mean_effect: Column
) -> Column:
    return struct(
        lit(cause).alias("cause"),
        rejects_explained.alias("rejects_explained"),
        mean_effect.alias("mean_effect_g"),
    )


def _units_with_conditions(events: DataFrame, rules: kpi.KpiRules) -> DataFrame:
    """Join units to the latest readings; ``weight`` is null if misread (e.g. two units or NaN)."""
    is_fryer_state = signals.is_machine_state() & (col("device_type") == signals.FRYER)
    readings = {
        "oil_temperature": signals.oil_temperature(),
        "air_temperature": signals.air("temperature"),
        "air_humidity": signals.air("humidity"),
        "machine_stop": signals.Signal(
            is_fryer_state, (~col("value_bool")).cast("double")
        ),
    }
    weight = col("value_num")
    is_unit = kpi.is_weighing(kpi.UNIT_SCALE) & weight.isNotNull()
    line_events = events.where(all_not_null(*LINE_KEY))
    return with_latest_readings(
        line_events, LINE_KEY, is_unit, readings, 3 * HOUR
    ).select(
        *LINE_KEY,
        "dev_eui",
        "arrival_seq",
        utc_date("edge_ingest_time").alias("kpi_date"),
        rules.out_of_band.alias("rejected"),
        when(rules.is_plausible, weight).alias("weight"),
        *(col(name)["value"].alias(name) for name in _PLAUSIBLE_CHANGE),
        coalesce("machine_stop.value", lit(0.0)).alias("machine_stop"),
    )


def _center_conditions(units: DataFrame) -> DataFrame:
    """Center each measured condition on its median per line and machine state."""
    group_keys = [*LINE_KEY, "machine_stop"]
    medians = units.groupBy(*group_keys).agg(
        *(
            percentile_approx(name, 0.5, 1000).alias(f"usual_{name}")
            for name in _PLAUSIBLE_CHANGE
        )
    )
    centered_cols = {}
    for name, limit in _PLAUSIBLE_CHANGE.items():
        deviation = col(name) - col(f"usual_{name}")
        centered_cols[name] = when(F.abs(deviation) <= limit, deviation).otherwise(0.0)
    with_medians = join_lookup(
        units, materialize(medians, "usual"), group_keys, spread_by="arrival_seq"
    )
    return with_medians.withColumns(centered_cols).select(*units.columns)


def _scale_day_moments(centered_units: DataFrame) -> DataFrame:
    """Compute counts, means and centered cross products of conditions and weight per scale-day."""
    weight = col("weight")
    conditions = [when(weight.isNotNull(), col(name)) for name in _CONDITIONS]
    cross_products = [regr_sxy(x, y) for x in conditions for y in (*conditions, weight)]
    return centered_units.groupBy(*_LINE_DAY, "dev_eui").agg(
        count("*").alias("weighed"),
        count_if(~col("rejected")).alias("accepted"),
        avg(weight).alias("mean_weight"),
        array(*map(avg, conditions)).alias("means"),
        array(*cross_products).alias("products"),
    )


def _fit_line_slopes(scale_days: DataFrame) -> DataFrame:
    """Solve each line's normal equations for its slopes, in grams per unit of each condition."""
    size = len(_CONDITIONS) * (len(_CONDITIONS) + 1)
    sums = [coalesce(F.sum(col("products")[index]), lit(0.0)) for index in range(size)]
    solve_udf = pandas_udf(_solve_ridge, "array<double>")
    return (
        scale_days.groupBy(*LINE_KEY)
        .agg(array(*sums).alias("system"), F.sum("weighed").alias("units"))
        .select(*LINE_KEY, solve_udf("system", "units").alias("slopes"))
    )


def _solve_ridge(systems: pd.Series, units: pd.Series) -> pd.Series:
    """Solve a batch of ridge regressions. A constant feature gets a slope of 0."""
    num_features = len(_CONDITIONS)
    augmented = np.stack(systems).reshape(-1, num_features, num_features + 1)
    xtx = augmented[:, :, :num_features]
    xty = augmented[:, :, num_features:]
    penalty = np.eye(num_features) * (
        xtx * _RIDGE_UNITS / units.to_numpy()[:, None, None] + 1.0
    )
    return pd.Series(list(np.linalg.solve(xtx + penalty, xty)[:, :, 0]))
