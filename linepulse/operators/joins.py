"""Skew-resistant lookup, as-of and interval joins.

The as-of and interval joins union both sides into one timeline per key instead of pairing rows,
so their cost is linear in the input size.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    isnan,
    lit,
    struct,
    unix_micros,
    when,
)

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import shift
from linepulse.functions.numbers import is_finite
from linepulse.operators.blocks import min_block_rows
from linepulse.operators.scans import latest, running_sum
from linepulse.operators.signals import Signal
from linepulse.operators.timeline import Timeline
from linepulse.schemas import DOUBLE

# Doubles below this magnitude are summed as decimals so that subtracting running sums is exact.
_MAX_EXACT_MAGNITUDE = 1e9
_EXACT_DECIMAL_TYPE = "decimal(25, 15)"
_MAX_TIMESTAMP = 2**63 - 1


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, a materialized table with one narrow row per join key.

    A lookup table that fits in one block is broadcast. Otherwise each hot key is split into blocks
    by the unique column ``spread_by``, and only the lookup rows for those keys are replicated.
    """
    if lookup_df.count() <= min_block_rows(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    timeline = Timeline.of(df, keys, [spread_by])
    return timeline.join(lookup_df).result()


def with_latest_readings(
    events: DataFrame,
    keys: Sequence[str],
    event_filter: Column,
    signals: Mapping[str, Signal],
    max_age: timedelta,
    strictly_before: bool = False,
) -> DataFrame:
    """As-of join the events matching ``event_filter`` to the latest readings for their key.

    Each signal adds a struct of ``value`` and ``time`` for its latest reading at or before the
    event, or null if there is none within ``max_age``. Ties go to the later arrival, and null keys
    never match. With ``strictly_before``, a reading with the same timestamp as the event matches
    only if it arrived no later than the event.
    """
    ingest_time = col("edge_ingest_time")
    has_reading = reduce(or_, (signal.is_reported for signal in signals.values()))

    # An event can be on both sides of the join; it then yields a reading row and a probe row.
    probe_flags = array(
        when(all_not_null(*keys) & has_reading, False), when(event_filter, True)
    )
    is_probe = col("_asks")
    exploded_df = (
        events.where(event_filter | has_reading)
        .withColumn("_asks", explode(probe_flags))
        .where(is_probe.isNotNull())
        .withColumns(
            {
                f"_{name}": when(~is_probe, signal.or_null)
                for name, signal in signals.items()
            }
        )
    )
    scans = {
        f"_{name}": latest(_timestamped_value(col(f"_{name}"), ingest_time))
        for name in signals
    }
    fresh_readings = {
        name: when(
            col(f"_{name}.time") >= shift(ingest_time, -max_age), col(f"_{name}")
        )
        for name in signals
    }
    tie_breakers = (
        ["arrival_seq", "_asks"] if strictly_before else ["_asks", "arrival_seq"]
    )
    timeline = Timeline.of(exploded_df, keys, ["edge_ingest_time", *tie_breakers])
    return (
        timeline.annotate(**scans)
        .result()
        .where(is_probe)
        .withColumns(fresh_readings)
        .drop("_asks", *scans)
    )


def _timestamped_value(value: Column, timestamp: Column) -> Column:
    return when(
        value.isNotNull(), struct(value.alias("value"), timestamp.alias("time"))
    )


def sum_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum the non-null ``measures`` of the points that fall within each distinct interval.

    An interval matches points with the same key in ``[started_at, ended_at)``; a null ``ended_at``
    means it is open-ended. Intervals may overlap, and null keys never match. Each sum is the
    difference between the running sums at the interval's two boundaries.
    """
    double_cols = {name for name in measures if points.schema[name].dataType == DOUBLE}
    terms = {name: col(name) for name in measures if name not in double_cols}
    for name in double_cols:
        terms |= _split_summable_parts(name)

    boundaries = array(
        struct(unix_micros("started_at").alias("_at"), lit(False).alias("_closes")),
        struct(
            coalesce(unix_micros("ended_at"), lit(_MAX_TIMESTAMP)).alias("_at"),
            lit(True).alias("_closes"),
        ),
    )
    # Boundaries sort before points at the same timestamp, which makes the intervals half-open. Order
    # among tied points is irrelevant; ``_spread`` salts them so a burst can span several blocks.
    boundaries_df = intervals.select(
        *keys,
        struct("*").alias("_interval"),
        inline(boundaries),
        lit(False).alias("_is_point"),
    )
    measures_df = points.where(all_not_null(*keys)).select(
        *keys,
        unix_micros(time_col).alias("_at"),
        lit(True).alias("_is_point"),
        F.hash(*points.columns).alias("_spread"),
        *measures,
    )
    combined_df = boundaries_df.unionByName(measures_df, allowMissingColumns=True)
    boundary_sums_df = (
        Timeline.of(combined_df, keys, ["_at", "_is_point", "_spread"])
        .annotate(
            **{
                name: running_sum(coalesce(term, lit(0)))
                for name, term in terms.items()
            }
        )
        .rows.where(~col("_is_point"))
    )
    differences = [
        F.sum(when(col("_closes"), col(name)).otherwise(-col(name))).alias(name)
        for name in terms
    ]
    sums = [
        _combine_summed_parts(name).alias(name) if name in double_cols else name
        for name in measures
    ]
    return (
        boundary_sums_df.groupBy("_interval")
        .agg(*differences)
        .select("_interval.*", *sums)
    )


def _split_summable_parts(name: str) -> dict[str, Column]:
    """Split a double into parts so NaN, infinite or huge values cannot corrupt later intervals."""
    value = col(name)
    fits_decimal = F.abs(value) < _MAX_EXACT_MAGNITUDE
    is_huge = is_finite(value) & ~fits_decimal
    return {
        f"{name}_ordinary": when(fits_decimal, value.try_cast(_EXACT_DECIMAL_TYPE)),
        f"{name}_huge": when(is_huge, value),
        f"{name}_huge_count": is_huge.cast("long"),
        f"{name}_above": (isnan(value) | (value == math.inf)).cast("long"),
        f"{name}_below": (isnan(value) | (value == -math.inf)).cast("long"),
    }


def _combine_summed_parts(name: str) -> Column:
    """Recombine the sums of ``_split_summable_parts`` into a total; opposite infinities give NaN."""
    return (
        col(f"{name}_ordinary").cast("double")
        + when(col(f"{name}_huge_count") > 0, col(f"{name}_huge")).otherwise(0.0)
        + when(col(f"{name}_above") > 0, math.inf).otherwise(0.0)
        + when(col(f"{name}_below") > 0, -math.inf).otherwise(0.0)
    )
