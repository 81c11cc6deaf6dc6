"""Statistical process control for scale weight measurements."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    log,
    percentile_approx,
    rint,
    row_number,
    struct,
    try_divide,
    when,
)

from linepulse.functions import statistics
from linepulse.functions.instants import utc_date
from linepulse.functions.numbers import is_finite
from linepulse.operators.kpi import DEFAULT_RULES, UNIT_SCALE, KpiRules, is_weighing
from linepulse.operators.scans import partition_aggregate, running_sum
from linepulse.operators.timeline import BLOCK, Timeline
from linepulse.schemas import DOUBLE, LINE_KEY, TIME_ORDER, build_schema

# Gains equal to this many digits count as ties, since later digits depend on summation order.
_TIE_DIGITS = 11


def _unit_weights(events: DataFrame) -> DataFrame:
    unit_events = events.where(is_weighing(UNIT_SCALE) & is_finite("value_num"))
    return unit_events.withColumnRenamed("value_num", "weight")


def process_capability(events: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Compute the daily capability indices Cp and Cpk per line against the weight limits."""
    mean = col("mean_weight")
    sd = col("sd_weight")
    return (
        _unit_weights(events)
        .groupBy(*LINE_KEY, utc_date("edge_ingest_time").alias("kpi_date"))
        .agg(
            count("*").alias("units"),
            statistics.mean("weight").alias("mean_weight"),
            statistics.sample_sd("weight").alias("sd_weight"),
        )
        .withColumn("cp", try_divide(lit(rules.high - rules.low), 6 * sd))
        .withColumn(
            "cpk", try_divide(least(rules.high - mean, mean - rules.low), 3 * sd)
        )
    )


def weight_quantiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Approximate the 1st, 50th and 99th weight percentiles per line and scale type."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    approx = percentile_approx(
        "value_num", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        events.where(is_weighing() & is_finite("value_num"))
        .groupBy(*LINE_KEY, "device_type")
        .agg(
            count("*").alias("weighings"),
            *(approx[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def smoothed_weights(
    events: DataFrame, alpha: float = 0.2, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of each unit scale's weights.

    The average starts at the midpoint of the weight limits and is computed sequentially within
    each timeline block. For a hot key, each block starts from the exact EWMA of the earlier blocks.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    weights = _unit_weights(events).select(
        "arrival_seq", "dev_eui", "edge_ingest_time", "weight"
    )
    output_columns = weights.columns

    def compute_ewma(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = math.nan
        for batch in batches:
            levels = []
            for weight, initial in zip(
                batch["weight"].to_pylist(), batch["opening"].to_pylist()
            ):
                level = alpha * weight + (1 - alpha) * (
                    level if initial is None else initial
                )
                levels.append(level)
            yield batch.select(output_columns).append_column(
                "smoothed", pa.array(levels)
            )

    timeline = Timeline.of(weights, ["dev_eui"], TIME_ORDER)
    df = timeline.rows
    initial_level = lit(rules.target)
    if timeline.is_cut:
        df = df.join(
            broadcast(_block_initial_levels(timeline, alpha, rules.target)),
            BLOCK,
            "left",
        )
        initial_level = coalesce("carried", initial_level)
    is_first = row_number().over(timeline.window()) == 1
    return (
        df.withColumn("opening", when(is_first, initial_level))
        .sortWithinPartitions(*timeline.unit, *TIME_ORDER)
        .mapInArrow(compute_ewma, build_schema(weights.schema, smoothed=DOUBLE))
    )


def _block_initial_levels(timeline: Timeline, alpha: float, start: float) -> DataFrame:
    """Compute the initial EWMA for each block of a hot key.

    A block of n weights ends at ``(1 - alpha) ** n`` times its initial value, plus its own
    weighted sum. One row per block is collected to the driver; the timeline bounds the block count.
    """
    newest_first = Window.partitionBy("dev_eui", BLOCK).orderBy(*map(desc, TIME_ORDER))
    term = alpha * F.pow(1 - alpha, row_number().over(newest_first) - 1) * col("weight")
    hot_key_rows = timeline.rows.where(timeline.is_hot).withColumn("share", term)
    block_stats = hot_key_rows.groupBy(BLOCK, "dev_eui").agg(count("*"), F.sum("share"))
    device_levels, initial_levels = {}, []
    for block, device, row_count, weighted_sum in sorted(block_stats.collect()):
        level = device_levels.get(device, start)
        initial_levels.append({BLOCK: block, "carried": level})
        device_levels[device] = (1 - alpha) ** row_count * level + weighted_sum
    return timeline.rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(initial_levels)
    )


def weight_segments(
    events: DataFrame,
    depth: int = 3,
    min_size: int = 30,
    min_shift: float = 0.25,
    rules: KpiRules = DEFAULT_RULES,
) -> DataFrame:
    """Split each unit scale's history at change points in the mean, using binary segmentation.

    Each of the ``depth`` iterations splits every segment at the point that explains the most
    variance, provided both sides have at least ``min_size`` weights and their means differ by
    more than ``min_shift``.
    """
    weights = _unit_weights(events).select(
        "dev_eui", *TIME_ORDER, "weight", lit(0).alias("segment")
    )
    timeline = Timeline.of(weights, ["dev_eui"], TIME_ORDER)
    deviation = col("weight") - rules.target
    for _ in range(depth):
        timeline = _split_segments(timeline.settled(), deviation, min_size, min_shift)
    segment_number = row_number().over(Window.partitionBy("dev_eui").orderBy("segment"))
    return (
        timeline.rows.groupBy("dev_eui", "segment")
        .agg(
            F.min("edge_ingest_time").alias("started_at"),
            F.max("edge_ingest_time").alias("ended_at"),
            count("*").alias("weighings"),
            avg("weight").alias("mean_weight"),
        )
        .withColumn("segment", segment_number)
        .withColumnRenamed("segment", "segment_no")
    )


def _split_segments(
    timeline: Timeline, deviation: Column, min_size: int, min_shift: float
) -> Timeline:
    """Score candidate splits using running sums, and split segment s into 2s and 2s + 1."""
    sums = {
        "left": running_sum(lit(1)),
        "left_sum": running_sum(deviation),
        "size": partition_aggregate(F.sum, lit(1)),
        "whole_sum": partition_aggregate(F.sum, deviation),
    }
    n_left = col("left")
    n_right = col("size") - col("left")
    mean_diff = F.abs(
        col("left_sum") / n_left
        - try_divide(col("whole_sum") - col("left_sum"), n_right)
    )
    log_gain = log(n_left.cast("double") * n_right) + 2 * log(mean_diff)
    split = struct(
        rint(log_gain * 10**_TIE_DIGITS),
        (-n_left).alias("earliness"),
        mean_diff.alias("gap"),
    )
    valid_split = when(least(n_left, n_right) >= min_size, split)
    is_right_side = (col("best.gap") > min_shift) & (-n_left < col("best.earliness"))
    return (
        timeline.annotate(["segment"], **sums)
        .annotate(["segment"], best=partition_aggregate(F.max, valid_split))
        .with_columns(segment=col("segment") * 2 + when(is_right_side, 1).otherwise(0))
        .drop("best", *sums)
    )
