"""Compute the production and yield KPIs for each line.

Production is the total packed weight. Yield is the fraction of units within the weight band. Both
derive from an accumulator of four sums, so partial results from any source (tasks, micro-batches,
a stored table) merge by addition, and a high-volume line is pre-aggregated before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnan, lit, struct, when

from linepulse.functions.instants import DAY, MINUTE, period_start, shift
from linepulse.functions.numbers import is_finite, ratio_or_zero
from linepulse.operators.scans import preceding_max, running_sum
from linepulse.operators.timeline import Timeline
from linepulse.schemas import DOUBLE, LINE_KEY, LONG, STRING, TIMESTAMP, build_schema

# The metric and device types that identify a weighing, and the published KPI types and keys.
WEIGHT = "WEIGHT"
PACK_SCALE = "PACK_SCALE"
UNIT_SCALE = "UNIT_SCALE"
PRODUCTION = "production"
PRODUCTION_KEY = "total_weight"
YIELD, YIELD_KEY = "yield", "yield_ratio"

WEIGHING_FIELDS = (*LINE_KEY, "device_type", "metric", "edge_ingest_time", "value_num")
KPI_GROUP = build_schema(
    tenant_id=STRING, line_id=STRING, window_start=TIMESTAMP, kpi_type=STRING
)
KPI_ACCUMULATOR = build_schema(
    weighings=LONG, total_weight=DOUBLE, ok_count=LONG, reject_count=LONG
)
KPI_COLUMNS = (
    *LINE_KEY,
    "window_start",
    "window_end",
    "kpi_type",
    "kpi_key",
    "value_num",
)

# Relative tolerance for comparing sums, since floating-point addition is order-dependent.
_EQUALITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KpiRules:
    """Windowing and weight limits used to compute KPIs from weighings.

    Attributes:
        window: The tumbling window duration; windows are aligned to the epoch.
        grace: How long a live window accepts late weighings after it ends.
        low: The minimum acceptable unit weight, in grams.
        high: The maximum acceptable unit weight, in grams.
    """

    window: timedelta = DAY
    grace: timedelta = 2 * MINUTE
    low: float = 13.0
    high: float = 15.0

    def __post_init__(self) -> None:
        if self.window <= timedelta(0) or self.grace < timedelta(0):
            raise ValueError("the window must be positive and the grace not negative")
        if not self.low <= self.high:
            raise ValueError(f"the weight band {self.low} to {self.high} is empty")

    @property
    def target(self) -> float:
        """The midpoint of the weight band."""
        return (self.low + self.high) / 2

    @property
    def in_band(self) -> Column:
        """Whether ``value_num`` is an acceptable unit weight; false for NaN, null for null."""
        return col("value_num").between(self.low, self.high)

    @property
    def out_of_band(self) -> Column:
        """The negation of ``in_band``, for use as a filter.

        NaN is checked explicitly because some Parquet writers omit it from row group statistics.
        Pushing down a plain comparison would skip a row group whose only rejects are NaN.
        """
        return ~self.in_band | isnan("value_num")

    @property
    def is_plausible(self) -> Column:
        """Whether ``value_num`` is plausible for one unit: at most one band width outside the band."""
        width = self.high - self.low
        return col("value_num").between(self.low - width, self.high + width)


DEFAULT_RULES = KpiRules()


def is_weighing(*scale_types: str) -> Column:
    """Check whether an event is a weighing from one of ``scale_types`` (default: pack or unit)."""
    device_types = scale_types or (PACK_SCALE, UNIT_SCALE)
    return (col("metric") == WEIGHT) & col("device_type").isin(*device_types)


def accumulator_terms(rules: KpiRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return a weighing's accumulator increments. A null weight only increments ``weighings``."""
    is_pack = col("device_type") == PACK_SCALE
    return {
        "weighings": lit(1).cast("long"),
        "total_weight": coalesce(when(is_pack, col("value_num")), lit(0.0)),
        "ok_count": when(~is_pack & rules.in_band, 1).otherwise(0).cast("long"),
        "reject_count": when(~is_pack & ~rules.in_band, 1).otherwise(0).cast("long"),
    }


def accumulator_sums() -> list[Column]:
    """Return the aggregate expressions that merge accumulators."""
    return [F.sum(name).alias(name) for name in KPI_ACCUMULATOR.names]


def yield_ratio(prefix: str = "") -> Column:
    """Compute yield from the accumulator columns starting with ``prefix``; 0 if there are no units."""
    ok_count = col(f"{prefix}ok_count")
    reject_count = col(f"{prefix}reject_count")
    return ratio_or_zero(ok_count, ok_count + reject_count)


def kpi_value(prefix: str = "") -> Column:
    """Compute the value for ``kpi_type`` from the accumulator columns starting with ``prefix``."""
    is_production = col("kpi_type") == PRODUCTION
    return when(is_production, col(f"{prefix}total_weight")).otherwise(
        yield_ratio(prefix)
    )


def extract_weighings(events: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Filter ``events`` to weighings and add their window, KPI type and accumulator terms."""
    kpi_type = when(col("device_type") == PACK_SCALE, PRODUCTION).otherwise(YIELD)
    window_start = period_start("edge_ingest_time", rules.window)
    return events.where(is_weighing()).withColumns(
        {"window_start": window_start, "kpi_type": kpi_type, **accumulator_terms(rules)}
    )


def merge_accumulators(accumulators: DataFrame) -> DataFrame:
    """Aggregate weighings or partial accumulators into one row per line, window and KPI."""
    return accumulators.groupBy(*KPI_GROUP.names).agg(*accumulator_sums())


def with_kpi_values(
    accumulators: DataFrame, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``window_end``, ``kpi_key`` and ``value_num`` to accumulator rows."""
    kpi_key = when(col("kpi_type") == PRODUCTION, PRODUCTION_KEY).otherwise(YIELD_KEY)
    window_end = shift("window_start", rules.window)
    return accumulators.withColumns(
        {"window_end": window_end, "kpi_key": kpi_key, "value_num": kpi_value()}
    )


def aggregate_windows(events: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Compute both KPIs and their accumulators per line and window in one scan and one shuffle."""
    return with_kpi_values(merge_accumulators(extract_weighings(events, rules)), rules)


def kpi_report(accumulators: DataFrame) -> DataFrame:
    """Select KPIs from ``aggregate_windows``, with ``ok_count`` and ``reject_count`` on yield rows."""
    is_yield = col("kpi_type") == YIELD
    counts = [
        when(is_yield, col(name)).alias(name) for name in ("ok_count", "reject_count")
    ]
    return accumulators.select(*KPI_COLUMNS, *counts)


def window_kpis(events: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Build the ``kpi_report`` over all events."""
    return kpi_report(aggregate_windows(events, rules))


def to_kpi_events(accumulators: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Convert accumulators with KPI values to KPI topic records emitted at ``snapshot_time``.

    The revision is the weighing count, which increases regardless of clock changes or restarts.
    """
    return accumulators.select(
        *KPI_COLUMNS,
        col("weighings").alias("revision"),
        lit(snapshot_time).alias("snapshot_time"),
        lit(None).cast("string").alias("value_text"),
        lit(None).cast("boolean").alias("value_bool"),
    )


def get_latest_values(updates: DataFrame) -> DataFrame:
    """Return the latest value per line, window and KPI. Updates are cumulative; never sum them."""
    return _get_latest_updates(updates).select("subject.*", "final.value_num")


def get_changed_values(updates: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return the ``updates`` that differ from the last published value, with a higher revision."""
    new = col("value_num")
    old = col("final.value_num")
    is_unchanged = new.eqNullSafe(old) | is_finite(old) & (
        F.abs(new - old) <= _EQUALITY_TOLERANCE * F.abs(old)
    )
    return (
        updates.join(
            _get_latest_updates(published_df), _kpi_identity() == col("subject"), "left"
        )
        .where(~coalesce(is_unchanged, lit(False)))
        .withColumn("revision", greatest("revision", col("final.revision") + 1))
        .select(updates.columns)
    )


def _kpi_identity() -> Column:
    return struct(*(name for name in KPI_COLUMNS if name != "value_num"))


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    latest_update = F.max(struct("revision", "snapshot_time", "value_num"))
    return updates.groupBy(_kpi_identity().alias("subject")).agg(
        latest_update.alias("final")
    )


def running_kpis(events: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Compute each window's cumulative KPI value after every weighing, in arrival order."""
    sum_cols = ("total_weight", "ok_count", "reject_count")
    weighings = extract_weighings(events, rules).select(
        "arrival_seq", *KPI_GROUP.names, *sum_cols
    )
    running_totals = Timeline.of(weighings, KPI_GROUP.names, ["arrival_seq"]).annotate(
        **{name: running_sum(name) for name in sum_cols}
    )
    updates = with_kpi_values(running_totals.result(), rules)
    return updates.select("arrival_seq", *KPI_GROUP.names, "kpi_key", "value_num")


def with_stream_time(
    weighings: DataFrame, order: Sequence[str] = ("arrival_seq",)
) -> DataFrame:
    """Add ``stream_time``: the maximum timestamp among earlier arrivals for the same line and KPI.

    Stream time is tracked per line, so a line that is ahead never closes another line's window.
    """
    timeline = Timeline.of(weighings, [*LINE_KEY, "kpi_type"], order)
    return timeline.annotate(stream_time=preceding_max("edge_ingest_time")).result()


def is_late(rules: KpiRules = DEFAULT_RULES) -> Column:
    """Check whether a ``with_stream_time`` row arrived after its window and grace period ended."""
    closed_at = shift("window_start", rules.window + rules.grace)
    return coalesce(col("stream_time") >= closed_at, lit(False))


def drop_late(
    weighings: DataFrame,
    rules: KpiRules = DEFAULT_RULES,
    order: Sequence[str] = ("arrival_seq",),
) -> DataFrame:
    """Drop the ``extract_weighings`` rows that arrived after their window closed."""
    return with_stream_time(weighings, order).where(~is_late(rules)).drop("stream_time")
