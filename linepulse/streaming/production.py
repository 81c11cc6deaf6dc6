"""Streaming production metrics built on Spark's watermarks, windows and stream-stream joins.

Each query reads a stream of archived events. Watermarked queries accept out-of-order events within
the grace period; later events are excluded from the results and appended to the ``late_to`` table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    session_window,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from linepulse.functions.instants import (
    HOUR,
    MINUTE,
    interval_text,
    period_number,
    period_start,
    shift,
)
from linepulse.operators import kpi
from linepulse.operators.signals import oil_temperature
from linepulse.schemas import (
    BOOLEAN,
    DOUBLE,
    LINE_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    TIME_ORDER,
    build_schema,
)
from linepulse.sinks.files import append_once
from linepulse.storage import Folder
from linepulse.streaming.late_events import start_with_late_event_capture
from linepulse.streaming.runtime import StreamConfig, StartedQueries, computed_once

_LINE = build_schema(tenant_id=STRING, line_id=STRING)
_WINDOW = build_schema(_LINE, window_start=TIMESTAMP, window_end=TIMESTAMP)
CLOSED_WINDOW = build_schema(_WINDOW, kpi_type=STRING, kpi_key=STRING, value_num=DOUBLE)
SLIDING_YIELD = build_schema(
    _WINDOW, units=LONG, ok_count=LONG, yield_ratio=DOUBLE, low_yield=BOOLEAN
)
PRODUCTION_RUN = build_schema(
    _LINE, started_at=TIMESTAMP, ended_at=TIMESTAMP, packs=LONG, total_weight=DOUBLE
)
REJECT_WITH_OIL = build_schema(
    build_schema(reject_seq=LONG, oil_seq=LONG),
    _LINE,
    reject_time=TIMESTAMP,
    reject_value=DOUBLE,
    oil_time=TIMESTAMP,
    oil_value=DOUBLE,
)

RUN_SESSION_GAP = 30 * MINUTE

_READING_COLUMNS = (*TIME_ORDER, *LINE_KEY, "device_type", "metric", "value_num")

# Spark's watermark starts at the epoch and drops rows at or before it, such as events from an edge
# device whose clock was never set. To keep them, watermarks use event time plus 2,000 years.
_CLOCK_OFFSET = timedelta(days=730_485)


def all_weighings(events: DataFrame) -> DataFrame:
    """Select all weighings, the input to the daily close query."""
    return events.where(kpi.is_weighing()).select(*_READING_COLUMNS)


def weighed_units(events: DataFrame) -> DataFrame:
    """Select unit weighings with a non-null weight, the input to the sliding yield query."""
    is_weighed_unit = kpi.is_weighing(kpi.UNIT_SCALE) & col("value_num").isNotNull()
    return events.where(is_weighed_unit).select(*_READING_COLUMNS)


def pack_weighings(events: DataFrame) -> DataFrame:
    """Select pack weighings, the input to the production runs query."""
    return events.where(kpi.is_weighing(kpi.PACK_SCALE)).select(*_READING_COLUMNS)


def rejects_and_oil(
    events: DataFrame, rules: kpi.KpiRules = kpi.DEFAULT_RULES
) -> DataFrame:
    """Select out-of-tolerance units and oil readings, the two sides of the stream-stream join."""
    is_reject = kpi.is_weighing(kpi.UNIT_SCALE) & rules.out_of_band
    return events.where(is_reject | oil_temperature().is_reported).select(
        *_READING_COLUMNS
    )


def _with_watermarked_clock(events: DataFrame, delay: timedelta) -> DataFrame:
    """Add the offset event-time column ``clock`` with a watermark of ``delay``."""
    with_clock = events.withColumn("clock", shift("edge_ingest_time", _CLOCK_OFFSET))
    return with_clock.withWatermark("clock", interval_text(delay))


def _clock_window(size: timedelta) -> Column:
    """Return a tumbling window on ``clock`` that is epoch-aligned in the original event time."""
    return F.window(
        "clock", interval_text(size), startTime=interval_text(_CLOCK_OFFSET % size)
    )


def _remove_clock_offset(clock: str) -> Column:
    return shift(clock, -_CLOCK_OFFSET)


def start_daily_close(
    events: DataFrame,
    destination: str,
    progress: StreamConfig,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
    late_to: str | None = None,
) -> StartedQueries:
    """Append each line's final daily KPIs once, when the watermark passes the end of the day.

    The watermark is global, so a weighing past the grace period on any line closes the day.
    """

    def start_query(weighings: DataFrame) -> StreamingQuery:
        aggregates = (
            _with_watermarked_clock(
                kpi.extract_weighings(weighings, rules), rules.grace
            )
            .groupBy(_clock_window(rules.window), *LINE_KEY, "kpi_type")
            .agg(*kpi.accumulator_sums())
            .withColumn("window_start", _remove_clock_offset("window.start"))
        )
        final_kpis = kpi.with_kpi_values(aggregates, rules).select(*CLOSED_WINDOW.names)
        return progress.append_to(final_kpis, destination)

    day_end = shift(period_start("edge_ingest_time", rules.window), rules.window)
    return start_with_late_event_capture(
        all_weighings(events), start_query, day_end, rules.grace, progress, late_to
    )


def start_sliding_yield(
    events: DataFrame,
    destination: str,
    progress: StreamConfig,
    length: timedelta = HOUR,
    step: timedelta = 15 * MINUTE,
    poor_below_percent: int = 90,
    forget_after: timedelta | None = None,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
) -> StreamingQuery:
    """Append a yield update for every sliding window that a micro-batch adds a unit to.

    Windows accept late weighings indefinitely unless ``forget_after`` sets a watermark delay.
    """
    units = weighed_units(events)
    if forget_after is not None:
        units = units.withWatermark("edge_ingest_time", interval_text(forget_after))
    window = F.window("edge_ingest_time", interval_text(length), interval_text(step))
    updates = (
        units.groupBy(window, *LINE_KEY)
        .agg(count("*").alias("units"), count_if(rules.in_band).alias("ok_count"))
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "yield_ratio": col("ok_count") / col("units"),
                "low_yield": col("ok_count") * 100 < col("units") * poor_below_percent,
            }
        )
        .select(*SLIDING_YIELD.names)
    )
    table = Folder(events.sparkSession, destination)

    def append_batch(batch: DataFrame, label: str) -> None:
        with computed_once(batch) as cached_batch:
            append_once(cached_batch, table, label)

    return progress.for_each_batch(
        updates, "sliding-yield", append_batch, mode="update"
    )


def read_sliding_yield(spark: SparkSession, destination: str) -> DataFrame:
    """Return the latest update for each window, identified by the highest unit count."""
    metrics = struct(
        *(name for name in SLIDING_YIELD.names if name not in _WINDOW.names)
    )
    updates = Folder(spark, destination).read(SLIDING_YIELD)
    latest = updates.groupBy(*_WINDOW.names).agg(
        max_by(metrics, "units").alias("latest")
    )
    return latest.select(*_WINDOW.names, "latest.*")


def start_production_runs(
    events: DataFrame,
    destination: str,
    progress: StreamConfig,
    pause: timedelta = RUN_SESSION_GAP,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
    late_to: str | None = None,
) -> StartedQueries:
    """Sessionize pack weighings by line, appending each run after a gap longer than ``pause``."""

    def start_query(packs: DataFrame) -> StreamingQuery:
        sessions = (
            _with_watermarked_clock(packs, rules.grace)
            .groupBy(session_window("clock", interval_text(pause)), *LINE_KEY)
            .agg(count("*").alias("count"), F.sum("value_num").alias("sum"))
        )
        return progress.append_to(_sessions_to_runs(sessions, pause), destination)

    session_end = shift("edge_ingest_time", pause)
    return start_with_late_event_capture(
        pack_weighings(events), start_query, session_end, rules.grace, progress, late_to
    )


def read_production_runs(
    spark: SparkSession,
    destination: str,
    progress: StreamConfig,
    pause: timedelta = RUN_SESSION_GAP,
) -> DataFrame:
    """Return completed production runs plus the runs still open in the state store."""
    completed = Folder(spark, destination).read(PRODUCTION_RUN)
    sessions = progress.saved_state(spark)
    return (
        completed
        if sessions is None
        else completed.unionByName(_sessions_to_runs(sessions, pause))
    )


def _sessions_to_runs(sessions: DataFrame, pause: timedelta) -> DataFrame:
    """Convert session aggregates, which use the state store's column names, to production runs."""
    return sessions.select(
        *LINE_KEY,
        _remove_clock_offset("session_window.start").alias("started_at"),
        shift(_remove_clock_offset("session_window.end"), -pause).alias("ended_at"),
        col("count").alias("packs"),
        coalesce("sum", lit(0.0)).alias("total_weight"),
    )


def start_rejects_with_oil(
    events: DataFrame,
    destination: str,
    progress: StreamConfig,
    look_back: timedelta = 30 * MINUTE,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
    salts: int = 8,
    late_to: str | None = None,
) -> StartedQueries:
    """Append each rejected unit joined to its line's oil readings in the preceding ``look_back``.

    An unmatched reject produces one row with null oil columns. The join key includes a time slot,
    which limits each range lookup to one slot. Salting spreads a line's rejects in a slot across
    ``salts`` tasks, at the cost of replicating the much smaller oil side once per salt.
    """

    def start_query(readings: DataFrame) -> StreamingQuery:
        return progress.append_to(
            _join_rejects_with_oil(readings, look_back, rules, salts), destination
        )

    readings = rejects_and_oil(events, rules)
    event_time = col("edge_ingest_time")
    return start_with_late_event_capture(
        readings, start_query, event_time, rules.grace, progress, late_to
    )


def _join_rejects_with_oil(
    readings: DataFrame, look_back: timedelta, rules: kpi.KpiRules, salts: int
) -> DataFrame:
    event_time = col("edge_ingest_time")
    slot = period_number(event_time, look_back)
    rejects = _with_watermarked_clock(
        readings.where(kpi.is_weighing()), rules.grace
    ).select(
        *LINE_KEY,
        slot.alias("slot"),
        pmod(F.hash("arrival_seq"), lit(salts)).alias("salt"),
        "clock",
        col("arrival_seq").alias("reject_seq"),
        event_time.alias("reject_time"),
        col("value_num").alias("reject_value"),
    )
    oil = _with_watermarked_clock(
        readings.where(oil_temperature().is_reported), rules.grace
    ).select(
        *LINE_KEY,
        explode(array(slot, slot + 1)).alias("slot"),
        explode(sequence(lit(0), lit(salts - 1))).alias("salt"),
        "clock",
        col("arrival_seq").alias("oil_seq"),
        event_time.alias("oil_time"),
        col("value_num").alias("oil_value"),
    )
    keys_match = [
        col(f"reject.{name}") == col(f"oil.{name}")
        for name in (*LINE_KEY, "slot", "salt")
    ]
    rejected_at = col("reject.clock")
    in_time_range = col("oil.clock").between(rejected_at - lit(look_back), rejected_at)
    joined = rejects.alias("reject").join(
        oil.alias("oil"), [*keys_match, in_time_range], "left_outer"
    )
    columns = [
        f"reject.{name}" if name in LINE_KEY else name for name in REJECT_WITH_OIL.names
    ]
    return joined.select(*columns)


def read_rejects_with_oil(
    spark: SparkSession, destination: str, progress: StreamConfig
) -> DataFrame:
    """Return the emitted join rows plus the unmatched rejects still buffered in the state store."""
    emitted = Folder(spark, destination).read(REJECT_WITH_OIL)
    buffered = progress.saved_state(spark, joinSide="left")
    if buffered is None:
        return emitted
    unmatched = buffered.join(emitted.select("reject_seq"), "reject_seq", "left_anti")
    return emitted.unionByName(unmatched, allowMissingColumns=True).select(
        *emitted.columns
    )
