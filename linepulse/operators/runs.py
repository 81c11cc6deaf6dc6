"""Find runs of consecutive events with the same state (gaps and islands)."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from linepulse.operators.scans import lead, lag, running_sum
from linepulse.operators.timeline import Timeline
from linepulse.schemas import TIME_ORDER


def find_runs(
    events: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    from_first: Sequence[str] = (),
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of a key's time-ordered events with equal ``state_cols``.

    Each timeline block is first aggregated into partial runs. Only those are then merged across
    blocks, so the events are shuffled once.

    Returns:
        The keys, a 1-based ``run_no``, the state columns, ``started_at``, the ``events`` count, the
        ``from_first`` columns of the run's first event, the run's maximum of each ``greatest``
        column, and ``ended_at`` (the start of the next run, or null for the last run).
    """
    state = struct(*state_cols)
    is_run_start = col("_opens")
    prev_state = lag(state)
    run_number = running_sum(is_run_start.cast("long"))
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.sum("events").alias("events"),
        *(F.max(when(is_run_start, col(name))).alias(name) for name in from_first),
        *(F.max(name).alias(name) for name in greatest),
    ]

    timeline = Timeline.of(events, keys, TIME_ORDER)
    partial_runs = (
        timeline.rows.withColumns(
            {"started_at": col("edge_ingest_time"), "events": lit(1)}
        )
        .withColumn("_opens", ~state.eqNullSafe(prev_state.inside(timeline.window())))
        .withColumn("_fragment", run_number.inside(timeline.window()))
        .groupBy(*timeline.unit, "_fragment", *state_cols)
        .agg(*aggregates)
    )
    has_next_run = count("_next_start") == count("*")
    return (
        replace(timeline, rows=partial_runs, order=("_fragment",))
        .settled()
        .annotate(_before=prev_state, _next_start=lead("started_at"))
        .with_columns(_opens=~state.eqNullSafe(col("_before")))
        .annotate(run_no=run_number)
        .rows.groupBy(*keys, "run_no", *state_cols)
        .agg(*aggregates, when(has_next_run, F.max("_next_start")).alias("ended_at"))
    )
