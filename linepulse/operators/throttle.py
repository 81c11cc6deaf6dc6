"""Anchor-based throttling, used to deduplicate retransmissions and to throttle alerts.

Per key and in arrival order, the first row is accepted and becomes the anchor. A later row is
accepted only if its clock is more than ``hold`` past the anchor's, and then replaces it. Dropped
rows never move the anchor, so with a hold of 30 and clocks 0, 20, 30, 40, 60 and 71, only 0, 40
and 71 are accepted. No window function or built-in deduplication expresses this.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    explode,
    inline,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from linepulse.functions.columns import all_not_null
from linepulse.functions.instants import MICROSECOND, period_number
from linepulse.operators.blocks import min_block_rows
from linepulse.operators.scans import preceding_max, latest
from linepulse.operators.timeline import BLOCK, CARRIED_OVER, Timeline
from linepulse.schemas import BOOLEAN, build_schema
from linepulse.storage import materialize

_CLOCK = "_clock"
# Number of clock values a task can hold in the memory budget of one full row.
_CLOCKS_PER_ROW = 10


@dataclass(frozen=True)
class ThrottleRule:
    """Defines which rows are duplicates and how long they are suppressed.

    Attributes:
        keys: Deduplication key columns.
        hold: How long an accepted row suppresses its duplicates.
        time: The timestamp column that is compared.
        tick: The precision of the comparison.
    """

    keys: tuple[str, ...]
    hold: timedelta
    time: str = "edge_ingest_time"
    tick: timedelta = MICROSECOND

    @property
    def clock(self) -> Column:
        """The row's timestamp in whole ticks."""
        return period_number(self.time, self.tick)

    @property
    def hold_ticks(self) -> int:
        return self.hold // self.tick

    @property
    def applies(self) -> Column:
        """Whether the row's key and timestamp columns are all non-null."""
        return all_not_null(self.time, *self.keys)

    def columns(self, order_by: Sequence[str]) -> list[str]:
        """Return the key, timestamp and ordering columns needed to evaluate the rule."""
        return list(dict.fromkeys([*self.keys, self.time, *order_by]))


def apply_throttle(
    df: DataFrame,
    rule: ThrottleRule,
    order_by: Sequence[str],
    recall: Sequence[str] = (),
) -> DataFrame:
    """Return the rows the rule applies to with an ``accepted`` flag, evaluated by ``order_by``.

    For each column in ``recall``, ``anchor_<column>`` is its value in the row's anchor, or null
    for a key's first row. The rows are shuffled once and streamed through a task in sorted
    batches, so no key has to fit in memory. A hot key is split into blocks, each seeded with a
    copy of the anchor that is active at its start.
    """
    clocked_df = df.where(rule.applies).withColumn(_CLOCK, rule.clock)
    timeline = Timeline.of(clocked_df, rule.keys, order_by)
    input_df = timeline.rows.withColumn(CARRIED_OVER, lit(False))
    if timeline.is_cut:
        anchors_df = _initial_block_anchors(timeline, rule.hold_ticks)
        input_df = input_df.unionByName(anchors_df.withColumn(CARRIED_OVER, lit(True)))

    anchor_fields = {f"anchor_{name}": df.schema[name].dataType for name in recall}
    throttle_fn = partial(
        _throttle_batches,
        unit=timeline.unit,
        hold=rule.hold_ticks,
        keep=df.columns,
        recall=recall,
    )
    return (
        input_df.repartition(*timeline.unit)
        .sortWithinPartitions(*timeline.unit, *order_by)
        .mapInArrow(
            throttle_fn,
            build_schema(df.schema, accepted=BOOLEAN, **anchor_fields).toNullable(),
        )
    )


def _throttle_batches(
    batches: Iterable[pa.RecordBatch],
    unit: Sequence[str],
    hold: int,
    keep: Sequence[str],
    recall: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Throttle sorted batches, prepending the previous batch's last anchor to each one."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*carryover, batch])
        is_group_start = np.zeros(table.num_rows, dtype=bool)
        is_group_start[0] = True
        for name in unit:
            is_group_start[1:] |= pc.not_equal(
                table[name][1:], table[name][:-1]
            ).to_numpy()

        accepted = is_group_start.tolist()
        deadline = 0
        for index, clock in enumerate(table[_CLOCK].to_numpy().tolist()):
            if accepted[index] or clock > deadline:
                accepted[index], deadline = True, clock + hold

        last_accepted_indices = np.maximum.accumulate(
            np.where(accepted, np.arange(table.num_rows), 0)
        )
        anchor_indices = pa.array(
            np.roll(last_accepted_indices, 1), mask=is_group_start
        )
        flagged = table.select(keep).append_column("accepted", pa.array(accepted))
        for name in recall:
            flagged = flagged.append_column(
                f"anchor_{name}", table[name].take(anchor_indices)
            )
        batch_result = flagged.slice(table.num_rows - batch.num_rows)
        yield from batch_result.filter(pc.invert(batch[CARRIED_OVER])).to_batches()
        carryover = table.take(last_accepted_indices[-1:]).to_batches()


def _initial_block_anchors(timeline: Timeline, hold: int) -> DataFrame:
    """Return a copy of the last row accepted before each block of a hot key.

    Only a row whose clock exceeds all earlier ones can be accepted. For these candidates, arrival
    order matches clock order, so their clocks alone determine which are accepted.
    """
    keys = timeline.keys
    columns = timeline.rows.columns
    running_max_df = (
        timeline.where(timeline.is_hot).annotate(_peak=preceding_max(_CLOCK)).rows
    )
    is_new_max = col("_peak").isNull() | (col(_CLOCK) > col("_peak"))
    candidates_df = materialize(
        running_max_df.where(is_new_max).select(*columns), "contenders"
    )
    accepted_clocks_df = _accepted_clocks(
        candidates_df.select(*keys, _CLOCK), keys, hold
    )
    last_anchors_df = (
        candidates_df.join(accepted_clocks_df, [*keys, _CLOCK], "left_semi")
        .groupBy(BLOCK)
        .agg(max_by(struct(*columns), _CLOCK).alias("_anchor"))
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_anchor = last("_anchor", ignorenulls=True).over(preceding_blocks)
    return (
        timeline.blocks.join(last_anchors_df, BLOCK, "left")
        .select(BLOCK, initial_anchor.alias("_anchor"))
        .where(col("_anchor").isNotNull())
        .select(BLOCK, *(f"_anchor.{name}" for name in columns if name != BLOCK))
    )


def _accepted_clocks(
    candidates_df: DataFrame, keys: Sequence[str], hold: int
) -> DataFrame:
    """Accept each key's minimum clock, then repeatedly the first one more than ``hold`` later."""
    if candidates_df.count() > min_block_rows(candidates_df) * _CLOCKS_PER_ROW:
        return _follow_by_pointer_jumping(candidates_df, keys, hold)

    def append_if_accepted(acc: Column, clock: Column) -> Column:
        is_duplicate = clock - try_element_at(acc, lit(-1)) <= hold
        return when(is_duplicate, acc).otherwise(array_append(acc, clock))

    accepted = aggregate(
        sort_array(collect_list(_CLOCK)),
        array().cast("array<long>"),
        append_if_accepted,
    )
    return candidates_df.groupBy(*keys).agg(explode(accepted).alias(_CLOCK))


def _follow_by_pointer_jumping(
    candidates_df: DataFrame, keys: Sequence[str], hold: int
) -> DataFrame:
    """Find the accepted clocks by pointer jumping, for inputs too large for one task.

    The hop length doubles on each iteration, so n anchors take log2(n) iterations.
    """
    join_keys = [*keys, _CLOCK]
    reached_df = candidates_df.groupBy(*keys).agg(F.min(_CLOCK).alias(_CLOCK))
    hops_df = materialize(_find_clock_successors(candidates_df, keys, hold), "hops")
    while not hops_df.isEmpty():
        endpoints = explode(array_compact(array(_CLOCK, "_target")))
        reached_df = reached_df.join(hops_df, join_keys, "left").select(
            *keys, endpoints.alias(_CLOCK)
        )
        first_hop_df = hops_df.withColumnRenamed("_target", "_via")
        second_hop_df = hops_df.withColumnRenamed(_CLOCK, "_via")
        hops_df = materialize(
            first_hop_df.join(second_hop_df, [*keys, "_via"]).drop("_via"), "hops"
        )
    return reached_df


def _find_clock_successors(
    candidates_df: DataFrame, keys: Sequence[str], hold: int
) -> DataFrame:
    """Find each clock's successor by scanning clocks and their deadlines in descending order."""
    clock = col(_CLOCK)
    markers = array(
        struct((-clock - hold).alias("_backwards"), lit(False).alias("_is_clock")),
        struct((-clock).alias("_backwards"), lit(True).alias("_is_clock")),
    )
    return (
        Timeline.of(
            candidates_df.select("*", inline(markers)),
            keys,
            ["_backwards", "_is_clock"],
        )
        .annotate(_target=latest(when(col("_is_clock"), clock)))
        .rows.where(~col("_is_clock") & col("_target").isNotNull())
        .select(*keys, _CLOCK, "_target")
    )
