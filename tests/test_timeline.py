"""Tests that Timeline matches a plain Spark window and splits hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, last, lead, lit, when

from linepulse.operators import scans
from linepulse.operators.components import connected_components
from linepulse.operators.timeline import BLOCK, CARRIED_OVER, Timeline
from linepulse.schemas import LONG, STRING, build_schema
from tests.builders import collect_sorted, make_df


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy("time", "seq")


@pytest.fixture
def readings(spark):
    """Return skewed readings with two hot keys (one null), some cold keys and many tied times."""
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"cold-{seq % 60}"]),
            "time": rng.randrange(5),
            "seq": seq,
            "value": rng.randrange(-50, 50),
            "sparse": seq if rng.random() < 0.03 else None,
        }
        for seq in range(400)
    ]
    return make_df(
        spark,
        build_schema(key=STRING, time=LONG, seq=LONG, value=LONG, sparse=LONG),
        rows,
    )


def test_scans_match_plain_window_functions(readings, plain, tiny_blocks):
    timeline = Timeline.of(readings, ["key"], ["time", "seq"])
    assert timeline.is_cut
    actual_df = timeline.annotate(
        total=scans.running_sum("value"),
        peak=scans.preceding_max("sparse"),
        last=scans.latest("sparse"),
        before=scans.lag("value"),
        after=scans.lead("value"),
        least=scans.partition_aggregate(F.min, "sparse"),
    ).result()
    expected_df = readings.withColumns(
        {
            "total": F.sum("value").over(plain),
            "peak": F.max("sparse").over(
                plain.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "last": last("sparse", ignorenulls=True).over(plain),
            "before": lag("value").over(plain),
            "after": lead("value").over(plain),
            "least": F.min("sparse").over(Window.partitionBy("key")),
        }
    )
    assert collect_sorted(actual_df, *actual_df.columns) == collect_sorted(
        expected_df, *expected_df.columns
    )


@pytest.mark.parametrize("depth", [1, 30])
def test_with_history_looks_back_across_multiple_blocks(
    readings, plain, tiny_blocks, depth
):
    timeline = Timeline.of(readings, ["key"], ["time", "seq"]).with_history(depth)
    recent_seqs = collect_list("seq")
    with_history_df = timeline.rows.withColumn(
        "recent", recent_seqs.over(timeline.window().rowsBetween(-depth, -1))
    )
    expected_df = readings.withColumn(
        "recent", recent_seqs.over(plain.rowsBetween(-depth, -1))
    )
    actual_df = with_history_df.where(~col(CARRIED_OVER))
    assert collect_sorted(actual_df, "seq", "recent") == collect_sorted(
        expected_df, "seq", "recent"
    )


def test_uses_plain_window_plan_without_hot_keys(readings, capsys):
    timeline = Timeline.of(readings, ["key"], ["time", "seq"])
    timeline.annotate(total=scans.running_sum("value")).result().explain()
    plan = capsys.readouterr().out
    assert not timeline.is_cut
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_hot_key_with_tied_times_is_split_into_bounded_number_of_blocks(spark):
    total_rows = 6_000_000
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    timeline = Timeline.of(
        spark.range(total_rows).withColumns({"key": skewed_key, "time": lit(0)}),
        ["key"],
        ["time", "id"],
    )
    block_sizes = collect_sorted(timeline.rows.groupBy("key", BLOCK).count(), "count")
    assert sum(block_sizes) == total_rows
    assert max(block_sizes) < total_rows / 20
    assert timeline.blocks.count() < 30


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(2)
    nodes = [f"n{i:03d}" for i in range(160)]
    rng.shuffle(nodes)
    chain = nodes[:60]
    star = nodes[60:158]
    pair = nodes[158:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    actual_df = connected_components(
        make_df(
            spark,
            build_schema(a=STRING, b=STRING),
            ({"a": a, "b": b} for a, b in edges),
        )
    )
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted(actual_df, "node", "root") == sorted(expected)
