"""Tests that approximate, bounded-memory queries stay within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import col, lit, when
from linepulse.analytics.messages import find_heavy_hitters
from linepulse.analytics.weights import weight_quantiles
from linepulse.plans import parser, parser_sql, process
from linepulse.plans.common_sql import ARRIVAL, IS_WEIGHING, ON_RAW_TOPIC, POSITION
from tests.builders import make_archive_df, at, make_pack_event, collect_sorted, unit
from tests.comparison import to_sorted_tuples, run_sql


def test_weight_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT tenant_id, line_id, device_type, list(value_num ORDER BY value_num)
        FROM canonical_events
        WHERE {IS_WEIGHING} AND isfinite(value_num) GROUP BY ALL"""
    actual = to_sorted_tuples(
        process.approx_weight_quantiles(spark, data_dir).toArrow()
    )
    for row, (*group_key, weights) in zip(
        actual, to_sorted_tuples(run_sql(exact_sql, data_dir)), strict=True
    ):
        count = len(weights)
        assert list(row[:4]) == [*group_key, count]
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[4:], strict=True):
            ranks = [
                rank for rank, weight in enumerate(weights, 1) if weight == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_quantiles_ignore_null_and_non_finite_weights(spark):
    edge_cases = [
        unit(at(0), weight, line_id=None)
        for weight in (None, math.nan, math.inf, -math.inf, -2.0)
    ]
    pack_events = [
        make_pack_event(at(0), float(weight)) for weight in range(100, 0, -1)
    ]
    actual = collect_sorted(
        weight_quantiles(make_archive_df(spark, edge_cases + pack_events)),
        "weighings",
        "p01",
        "p50",
        "p99",
    )
    assert actual == [(1, -2, -2, -2), (100, 1, 50, 99)]


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    exact_sql = f"""
        SELECT topic, msg_key, count(*), (sum(count(*)) OVER (PARTITION BY topic))::BIGINT
        FROM raw_messages
        WHERE {ON_RAW_TOPIC} AND msg_key IS NOT NULL GROUP BY topic, msg_key"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            parser.approx_heavy_senders(spark, data_dir).toArrow()
        )
    }
    assert heavy_hitters
    for topic, key, count, total in to_sorted_tuples(run_sql(exact_sql, data_dir)):
        if (topic, key) in heavy_hitters:
            estimate, reported_total = heavy_hitters.pop((topic, key))
            assert reported_total == total and count >= 0.005 * total >= abs(
                estimate - count
            )
        else:
            assert count < 0.01 * total
    assert not heavy_hitters


def test_finds_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1100
    key = when(bucket < 333, "flood").when(bucket < 343, "").when(bucket < 347, "light")
    rare_or_null_key = when(bucket < 1000, col("id").cast("string"))
    columns = {"topic": lit("machine.raw"), "msg_key": key.otherwise(rare_or_null_key)}
    heavy_hitters_df = find_heavy_hitters(spark.range(110_000).withColumns(columns))
    assert collect_sorted(
        heavy_hitters_df, "msg_key", "messages", "topic_messages"
    ) == [
        ("", pytest.approx(1000, abs=100), 100_000),
        ("flood", pytest.approx(33_300, abs=100), 100_000),
    ]


def test_bounded_dedup_is_exact_until_first_late_message_per_key(spark, data_dir):
    decisions_sql = f"""
        SELECT {POSITION}, accepted,
            bool_or(overdue) OVER (PARTITION BY dev_eui, f_cnt ORDER BY {ARRIVAL})
        FROM (SELECT *, edge_ingest_time + INTERVAL 1442 MINUTE
                  <= max(edge_ingest_time) OVER (ORDER BY {ARRIVAL}) AS overdue
              FROM ({parser_sql.RETRANSMISSION_DECISIONS}) JOIN raw_messages USING ({POSITION}))"""
    output_positions = [
        row[:3]
        for row in to_sorted_tuples(
            parser.stream_dedup_bounded_state(spark, data_dir).toArrow()
        )
    ]
    decisions = to_sorted_tuples(run_sql(decisions_sql, data_dir))
    ambiguous_positions = {row[:3] for row in decisions if row[4]}
    assert len(set(output_positions)) == len(output_positions)
    assert (
        set(output_positions) - ambiguous_positions
        == {row[:3] for row in decisions if row[3]} - ambiguous_positions
    )
