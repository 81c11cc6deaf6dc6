"""Boundary-case tests for lookup, as-of and interval joins."""

import math

import pytest
from pyspark.sql.functions import col, expr

from linepulse.functions.instants import HOUR
from linepulse.operators.blocks import MIN_BLOCK_ROWS_SETTING
from linepulse.operators.joins import (
    join_lookup,
    sum_over_intervals,
    with_latest_readings,
)
from linepulse.operators.kpi import is_weighing
from linepulse.operators.signals import oil_temperature
from linepulse.schemas import LINE_KEY, LONG, STRING, TIMESTAMP, build_schema
from tests.builders import (
    make_archive_df,
    at,
    make_event,
    make_pack_event,
    collect_sorted,
    make_df,
    unit,
)
from tests.comparison import same_value


def make_oil_event(ingest_time, value, **fields):
    return make_event(ingest_time, metric="OIL_TEMP", value_num=value, **fields)


def collect_joined_oil_values(spark, events, **options):
    joined_df = with_latest_readings(
        make_archive_df(spark, events),
        LINE_KEY,
        is_weighing(),
        {"oil": oil_temperature()},
        HOUR,
        **options,
    )
    return [
        value
        for _, value in collect_sorted(
            joined_df.withColumn("oil", col("oil.value")), "arrival_seq", "oil"
        )
    ]


@pytest.mark.parametrize("block_rows", [50_000, 4], ids=["broadcast", "spread"])
def test_lookup_join_matches_left_join(spark, configure, block_rows):
    configure(MIN_BLOCK_ROWS_SETTING, block_rows)
    left_df = spark.range(300).withColumn(
        "key", expr("array(1, 99, NULL, id % 40)[int(id % 4)]")
    )
    lookup_df = spark.range(20).selectExpr("id AS key", "-id AS found")
    actual_df = join_lookup(left_df, lookup_df, ["key"], "id")
    expected_df = left_df.join(lookup_df, "key", "left")
    assert actual_df.columns == expected_df.columns
    assert collect_sorted(actual_df, "id", "found") == collect_sorted(
        expected_df, "id", "found"
    )


def test_asof_join_matches_from_reading_time_to_max_age_inclusive(spark):
    weighings = [
        unit(at(-1), 14),
        unit(at(0), 14),
        unit(at(60), 14),
        unit(at(60, microseconds=1), 14),
    ]
    readings = [
        make_oil_event(at(0), 170),
        make_oil_event(at(0), 171),
        make_oil_event(at(30), math.nan),
        make_oil_event(at(50), 150, line_id="L2"),
    ]
    assert collect_joined_oil_values(spark, weighings + readings) == [
        None,
        171,
        171,
        None,
    ]


def test_asof_join_does_not_match_null_join_keys(spark):
    assert collect_joined_oil_values(
        spark, [make_oil_event(at(0), 170, line_id=None), unit(at(1), 14, line_id=None)]
    ) == [None]


def test_strict_asof_join_ignores_later_arrival_with_same_timestamp(spark):
    events = [make_oil_event(at(0), 170), unit(at(0), 14), make_oil_event(at(0), 171)]
    assert collect_joined_oil_values(spark, events, strictly_before=True) == [170]


@pytest.mark.parametrize("cut", [False, True])
def test_extreme_and_non_finite_weights_affect_only_containing_intervals(
    spark, request, cut
):
    if cut:
        request.getfixturevalue("tiny_blocks")
    weights = [0.1, math.nan, 1e300, math.inf, -math.inf, 0.2, -0.05]
    expected = {
        (0, 1): 0.1,
        (0, 2): math.nan,
        (2, 3): 1e300,
        (3, 4): math.inf,
        (3, 5): math.nan,
    }
    expected |= {(4, 6): -math.inf, (5, 5): 0.0, (5, 6): 0.2, (5, None): 0.15}
    intervals_df = make_df(
        spark,
        build_schema(n=LONG, line_id=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP),
        [
            *(
                {
                    "n": n,
                    "line_id": "L1",
                    "started_at": at(start),
                    "ended_at": end and at(end),
                }
                for n, (start, end) in enumerate(expected)
            ),
            {"n": len(expected), "line_id": None, "started_at": at(0)},
        ],
    )
    events_df = make_archive_df(
        spark,
        [
            *(make_pack_event(at(n), weight) for n, weight in enumerate(weights)),
            make_pack_event(at(1), 5.0, line_id=None),
        ],
    )
    sums_df = sum_over_intervals(
        intervals_df, events_df, ["line_id"], "edge_ingest_time", ["value_num"]
    )
    sums = [total for _, total in collect_sorted(sums_df, "n", "value_num")]
    assert all(
        same_value(*pair) for pair in zip(sums, [*expected.values(), 0.0], strict=True)
    ), sums
