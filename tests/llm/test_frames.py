"""Tests for the shared join, sampling and prefix sum helpers."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from linepulse.llm.frames import (
    prefiltered_left_join,
    bounded_sample,
    skew_join,
    with_prefix_sum,
)
from tests.builders import collect_sorted


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id"))
    return spark.range(1200, numPartitions=8).withColumn("key", key)


@pytest.fixture
def facts(spark):
    return spark.range(0, 1200, 4).select(
        col("id").alias("key"), (-col("id")).alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left"])
def test_skew_join_matches_regular_join(skewed, facts, large_tables, how):
    expected = skewed.join(facts, "key", how)
    actual = skew_join(skewed, facts, "key", how)
    assert collect_sorted(actual, *actual.columns) == collect_sorted(
        expected, *expected.columns
    )


def test_prefiltered_left_join_preserves_all_rows(skewed, facts, large_tables):
    expected = skewed.join(facts, "key", "left")
    assert collect_sorted(
        prefiltered_left_join(skewed, facts, "key"), "id", "fact"
    ) == collect_sorted(expected, "id", "fact")


def test_skew_join_spreads_hot_key_across_partitions(
    skewed, facts, large_tables, configure
):
    configure("spark.sql.adaptive.enabled", False)
    joined = skew_join(skewed, facts, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    assert (
        len({task for key, task in collect_sorted(joined, "key", "task") if key == 0})
        > 2
    )


@pytest.mark.parametrize("size", [1, 100, 5000])
def test_bounded_sample_selects_rows_with_lowest_hashes(skewed, size):
    expected = skewed.orderBy(xxhash64("id")).limit(size)
    assert collect_sorted(
        bounded_sample(skewed, size, xxhash64("id")), "id"
    ) == collect_sorted(expected, "id")


def test_prefix_sums_are_contiguous_and_ordered_by_tier(skewed):
    weighted = skewed.withColumns({"group": col("id") % 2, "weight": col("id") % 5 + 1})
    summed = with_prefix_sum(
        weighted, "before", col("weight"), "id", ["group"], -col("weight")
    )
    totals, previous_weights = {}, {}
    for group, prefix_sum, weight in collect_sorted(
        summed, "group", "before", "weight"
    ):
        assert prefix_sum == totals.get(group, 0) and weight <= previous_weights.get(
            group, 5
        )
        totals[group], previous_weights[group] = prefix_sum + weight, weight
