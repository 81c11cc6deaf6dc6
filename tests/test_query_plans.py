"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from linepulse.jobs.edge import read_backlog
from linepulse.operators.kpi import window_kpis
from linepulse.operators.validation import validate_messages, valid_events
from linepulse.plans import edge, kpis, loading
from linepulse.sources.datasets import dataset_path, read_archive, read_dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_window_kpis_use_one_filtered_pruned_scan_and_one_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(window_kpis(read_archive(spark, data_dir)))
    assert (
        extract_operators(plan).count("Scan"),
        extract_operators(plan).count("Exchange"),
    ) == (1, 1)
    assert "EqualTo(metric,WEIGHT)" in plan and "device_name" not in plan


def test_time_filter_is_pushed_down_to_edge_log_scan(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", 500)
    _, backlog_df = read_backlog(
        spark, dataset_path(data_dir, "raw_logs"), edge.BACKFILL_CUTOFF
    )
    for df in (backlog_df, edge.page_edge_logs(spark, data_dir)):
        assert re.search(
            r"PushedFilters: .*LessThan\(received_at,2025-03-19", plan_of(df)
        )


def test_filters_do_not_repeat_json_parsing(spark, data_dir, plan_of):
    events_df = valid_events(
        validate_messages(read_dataset(spark, data_dir, "raw_messages"))
    )
    assert (
        plan_of(events_df.where("value_num > 0 AND f_cnt > 0")).count("from_json") == 2
    )
    assert (
        plan_of(loading.decode_canonical_messages(spark, data_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "query", [edge.page_edge_logs, kpis.worst_lines_by_yield], ids=lambda q: q.__name__
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, data_dir, plan_of, query
):
    assert (
        extract_operators(plan_of(query(spark, data_dir))).count("WindowGroupLimit")
        == 2
    )
