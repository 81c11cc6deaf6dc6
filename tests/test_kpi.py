"""Tests for production and yield KPIs and late-data detection on small sets of weighings."""

import math
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linepulse.analytics.kpi_reports import find_late_weighings
from linepulse.operators.kpi import KpiRules, running_kpis, window_kpis
from tests.builders import make_archive_df, at, make_pack_event, collect_sorted, unit


def test_production_skips_nulls_and_includes_negative_weights(spark):
    events_df = make_archive_df(
        spark,
        [
            make_pack_event(at(n), weight)
            for n, weight in enumerate([100.0, None, 50.5, -0.5])
        ],
    )
    assert collect_sorted(
        window_kpis(events_df), "kpi_key", "value_num", "ok_count"
    ) == [("total_weight", 150.0, None)]
    updates = collect_sorted(running_kpis(events_df), "arrival_seq", "value_num")
    assert [value for _, value in updates] == [100.0, 100.0, 150.5, 150.0]


def test_tolerance_band_is_inclusive_and_rejects_nan(spark):
    events_df = make_archive_df(
        spark,
        [
            unit(at(0), weight)
            for weight in (12.99, 13.0, 14.0, 15.0, 15.01, math.nan, None)
        ],
    )
    assert collect_sorted(
        window_kpis(events_df), "value_num", "ok_count", "reject_count"
    ) == [(0.5, 3, 3)]


def test_out_of_band_filter_finds_nan_omitted_from_parquet_statistics(spark, tmp_path):
    pq.write_table(
        pa.table({"value_num": [14.0, math.nan, None]}), tmp_path / "units.parquet"
    )
    assert spark.read.parquet(str(tmp_path)).where(KpiRules().out_of_band).count() == 1


def test_kpis_are_zero_when_all_weights_are_null(spark):
    events_df = make_archive_df(
        spark, [make_pack_event(at(0), None), unit(at(0), None)]
    )
    assert collect_sorted(window_kpis(events_df), "kpi_type", "value_num") == [
        ("production", 0.0),
        ("yield", 0.0),
    ]


def test_composite_grouping_keys_do_not_collide(spark):
    line_keys = [("a|b", "c"), ("a", "b|c"), (None, "c"), ("null", "c")]
    events_df = make_archive_df(
        spark,
        [
            make_pack_event(at(0), 1.0, tenant_id=tenant, line_id=line)
            for tenant, line in line_keys
        ],
    )
    assert window_kpis(events_df).count() == len(line_keys)


def test_window_and_tolerance_band_are_configurable(spark):
    events_df = make_archive_df(
        spark, [unit(at(60, microseconds=-1), 20.0), unit(at(60), 14.0)]
    )
    kpis_df = window_kpis(
        events_df, KpiRules(window=timedelta(hours=1), low=19, high=21)
    )
    assert collect_sorted(kpis_df, "window_start", "window_end", "value_num") == [
        (at(0), at(60), 1),
        (at(60), at(120), 0),
    ]


@pytest.mark.parametrize(
    "bad", [{"window": timedelta(0)}, {"grace": -timedelta(1)}, {"low": 16.0}]
)
def test_rejects_invalid_kpi_rules(bad):
    with pytest.raises(ValueError):
        KpiRules(**bad)


def test_daily_window_closes_when_line_stream_time_reaches_end_of_grace_period(spark):
    events = [
        make_pack_event(at(days=5), 1.0, line_id="ahead"),
        unit(at(days=5), 14.0),
        make_pack_event(at(2, days=1, microseconds=-1), 1.0),
        make_pack_event(at(0), 1.0),
        make_pack_event(at(2, days=1), 1.0),
        make_pack_event(at(1439), 1.0),
    ]
    assert collect_sorted(
        find_late_weighings(make_archive_df(spark, events)),
        "arrival_seq",
        "stream_time",
    ) == [(5, at(2, days=1))]
