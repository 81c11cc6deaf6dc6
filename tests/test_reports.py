"""Tests for report edge cases that the sample data does not cover."""

import json
import statistics
from fractions import Fraction

import pytest

from linepulse import schemas
from linepulse.analytics import baselines, lines, series, weights
from linepulse.analytics.messages import stuck_counters
from linepulse.analytics.payloads import link_quality, profile_payloads
from linepulse.operators.blocks import MIN_BLOCK_ROWS_SETTING
from tests.builders import (
    ABSENT,
    make_archive_df,
    at,
    make_envelope,
    make_event,
    make_log_row,
    make_messages_df,
    collect_sorted,
    make_df,
    unit,
    make_uplink,
)


def test_profile_payloads_handles_nested_paths_and_json_like_strings(spark):
    # These synthetic payloads contain strings that look like JSON syntax.
    nested_payload = {
        'a "1": b': '\\", "x": 1, {[',
        "2": [[-1.5e3, "7"], None, {"ü": True}],
        "e": {},
        "long": 'x"' * 9000,
    }
    payloads = [
        json.dumps(nested_payload),
        json.dumps(nested_payload, indent=1, separators=(" , ", " : ")),
        "[1]",
        "{cut",
        None,
    ]
    logs_df = make_df(
        spark,
        schemas.EDGE_LOG,
        [make_log_row(n, at(0), payload=text) for n, text in enumerate(payloads)],
    )
    assert collect_sorted(
        profile_payloads(logs_df), "json_path", "json_type", "payloads"
    ) == [
        ("$.2", "array", 2),
        ("$.2[]", "array", 2),
        ("$.2[]", "null", 2),
        ("$.2[]", "object", 2),
        ("$.2[].ü", "boolean", 2),
        ("$.2[][]", "number", 2),
        ("$.2[][]", "string", 2),
        ('$.a "1": b', "string", 2),
        ("$.e", "object", 2),
        ("$.long", "string", 2),
    ]


def test_spike_detection_requires_full_baseline_with_nonzero_variance(spark):
    histories = {
        "flat": [0.1] * 30,
        "short": [0.1, 0.2] * 14,
        "varied": [0.1, 0.2] * 15,
    }
    events = [
        make_event(at(n), dev_eui=name, value_num=value)
        for name, history in histories.items()
        for n, value in enumerate([*history, 50.0])
    ]
    assert collect_sorted(
        series.detect_spikes(make_archive_df(spark, events)), "dev_eui"
    ) == ["varied"]


def test_correlation_is_null_for_constant_signal(spark):
    constant_events = [
        make_event(at(hours=h), device_type="A", value_num=0.1)
        for h in range(12)
        for _ in range(h + 1)
    ]
    increasing_events = [
        make_event(at(hours=h), device_type=name, value_num=float(h))
        for h in range(12)
        for name in "BC"
    ]
    result_df = series.signal_correlations(
        make_archive_df(spark, constant_events + increasing_events)
    )
    assert collect_sorted(result_df, "correlation") == [None, None, pytest.approx(1.0)]


def test_segmentation_breaks_ties_by_earliest_change_point(spark):
    events_df = make_archive_df(
        spark, [unit(at(n), 14.7 if 40 <= n < 80 else 13.3) for n in range(120)]
    )
    assert collect_sorted(
        weights.weight_segments(events_df, depth=1), "segment_no", "weighings"
    ) == [
        (1, 40),
        (2, 80),
    ]


def reference_sigma_clip(values):
    sample, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(sample), statistics.variance(sample)
        inliers = [value for value in sample if (value - mean) ** 2 <= 9 * variance]
        if inliers == sample:
            return (
                len(values) - len(sample),
                iterations,
                float(mean),
                statistics.stdev(sample),
            )
        sample, iterations = inliers, iterations + 1


@pytest.mark.parametrize("block_rows", [4, 50_000])
def test_baselines_do_not_overflow_on_extreme_values(spark, configure, block_rows):
    configure(MIN_BLOCK_ROWS_SETTING, block_rows)
    typical_values = [14 + i / 100 for i in range(200)]
    series_values = [
        [*typical_values, 1e308, 1.5e308],
        [*typical_values, 1e200],
        [1.7e308, 1.6e308],
        [1e-300, 3e-300],
    ]
    events = [
        make_event(at(0), dev_eui=str(i), value_num=value)
        for i, values in enumerate(series_values)
        for value in values
    ]
    actual = baselines.sigma_clipped_baselines(make_archive_df(spark, events))
    actual = collect_sorted(
        actual, "dev_eui", "removed", "rounds", "mean_value", "sd_value"
    )
    expected = [
        pytest.approx(reference_sigma_clip(values), rel=1e-12, abs=0)
        for values in series_values
    ]
    assert [row[1:] for row in actual] == expected


def test_ewma_with_small_alpha_is_exact_across_blocks(spark, tiny_blocks):
    values = [1e6] + [13.0, 15.5] * 150
    alpha = 1e-4
    ewma = 14.0
    expected = []
    for value in values:
        ewma = alpha * value + (1 - alpha) * ewma
        expected.append(ewma)
    events_df = make_archive_df(
        spark, [unit(at(minute), value) for minute, value in enumerate(values)]
    )
    actual = collect_sorted(
        weights.smoothed_weights(events_df, alpha), "arrival_seq", "smoothed"
    )
    assert [smoothed for _, smoothed in actual] == pytest.approx(expected, rel=1e-12)


def test_uptime_excludes_overnight_reporting_gap(spark):
    # The machine runs for eight hours, and its last state is carried forward for one more.
    # It is then down for half an hour the next morning.
    states = [*((hour, True) for hour in range(9)), (25, False), (25.5, True)]
    events = [
        make_event(at(hours=hour), metric="RUNNING", value_bool=state)
        for hour, state in states
    ]
    result_df = lines.reliability(make_archive_df(spark, events))
    assert collect_sorted(result_df, "failures", "mtbf_hours", "mttr_hours") == [
        (1, 9.0, 0.5)
    ]


def test_detects_stuck_counter_without_device_timestamps(spark):
    readings = [(7, weight) for weight in [*range(20), 19]] + [(8, 5)] * 3
    envelopes = [
        make_envelope(
            at(minute), make_uplink(time=ABSENT, fCnt=counter, object={"value": weight})
        )
        for minute, (counter, weight) in enumerate(readings)
    ]
    result_df = stuck_counters(make_messages_df(spark, envelopes))
    assert collect_sorted(
        result_df, "f_cnt", "dropped_messages", "dropped_readings"
    ) == [(7, 20, 19)]


def test_link_quality_compares_gateways_despite_malformed_rx_info(spark):
    # The malformed rxInfo entries are synthetic.
    receptions = [
        [{"gatewayId": "near", "rssi": -70}, {"gatewayId": "far", "rssi": -110}],
        [
            {"gatewayId": "near", "rssi": "-80"},
            {"gatewayId": "far", "rssi": "weak"},
            {"rssi": -1},
        ],
        [{"gatewayId": "far", "rssi": -100}, None],
        "none",
        7,
    ]
    rows = [
        make_log_row(n, at(0), payload=json.dumps(make_uplink(rxInfo=x)))
        for n, x in enumerate(receptions)
    ]
    result_df = link_quality(make_df(spark, schemas.EDGE_LOG, rows))
    assert collect_sorted(
        result_df, "gateway_id", "receptions", "weak_receptions", "mean_rssi", "gain_db"
    ) == [
        ("far", 2, 1, -105.0, 30.0),
        ("near", 2, 0, -75.0, 0.0),
    ]
