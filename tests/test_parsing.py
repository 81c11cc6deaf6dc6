"""Tests for parsing envelopes, uplinks, timestamps and frames. Malformed inputs are synthetic."""

import base64
import json
import struct
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linepulse.functions.instants import (
    DAY,
    parse_instant,
    period_start,
    require_instant,
    utc_date,
)
from linepulse.functions.uplinks import device_key
from linepulse.operators.parsing import (
    SCALES_AND_MACHINES,
    PayloadValuePaths,
    decode_frames,
)
from linepulse.operators.validation import validate_messages
from linepulse.schemas import LONG, STRING, build_schema
from tests.builders import (
    ABSENT,
    BASE_TIME,
    at,
    make_envelope,
    make_messages_df,
    collect_sorted,
    make_df,
    make_uplink,
)

FRAME_FIELDS = ("battery_mv", "battery_status", "temperature", "humidity")


def make_text_df(spark, values, column_name="text"):
    return make_df(
        spark,
        build_schema(n=LONG, **{column_name: STRING}),
        ({"n": n, column_name: v} for n, v in enumerate(values)),
    )


def apply_to_values(spark, column_fn, values):
    result_df = make_text_df(spark, values).withColumn("result", column_fn(col("text")))
    return [result for _, result in collect_sorted(result_df, "n", "result")]


def inspect_and_collect(spark, envelopes, *columns, **options):
    rows = collect_sorted(
        validate_messages(make_messages_df(spark, envelopes), **options),
        "msg_offset",
        *columns,
    )
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def decode_and_collect(spark, frames):
    return [
        row[1:]
        for row in collect_sorted(
            decode_frames(make_text_df(spark, frames, "frame_text")), "n", *FRAME_FIELDS
        )
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_parse_instant_requires_seconds_and_timezone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    cases = {
        "2024-01-01T00:00:00Z": BASE_TIME,
        "2024-01-01t09:00:00+09:00": BASE_TIME,
        "2024-01-01T00:00:00.123456789z": at(microseconds=123456),
        "2024-01-01T00:00:00.1234567890Z": None,
        "2024-01-01T00:00:00": None,
        "2024-01-01 00:00:00Z": None,
        "2024-01-01T00:00Z": None,
        "2024-01-01T00:00:00Z\n": None,
        "2023-02-29T00:00:00Z": None,
        "2024-01-01": None,
        "": None,
        None: None,
    }
    assert apply_to_values(spark, parse_instant, cases) == list(cases.values())


def test_day_boundaries_use_utc_in_any_session_timezone_and_before_epoch(
    spark, configure
):
    configure("spark.sql.session.timeZone", "Asia/Seoul")
    timestamps = ["2024-01-01T23:59:59.999999Z", "1969-12-31T23:59:59Z"]
    day_starts = [BASE_TIME, datetime(1969, 12, 31, tzinfo=UTC)]
    assert (
        apply_to_values(
            spark, lambda text: period_start(parse_instant(text), DAY), timestamps
        )
        == day_starts
    )
    assert apply_to_values(
        spark, lambda text: utc_date(parse_instant(text)), timestamps
    ) == [s.date() for s in day_starts]


@pytest.mark.parametrize(
    "value", [None, "", "2024-01-01", "2024-13-01T00:00:00Z", datetime(2024, 1, 1)]
)
def test_require_instant_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        require_instant(value, "cutoff")


def test_invalid_frames_decode_to_nulls(spark):
    frames = [
        None,
        "",
        "y7gJxAE=",
        "y7gJ xAH0",
        "y7gJxAH0\n",
        "y7gJxAH0AQ=",
        "y7gJxAH0A",
        "________",
        "!!!",
    ]
    assert decode_and_collect(spark, frames) == [(None,) * 4] * len(frames)


def test_decodes_known_frames(spark):
    cases = {
        "y7gJxAH0": (3000, "GOOD", 25.0, 50.0),
        "C7j/OAAA": (3000, "ULTRA_LOW", -2.0, 0.0),
        "S1SAAAAB": (2900, "LOW", -327.68, 0.1),
        "jBx/////": (3100, "OK", 327.67, 6553.5),
        "y7gJxAH0AQ": (3000, "GOOD", 25.0, 50.0),
        "y7gJxAH0" * 20_000: (3000, "GOOD", 25.0, 50.0),
    }
    assert decode_and_collect(spark, cases) == list(cases.values())


@settings(max_examples=4, deadline=None, database=None)
@given(frames=st.lists(st.binary(min_size=6, max_size=14), min_size=40, max_size=60))
def test_frame_decoding_matches_struct_unpack(spark, frames):
    battery_statuses = ("ULTRA_LOW", "LOW", "OK", "GOOD")
    unpacked = [struct.unpack(">HhH", frame[:6]) for frame in frames]
    expected = [
        (
            battery % 2**14,
            battery_statuses[battery >> 14],
            temperature / 100,
            humidity / 10,
        )
        for battery, temperature, humidity in unpacked
    ]
    assert (
        decode_and_collect(
            spark, [base64.b64encode(frame).decode() for frame in frames]
        )
        == expected
    )


def test_device_key_extracts_first_non_empty_id_even_from_malformed_json(spark):
    cases = {
        '{"devEui":"","relay":{"devEui" :\n"b2"},"x":{"devEui":"c3"}}': "b2",
        '{"deviceInfo":{"devEui":"cut-off","devi': "cut-off",
        '{"devEui":17}': None,
        None: None,
    }
    assert apply_to_values(spark, device_key, cases) == list(cases.values())


def test_accepts_string_and_inline_payloads(spark):
    actual = inspect_and_collect(
        spark,
        [make_envelope(), make_envelope(payload=make_uplink())],
        "event_time",
        "value_num",
        "source_id",
    )
    assert actual == [(BASE_TIME, 25.0, "F1.L1.ENV.ENV_SENSOR.TEMP")] * 2


@pytest.mark.parametrize("ansi", [True, False])
def test_distinguishes_malformed_from_incomplete_messages(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    malformed = [
        "{bad",
        "{'metric': 'TEMP'}",
        '{"metric": NaN}',
        make_envelope()[:-1],
        make_envelope(received_at="2024-01-01T00:00:00"),
        make_envelope(payload='{"fCnt": 7'),
        make_envelope(payload='{"deviceInfo": {"devEui": tru}}'),
        make_envelope(body=make_uplink(time="soon")),
    ]
    incomplete = [
        "",
        " \n",
        "5",
        "null",
        "[1]",
        "{}",
        f"[{make_envelope()}]",
        make_envelope(received_at=""),
    ]
    incomplete += [
        make_envelope(metric=ABSENT),
        make_envelope(payload=None),
        make_envelope(payload=""),
        make_envelope(payload=[1]),
    ]
    incomplete += [make_envelope(body=make_uplink(deviceInfo="a1"))]
    valid = [
        make_envelope(metric=""),
        make_envelope(tenant_id=None),
        make_envelope(body=make_uplink(data="!!!")),
    ]
    assert inspect_and_collect(
        spark, [None, *malformed, *incomplete, *valid], "reason", "raw"
    ) == [
        ("PARSE_FAILED", "null"),
        *(("PARSE_FAILED", text) for text in malformed),
        *[("NULL_EVENT", None)] * len(incomplete),
        *[(None, None)] * len(valid),
    ]


def test_keep_raw_preserves_incomplete_message_text(spark):
    assert inspect_and_collect(
        spark, ["{}", make_envelope()], "raw", keep_raw=True
    ) == ["{}", None]


def test_event_time_field_takes_precedence_even_when_null_or_empty(spark):
    uplinks = [
        make_uplink(eventTime=None),
        make_uplink(eventTime=""),
        make_uplink(eventTime=at(5).isoformat(), time="soon"),
    ]
    actual = inspect_and_collect(
        spark,
        [make_envelope(body=uplink) for uplink in uplinks],
        "reason",
        "event_time",
    )
    assert actual == [(None, None), (None, None), (None, at(5))]


def test_frame_counters_are_coerced(spark):
    cases = [
        (ABSENT, None),
        (None, 0),
        ("7", 7),
        (7.9, 7),
        ("-7.9", -7),
        ("abc", 0),
        ("7f", 0),
        (True, 1),
    ]
    cases += [("true", 0), (False, 0), ([7], 0), (1e3, 1000), (2**32 - 1, -1)]
    envelopes = [
        make_envelope(body=make_uplink(fCnt=raw_counter)) for raw_counter, _ in cases
    ]
    assert inspect_and_collect(spark, envelopes, "f_cnt") == [
        counter for _, counter in cases
    ]


def test_text_fields_are_not_trimmed_or_type_checked(spark):
    envelope = make_envelope(
        tenant_id=ABSENT, line_id=7, process=True, device_type="", metric=' 동쪽 "x"\\🌡'
    )
    assert inspect_and_collect(spark, [envelope], "source_id") == [
        'UNKNOWN.7.true.. 동쪽 "x"\\🌡'
    ]


def test_only_frame_metrics_have_a_value_by_default(spark):
    uplink = make_uplink(object={"value": 14})
    envelopes = [
        make_envelope(body=uplink, metric=metric)
        for metric in ("HUMIDITY", "BATTERY_MV", "WEIGHT", "temp")
    ]
    assert inspect_and_collect(spark, envelopes, "value_num") == [
        50.0,
        3000.0,
        None,
        None,
    ]


def test_mapped_metrics_accept_finite_numbers_and_booleans(spark):
    cases = [
        ("WEIGHT", 14.5, (14.5, None)),
        ("OIL_TEMP", "171", (171.0, None)),
        ("WEIGHT", "NaN", (None, None)),
        ("WEIGHT", "1e999", (None, None)),
        ("WEIGHT", True, (None, None)),
        ("RUNNING", False, (None, False)),
        ("RUNNING", "true", (None, True)),
        ("RUNNING", 1, (None, None)),
    ]
    envelopes = [
        make_envelope(body=make_uplink(object={"value": value}), metric=metric)
        for metric, value, _ in cases
    ]
    actual = inspect_and_collect(
        spark, envelopes, "value_num", "value_bool", values=SCALES_AND_MACHINES
    )
    assert actual == [expected for *_, expected in cases]


def test_value_mapping_accepts_any_json_path(spark):
    envelope = make_envelope(
        payload=json.dumps(make_uplink(rxInfo=[{"rssi": -90}])), metric="SIGNAL"
    )
    assert inspect_and_collect(
        spark,
        [envelope],
        "value_num",
        values=PayloadValuePaths({"SIGNAL": "$.rxInfo[0].rssi"}),
    ) == [-90]
