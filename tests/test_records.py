"""Tests for the JSON wire format of events and KPI updates. Malformed records are synthetic."""

import json
import math
from datetime import UTC, datetime

from linepulse import schemas
from linepulse.operators import records
from linepulse.plans.loading import encode_canonical_messages
from linepulse.sources.bus import FolderBus
from linepulse.sources.datasets import read_archive
from tests.builders import (
    make_archive_df,
    at,
    make_event,
    make_messages_df,
    collect_sorted,
)
from tests.comparison import assert_same_table, to_sorted_tuples


def collect_faults(decode, messages_df):
    return [
        fault for _, fault in collect_sorted(decode(messages_df), "msg_offset", "fault")
    ]


def test_edge_case_events_round_trip_exactly(spark, folder, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    events_df = make_archive_df(
        spark,
        [
            make_event(
                at(microseconds=1),
                value_num=math.nan,
                device_name='say "hi" \\ 🌡\n\x00',
                f_cnt=-(2**31),
            ),
            make_event(
                at(1),
                value_num=-math.inf,
                temperature=math.inf,
                humidity=5e-324,
                value_bool=False,
            ),
            make_event(
                at(2),
                tenant_id=None,
                line_id="",
                event_time=datetime(1, 1, 1, tzinfo=UTC),
                value_num=0.1,
            ),
        ],
    )
    bus = FolderBus(folder)
    bus.publish(
        records.to_canonical_messages(events_df, "dev_eui", ["arrival_seq"]), "odd"
    )
    decoded_df = records.decode_canonical(bus.read()).select(*schemas.CANONICAL_FIELDS)
    expected = to_sorted_tuples(events_df.drop("arrival_seq").toArrow())
    assert repr(to_sorted_tuples(decoded_df.toArrow())) == repr(expected)

    first_record = json.loads(collect_sorted(bus.read(), "origin", "msg_value")[0][1])
    assert len(first_record) == 17
    assert first_record["edgeIngestTime"] == "2024-01-01T00:00:00.000001Z"
    assert (first_record["valueNum"], first_record["eventTime"]) == ("NaN", None)


def test_archive_round_trips_through_canonical_messages(spark, data_dir):
    decoded_df = records.decode_canonical(encode_canonical_messages(spark, data_dir))
    assert decoded_df.where("fault IS NOT NULL OR msg_key <> dev_eui").isEmpty()
    restored_df = decoded_df.select(*schemas.ARCHIVED_EVENT.names)
    assert_same_table(restored_df.toArrow(), read_archive(spark, data_dir).toArrow())


def test_decode_canonical_reports_faults_for_invalid_events(spark):
    cases = {
        "{}": None,
        '{"eventTime": "", "valueNum": "NaN", "fCnt": 7.0, "extra": [1], "lineId": 3}': None,
        None: "no value",
        " ": "not a JSON object",
        "[{}]": "not a JSON object",
        "null": "not a JSON object",
        '{"valueNum": 1': "not a JSON object",
        '{"edgeIngestTime": "2024-01-01"}': "bad edgeIngestTime",
        '{"valueNum": "heavy"}': "bad valueNum",
        '{"valueNum": ""}': "bad valueNum",
        '{"humidity": [1.5]}': "bad humidity",
        '{"valueBool": "yes"}': "bad valueBool",
        '{"batteryMv": 2.5}': "bad batteryMv",
    }
    messages_df = make_messages_df(spark, cases, schemas.PARSED_TOPIC)
    assert collect_faults(records.decode_canonical, messages_df) == list(cases.values())


def test_decode_kpi_events_validates_only_kpi_fields(spark):
    values = [
        '{"eventTime": "soon", "windowStart": "soon"}',
        '{"snapshotTime": "soon"}',
    ]
    messages_df = make_messages_df(spark, values, schemas.KPI_TOPIC)
    assert collect_faults(records.decode_kpi_events, messages_df) == [
        None,
        "bad snapshotTime",
    ]
