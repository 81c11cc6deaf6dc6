"""Tests for batch job output and idempotency. Malformed inputs are synthetic."""

import json

import pytest

from linepulse import schemas
from linepulse.jobs import archive as archive_jobs
from linepulse.jobs import kpi as kpi_jobs
from linepulse.jobs import normalize
from linepulse.jobs.edge import backfill_edge_logs
from linepulse.jobs.end_to_end import backfill_everything
from linepulse.sinks import warehouse
from linepulse.sources.bus import FolderBus
from tests import builders
from tests.builders import (
    at,
    make_envelope,
    make_event,
    make_log_row,
    make_messages_df,
    make_pack_event,
    make_record,
    collect_sorted,
    append_to_table,
    make_df,
    make_uplink,
)


def published(bus_dir, topic):
    """Return a topic's (key, parsed JSON value) pairs in arrival order."""
    rows = collect_sorted(
        FolderBus(bus_dir).read([topic]), *schemas.ARRIVAL_ORDER, "msg_key", "msg_value"
    )
    return [(row[-2], json.loads(row[-1])) for row in rows]


def write_parsed_topic(spark, folder, events, first_offset=0):
    values = [
        event if isinstance(event, str) else make_record(event) for event in events
    ]
    return append_to_table(
        make_messages_df(spark, values, schemas.PARSED_TOPIC, first_offset),
        folder / "parsed",
    )


@pytest.mark.parametrize("cutoff", [None, "yesterday"])
def test_backfill_requires_valid_cutoff(spark, folder, cutoff):
    with pytest.raises(ValueError, match="cutoff"):
        backfill_edge_logs(spark, folder.path, folder.path, folder.path, cutoff)


def test_edge_backfill_publishes_in_time_order_and_audits_every_row(spark, folder):
    rows = [
        make_log_row(1, at(10)),
        make_log_row(2, at(5), payload="{cut"),
        make_log_row(3, at(10, microseconds=1)),
    ]
    rows += [
        make_log_row(4, "pending"),
        make_log_row(5, "1970-01-01T00:00:00Z"),
        make_log_row(6, at(1), topic=""),
    ]
    source = append_to_table(make_df(spark, schemas.EDGE_LOG, rows), folder / "logs")
    for _ in range(2):
        report_df = backfill_edge_logs(
            spark, source, (folder / "bus").path, (folder / "audit").path, at(10)
        )

    messages = published(folder / "bus", "sensor.env.raw")
    assert [(key, value["payload"]) for key, value in messages] == [
        (None, "{cut"),
        ("a1", rows[0]["payload"]),
    ]
    assert collect_sorted(
        report_df, "sent_rows", "pending_rows", "unusable_rows", "last_sent_at"
    ) == [(2, 1, 3, at(10))]
    quarantined_df = spark.read.parquet((folder / "audit/set_aside").path)
    assert collect_sorted(quarantined_df, "id", "reason") == [
        (4, "NO_USABLE_TIME"),
        (5, "NO_USABLE_TIME"),
        (6, "NO_TOPIC"),
    ]


def test_parser_publishes_events_and_dead_letters_with_input_key(spark, folder):
    source = append_to_table(
        make_messages_df(spark, [make_envelope(), make_envelope(), "{bad"]),
        folder / "raw",
    )
    for _ in range(2):
        normalize.backfill_events(
            spark, source, (folder / "events").path, (folder / "letters").path
        )

    [(event_key, published_event)] = published(folder / "events", schemas.PARSED_TOPIC)
    [(dead_letter_key, dead_letter)] = published(
        folder / "letters", schemas.DEAD_LETTER_TOPIC
    )
    assert (event_key, published_event["devEui"], published_event["valueNum"]) == (
        "k",
        "a1",
        25.0,
    )
    assert dead_letter.pop("occurredAt")
    assert (dead_letter_key, dead_letter) == (
        "k",
        {"raw": "{bad", "reason": "PARSE_FAILED"},
    )


def test_full_backfill_loads_dead_letters_or_deduplicates_each_message(spark, folder):
    weighing_fields = {
        "topic": "sensor.scale.raw",
        "process": "QC",
        "device_type": "PACK_SCALE",
        "metric": "WEIGHT",
    }
    weighing_fields["payload"] = json.dumps(make_uplink(object={"value": 140.5}))
    rows = [
        make_log_row(1, at(9), **weighing_fields),
        make_log_row(2, at(0), **weighing_fields),
        make_log_row(3, at(0), process="ENV"),
    ]
    rows += [
        make_log_row(4, at(0)),
        make_log_row(5, at(0), payload="{cut"),
        make_log_row(6, at(0), topic="gateway.status"),
    ]
    source = append_to_table(make_df(spark, schemas.EDGE_LOG, rows), folder / "logs")
    for _ in range(2):
        kpis_df = backfill_everything(spark, source, folder.path, at(days=1))

    tables = warehouse.FolderWarehouse(folder / "tables")
    assert collect_sorted(kpis_df, "window_start", "value_num") == [(at(0), 140.5)]
    assert collect_sorted(tables.read(schemas.SENSOR_SCALE), "edge_ingest_time") == [
        at(0)
    ]
    assert (
        tables.read(schemas.SENSOR_ENV).count(),
        tables.read(schemas.MACHINE).count(),
    ) == (
        1,
        1,
    )
    topic_counts_df = FolderBus(folder / "topics").read().groupBy("topic").count()
    assert dict(collect_sorted(topic_counts_df, "topic", "count")) == {
        "gateway.status": 1,
        "sensor.env.raw": 3,
        "sensor.scale.raw": 2,
        "sensor.parsed": 3,
        "sensor.parse.dlq": 1,
        "kpi.event": 1,
    }


def test_redrive_deduplicates_payloads_and_retains_unrecovered_dead_letters(
    spark, folder
):
    def redrive(*payloads):
        dead_letters = [
            {"occurred_at": at(0), "reason": "PARSE_FAILED", "raw": payload}
            for payload in payloads
        ]
        source = append_to_table(
            make_df(spark, schemas.STORED_DEAD_LETTER, dead_letters), folder / "letters"
        )
        return normalize.redrive_dead_letters(
            spark, source, (folder / "bus").path, folder.path
        )

    no_timezone_envelope = make_envelope(received_at="2024-01-01T00:01:00")
    redrive(no_timezone_envelope, "{bad", None, make_envelope(received_at="pending"))
    recovered_df = redrive(
        no_timezone_envelope, make_envelope(at(2), make_uplink(time="soon"))
    )
    assert collect_sorted(
        recovered_df, "edge_ingest_time", "event_time", "letters"
    ) == [
        (at(1), at(0), 2),
        (at(2), None, 1),
    ]
    assert len(published(folder / "bus", schemas.PARSED_TOPIC)) == 2
    assert (
        normalize.unrecovered_dead_letter_table(spark, folder.path).read().count() == 3
    )


def test_quarantine_stores_each_offset_once(spark, folder):
    archive_jobs.quarantine_undecodable(
        spark, write_parsed_topic(spark, folder, ["{bad", "{}"]), (folder / "q").path
    )
    source = write_parsed_topic(spark, folder, ["{bad"], first_offset=2)
    assert collect_sorted(
        archive_jobs.quarantine_undecodable(spark, source, (folder / "q").path),
        "msg_offset",
    ) == [0, 2]


def test_merge_upserts_whole_events_and_rewrites_only_affected_partitions(
    spark, folder
):
    existing_events = [
        make_event(at(days=-1), value_num=1.0),
        make_event(at(days=-1), value_num=2.0),
        make_event(at(0), value_num=3.0),
    ]
    incoming_events = [
        make_event(at(0), value_num=4.0),
        make_event(at(0)),
        make_event(at(1), value_num=5.0),
        make_event(None),
        "{bad",
    ]
    inputs = append_to_table(
        builders.make_archive_df(spark, existing_events), folder / "archive"
    ), write_parsed_topic(spark, folder, incoming_events)
    outputs = (folder / "table").path, (folder / "quarantine").path

    merged_df = archive_jobs.merge_into_archive(spark, *inputs, *outputs)
    assert collect_sorted(merged_df, "value_num", "merge_action") == [
        (None, "REPLACED"),
        (2.0, "KEPT"),
        (5.0, "INSERTED"),
    ]
    assert [
        partition.name for partition in folder.glob("table/v*-merge/rows/day=*")
    ] == ["day=2024-01-01"]
    rerun_df = archive_jobs.merge_into_archive(spark, *inputs, *outputs)
    assert collect_sorted(rerun_df, *schemas.CANONICAL_FIELDS) == collect_sorted(
        merged_df, *schemas.CANONICAL_FIELDS
    )
    assert collect_sorted(spark.read.parquet(outputs[1]), "reason") == [
        "no edgeIngestTime",
        "not a JSON object",
    ]


def test_merge_handles_year_zero_timestamp(spark, folder):
    empty_archive = append_to_table(
        builders.make_archive_df(spark, []), folder / "archive"
    )
    outputs = (folder / "table").path, (folder / "quarantine").path
    for offset, action in enumerate(["INSERTED", "REPLACED"]):
        source = write_parsed_topic(
            spark, folder, [make_event("0000-01-01T00:00:00Z")], offset
        )
        merged_df = archive_jobs.merge_into_archive(
            spark, empty_archive, source, *outputs
        )
        assert collect_sorted(merged_df, "merge_action") == [action]


def test_kpi_backfill_publishes_records_with_keys_and_timestamps(spark, folder):
    source = append_to_table(
        builders.make_archive_df(spark, [make_pack_event(at(5), 2.5, tenant_id=None)]),
        folder / "archive",
    )
    for _ in range(2):
        kpi_jobs.backfill_kpis(spark, source, (folder / "bus").path)
    [(key, value)] = published(folder / "bus", schemas.KPI_TOPIC)
    assert (key, value["kpiKey"], value["valueNum"], value["valueText"]) == (
        "null|L1",
        "total_weight",
        2.5,
        None,
    )
    assert (
        value["windowStart"] == "2024-01-01T00:00:00.000000Z"
        and value["snapshotTime"] > value["windowEnd"]
    )


def test_incremental_refresh_applies_each_offset_once_without_archive(spark, folder):
    source = append_to_table(
        builders.make_archive_df(
            spark, [make_pack_event(at(0), 1.0), make_pack_event(at(days=-1), 8.0)]
        ),
        folder / "archive",
    )
    kpi_path = (folder / "kpis").path
    kpi_jobs.refresh_daily_kpis(
        spark,
        source,
        write_parsed_topic(spark, folder, [make_pack_event(at(1), 2.0)]),
        kpi_path,
    )
    topic_path = write_parsed_topic(
        spark,
        folder,
        [make_pack_event(at(1), 2.0), make_pack_event(at(days=1), 4.0)],
        first_offset=1,
    )
    for _ in range(2):
        refreshed_df = kpi_jobs.refresh_daily_kpis(
            spark, (folder / "gone").path, topic_path, kpi_path
        )
    assert collect_sorted(refreshed_df, "value_num", "old_value", "new_weighings") == [
        (4, None, 1),
        (5, 1, 2),
        (8, 8, 0),
    ]
    assert kpi_jobs.daily_kpi_table(spark, kpi_path).version == 3


def test_restatement_logs_each_change_once(spark, folder):
    key_fields = {
        "tenant_id": "F1",
        "line_id": "L1",
        "kpi_type": "production",
        "kpi_key": "total_weight",
    }
    snapshots = [
        {**key_fields, "snapshot_time": at(days=day), "value_num": 1.0}
        for day in (0, 1, 2)
    ]
    snapshots_path = append_to_table(
        make_df(spark, schemas.KPI_SNAPSHOT, snapshots), folder / "snapshots"
    )
    kpi_table = kpi_jobs.restated_kpi_table(spark, (folder / "kpis").path)
    for weighings in (
        [make_pack_event(at(days=1), 1.0), make_pack_event(at(days=2), 2.0)],
        [make_pack_event(at(days=2), 3.0, line_id=None)],
        [],
    ):
        source = append_to_table(
            builders.make_archive_df(spark, weighings), folder / "archive"
        )
        kpi_jobs.restate_kpis(spark, snapshots_path, source, kpi_table.folder.path)

    expected_changes = [(2.0, "CORRECTED"), (3.0, "INSERTED")]
    assert collect_sorted(kpi_table.read(), "value_num", "merge_action") == [
        (1.0, "CONFIRMED"),
        (1.0, "KEPT"),
        *expected_changes,
    ]
    assert (
        collect_sorted(
            kpi_table.journal(kpi_jobs.RESTATED_KPI), "value_num", "merge_action"
        )
        == expected_changes
    )


def test_compaction_overwrites_only_days_in_input(spark, folder):
    def compact(source_name, *snapshots):
        rows = [
            {
                "kpi_type": "yield",
                "kpi_key": "k",
                "snapshot_time": ts,
                "value_num": value,
            }
            for ts, value in snapshots
        ]
        source = append_to_table(
            make_df(spark, schemas.KPI_SNAPSHOT, rows), folder / source_name
        )
        return kpi_jobs.compact_kpi_history(spark, source, (folder / "closing").path)

    compact("first", (at(1), 0.9), (at(2), 0.5), (at(2), 0.6), (at(days=1), 0.1))
    assert collect_sorted(
        compact("second", (at(5, days=1), 0.2)), "value_num", "snapshots"
    ) == [
        (0.2, 1),
        (0.6, 3),
    ]
