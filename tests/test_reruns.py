"""Tests that rerunning jobs and services is safe for downstream consumers of earlier runs."""

import json

import pytest

from linepulse import schemas
from linepulse.jobs import archive as archive_jobs
from linepulse.jobs import kpi as kpi_jobs
from linepulse.jobs.end_to_end import backfill_everything
from linepulse.jobs.normalize import backfill_events
from linepulse.operators import kpi, records
from linepulse.operators.parsing import SCALES_AND_MACHINES
from linepulse.sinks.warehouse import FolderWarehouse
from linepulse.sources.bus import FolderBus
from linepulse.streaming.kpi_service import start_kpi_service
from linepulse.streaming.loader import start_loader
from linepulse.streaming.runtime import StreamConfig
from tests.builders import (
    make_archive_df,
    at,
    make_envelope,
    make_log_row,
    make_messages_df,
    make_pack_event,
    make_record,
    collect_sorted,
    append_to_table,
    make_df,
    make_uplink,
)

SCALE_FIELDS = {"process": "QC", "device_type": "PACK_SCALE", "metric": "WEIGHT"}


def write_weight_messages(spark, folder, weights, topic="sensor.scale.raw"):
    envelopes = [
        make_envelope(at(0), make_uplink(fCnt=w, object={"value": w}), **SCALE_FIELDS)
        for w in weights
    ]
    return append_to_table(make_messages_df(spark, envelopes, topic), folder / "raw")


def test_repeated_backfills_deliver_each_event_exactly_once(spark, folder):
    bus_path = (folder / "bus").path
    stream_config = StreamConfig((folder / "checkpoint").path)
    empty_archive_path = append_to_table(make_archive_df(spark, []), folder / "archive")

    def backfill_and_consume(source_path):
        backfill_events(spark, source_path, bus_path, bus_path, SCALES_AND_MACHINES)
        start_loader(
            spark, bus_path, folder.path, (folder / "q").path, stream_config
        ).awaitTermination()
        kpis_df = kpi_jobs.refresh_daily_kpis(
            spark, empty_archive_path, bus_path, (folder / "kpis").path
        )
        loaded_df = FolderWarehouse(folder).read(schemas.SENSOR_SCALE)
        return collect_sorted(loaded_df, "weight"), collect_sorted(kpis_df, "value_num")

    assert backfill_and_consume(write_weight_messages(spark, folder, [1, 2])) == (
        [1, 2],
        [3],
    )
    updated_source_path = write_weight_messages(spark, folder, [4], topic="machine.raw")
    assert backfill_and_consume(f"file:{updated_source_path}") == ([1, 2, 4], [7])


def test_backfill_is_idempotent_across_equivalent_source_paths(spark, folder):
    rows = [
        make_log_row(
            1,
            at(0),
            payload=json.dumps(make_uplink(object={"value": 2})),
            **SCALE_FIELDS,
        )
    ]
    source_path = append_to_table(
        make_df(
            spark, schemas.EDGE_LOG, [*rows, make_log_row(2, at(0), payload="{cut")]
        ),
        folder / "logs",
    )
    for path_variant in (source_path, f"file:{source_path}/"):
        kpis_df = backfill_everything(spark, path_variant, folder.path, at(days=1))
    published_df = FolderBus(folder / "topics").read()
    assert (collect_sorted(kpis_df, "value_num"), published_df.count()) == ([2], 5)
    [dead_letter] = collect_sorted(
        published_df.where(f"topic = '{schemas.DEAD_LETTER_TOPIC}'"), "msg_value"
    )
    assert json.loads(dead_letter)["raw"] in collect_sorted(published_df, "msg_value")


def test_corrected_kpi_is_published_with_higher_revision(spark, folder):
    unchanged_event = make_pack_event(at(days=1), 9.0)
    for name, weights in (("first", [1.0, 4.0]), ("corrected", [3.0])):
        source_path = append_to_table(
            make_archive_df(
                spark, [unchanged_event, *(make_pack_event(at(0), w) for w in weights)]
            ),
            folder / name,
        )
        kpi_jobs.backfill_kpis(spark, source_path, (folder / "bus").path)
    updates_df = records.decode_kpi_events(FolderBus(folder / "bus").read())
    assert collect_sorted(updates_df, "revision", "value_num") == [
        (1, 9.0),
        (2, 5.0),
        (3, 3.0),
    ]
    reversed_timestamps_df = updates_df.withColumn(
        "snapshot_time", (-updates_df.revision).cast("timestamp")
    )
    assert collect_sorted(
        kpi.get_latest_values(reversed_timestamps_df), "value_num"
    ) == [3.0, 9.0]


def test_producer_retries_are_deduplicated(spark, folder):
    bus = FolderBus(folder / "bus")
    quarantine_path = (folder / "q").path
    stream_config = StreamConfig((folder / "checkpoint").path)
    for attempt, weights in (("partial", [1.0]), ("retried", [1.0, 1.0, 4.0])):
        events_df = make_archive_df(
            spark, [make_pack_event(at(0), weight, process="QC") for weight in weights]
        )
        messages_df = records.to_canonical_messages(
            events_df, "dev_eui", ["arrival_seq"]
        )
        bus.publish(messages_df.union(messages_df), attempt)
        for name, start_service in (
            ("kpi", start_kpi_service),
            ("tables", start_loader),
        ):
            service_args = (
                bus.folder.path,
                (folder / name).path,
                quarantine_path,
                stream_config.stage(name),
            )
            start_service(spark, *service_args).awaitTermination()

    updates_df = records.decode_kpi_events(FolderBus(folder / "kpi").read())
    assert collect_sorted(updates_df, "value_num") == [1.0, 6.0]
    assert collect_sorted(
        FolderWarehouse(folder / "tables").read(schemas.SENSOR_SCALE), "weight"
    ) == [1, 1, 4]


@pytest.mark.parametrize("job", ["refresh", "merge"])
def test_incremental_run_decodes_only_new_message_and_rewrites_one_partition(
    spark, folder, monkeypatch, job
):
    archive_path = append_to_table(
        make_archive_df(spark, [make_pack_event(at(days=-1), 8.0)]), folder / "archive"
    )
    original_decode = records.decode_canonical
    decoded_counts = []

    def counting_decode(batch_df):
        decoded_counts.append(batch_df.count())
        return original_decode(batch_df)

    def run_job(days, first_offset):
        values = [make_record(make_pack_event(at(days=day), 1.0)) for day in days]
        source_path = append_to_table(
            make_messages_df(spark, values, schemas.PARSED_TOPIC, first_offset),
            folder / "in",
        )
        paths = archive_path, source_path, (folder / "table").path
        if job == "refresh":
            kpi_jobs.refresh_daily_kpis(spark, *paths)
        else:
            archive_jobs.merge_into_archive(spark, *paths, (folder / "q").path)

    monkeypatch.setattr(records, "decode_canonical", counting_decode)
    run_job([0, 1, 2], first_offset=0)
    run_job([1], first_offset=7)
    assert decoded_counts == [3, 1]
    assert [partition.name for partition in folder.glob("table/v*3-*/rows/day=*")] == [
        "day=2024-01-02"
    ]
