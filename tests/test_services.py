"""Tests for streaming services across micro-batches, restarts and crashes.

Malformed records are synthetic.
"""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from linepulse import schemas
from linepulse.functions.instants import EPOCH
from linepulse.operators import kpi, records
from linepulse.sinks import warehouse
from linepulse.sinks.files import append_once
from linepulse.sources.bus import FolderBus
from linepulse.sources.datasets import stream_table
from linepulse.streaming import alerts, production
from linepulse.streaming.end_to_end import start_all_stages
from linepulse.streaming.kpi_service import start_kpi_service
from linepulse.streaming.loader import start_loader
from linepulse.streaming.runtime import StreamConfig, running
from tests import builders
from tests.builders import (
    at,
    make_envelope,
    make_event,
    make_messages_df,
    make_pack_event,
    append_to_bus,
    make_record,
    collect_sorted,
    unit,
    make_uplink,
)


class MonitorHarness:
    """Test harness that feeds events to a streaming monitor, restarting it for each batch."""

    def __init__(self, folder, start):
        self.spark, self.start = folder.spark, start
        self.inbox = folder / "in"
        self.output = folder / "out"
        self.progress = StreamConfig((folder / "checkpoint").path)
        self.fed = 0

    def feed(self, *events):
        source_path = builders.append_to_table(
            builders.make_archive_df(self.spark, events, self.fed), self.inbox
        )
        self.fed += len(events)
        stream_df = stream_table(self.spark, source_path, schemas.ARCHIVED_EVENT)
        with running(self.start(stream_df, self.output.path, self.progress)) as queries:
            queries[-1].awaitTermination()


def publish_events(bus, events, first_offset=0):
    values = [
        event if isinstance(event, str) else make_record(event) for event in events
    ]
    return append_to_bus(
        make_messages_df(bus.spark, values, schemas.PARSED_TOPIC, first_offset), bus
    )


def make_flaky(method, times):
    """Wrap `method` so that its first `times` calls raise OSError."""
    failures = iter(range(times))

    def wrapper(*args):
        if next(failures, None) is not None:
            raise OSError("outage")
        return method(*args)

    return wrapper


def test_kpi_service_counts_each_record_once_after_crash(spark, folder, monkeypatch):
    bus = folder / "bus"
    quarantine = folder / "quarantine"
    service_args = (
        bus.path,
        bus.path,
        quarantine.path,
        StreamConfig((folder / "checkpoint").path),
    )
    publish_events(
        bus,
        [make_pack_event(at(10), 1.0), "{bad", make_pack_event(at(1, days=1), 10.0)],
    )
    start_kpi_service(spark, *service_args).awaitTermination()

    publish_events(
        bus,
        [
            make_pack_event(at(20), 2.0),
            make_pack_event(at(2, days=1), 20.0),
            make_pack_event(at(30), 4.0),
        ],
        first_offset=3,
    )
    monkeypatch.setattr(FolderBus, "publish", make_flaky(FolderBus.publish, times=1))
    with pytest.raises(StreamingQueryException, match="outage"):
        start_kpi_service(spark, *service_args).awaitTermination()
    publish_events(
        bus, [make_pack_event(at(40), 8.0), unit(at(40), 14.0)], first_offset=6
    )
    start_kpi_service(spark, *service_args).awaitTermination()

    updates_df = records.decode_kpi_events(FolderBus(bus).read())
    assert collect_sorted(updates_df, "kpi_type", "window_start", "value_num") == [
        ("production", at(0), 1.0),
        ("production", at(0), 3.0),
        ("production", at(days=1), 10.0),
        ("production", at(days=1), 30.0),
        ("yield", at(0), 1.0),
    ]
    assert collect_sorted(
        quarantine.read(schemas.QUARANTINED_MESSAGE), "msg_offset", "msg_value"
    ) == [(1, "{bad")]


def test_skewed_backlog_is_processed_in_steps_without_changing_kpis(
    spark, folder, monkeypatch
):
    weight_records = [
        make_record(make_pack_event(at(hours=4 * i), 1.0)) for i in range(12)
    ]
    backlog_df = make_messages_df(spark, weight_records, schemas.PARSED_TOPIC)
    bus = folder / "bus"
    append_to_bus(
        backlog_df.withColumn(
            "msg_partition", (col("msg_offset") % 7 == 0).cast("int")
        ),
        bus,
    )
    stream_config = StreamConfig((folder / "checkpoint").path, step_rows=4)
    service_args = (bus.path, bus.path, (folder / "quarantine").path, stream_config)
    publish_attempts = iter([FolderBus.publish, make_flaky(FolderBus.publish, times=1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(FolderBus, "publish", lambda *args: next(publish_attempts)(*args))
        start_kpi_service(spark, *service_args).awaitTermination()
    start_kpi_service(spark, *service_args).awaitTermination()

    updates_df = records.decode_kpi_events(FolderBus(bus).read())
    assert collect_sorted(updates_df, "window_start", "value_num") == [
        (at(0), 4.0),
        (at(0), 6.0),
        (at(days=1), 2.0),
        (at(days=1), 6.0),
    ]


@pytest.mark.parametrize("retries", [0, 2], ids=["restarted", "retried"])
def test_loader_does_not_skip_failed_writes(spark, folder, monkeypatch, retries):
    source_path = publish_events(
        folder / "bus",
        [*(make_event(at(0), process=name) for name in ("ENV", "QC", None)), "[]"],
    )
    service_args = (
        source_path,
        folder.path,
        (folder / "quarantine").path,
        StreamConfig((folder / "checkpoint").path),
    )
    flaky_append = make_flaky(warehouse.FolderWarehouse.append_once, times=2)
    monkeypatch.setattr(warehouse.FolderWarehouse, "append_once", flaky_append)
    if not retries:
        with pytest.raises(StreamingQueryException, match="outage"):
            start_loader(spark, *service_args, retry_pauses_s=[]).awaitTermination()
    start_loader(spark, *service_args, retry_pauses_s=[0] * retries).awaitTermination()

    folder_warehouse = warehouse.FolderWarehouse(folder)
    raw_tables = (schemas.SENSOR_ENV, schemas.SENSOR_SCALE, schemas.MACHINE)
    assert [
        collect_sorted(folder_warehouse.read(table), "process") for table in raw_tables
    ] == [
        ["ENV"],
        ["QC"],
        [None],
    ]
    assert collect_sorted(
        (folder / "quarantine").read(schemas.QUARANTINED_MESSAGE), "msg_offset"
    ) == [3]


def test_loader_writes_jdbc_tables_without_extra_columns(spark, folder):
    kpi_update = make_record(
        {"snapshot_time": at(0), "kpi_type": "yield", "value_num": 0.5}
    )
    append_to_bus(
        make_messages_df(spark, [kpi_update], schemas.KPI_TOPIC), folder / "bus"
    )
    source_path = publish_events(
        folder / "bus", [make_pack_event(at(0), 140.5, process="QC")] * 2
    )
    jdbc_url = f"jdbc:derby:memory:{folder.name};create=true"
    stream_config = StreamConfig((folder / "checkpoint").path)
    start_loader(
        spark, source_path, jdbc_url, (folder / "quarantine").path, stream_config
    ).awaitTermination()

    kpis_df = spark.read.jdbc(jdbc_url, "derived.kpi")
    assert (kpis_df.columns, collect_sorted(kpis_df, "value_num")) == (
        schemas.KPI_SNAPSHOT.names,
        [0.5],
    )
    assert collect_sorted(spark.read.jdbc(jdbc_url, "raw.sensor_scale"), "weight") == [
        140.5,
        140.5,
    ]


def test_all_stages_run_concurrently(spark, folder):
    scale_fields = {"process": "QC", "device_type": "PACK_SCALE", "metric": "WEIGHT"}
    times = {1: at(0), 2: at(2, days=1), 4: at(5)}
    envelopes = [
        make_envelope(time, make_uplink(fCnt=w, object={"value": w}), **scale_fields)
        for w, time in times.items()
    ]
    bus = append_to_bus(
        make_messages_df(spark, [*envelopes, envelopes[0], "{bad"], "sensor.scale.raw"),
        folder / "bus",
    )
    stream_config = StreamConfig(
        (folder / "checkpoint").path, every=timedelta(milliseconds=200)
    )
    queries = start_all_stages(
        spark, bus, bus, folder.path, (folder / "quarantine").path, stream_config
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    folder_warehouse = warehouse.FolderWarehouse(folder)
    assert collect_sorted(folder_warehouse.read(schemas.SENSOR_SCALE), "weight") == [
        1,
        2,
        4,
    ]
    assert collect_sorted(
        kpi.get_latest_values(folder_warehouse.read(schemas.KPI_WITH_WINDOW)),
        "value_num",
    ) == [1, 2]
    assert FolderBus(folder / "bus").read([schemas.DEAD_LETTER_TOPIC]).count() == 1
    [batch_progress] = [
        batch for batch in queries[0].recentProgress if batch.numInputRows
    ]
    assert batch_progress.observedMetrics["parsed"].asDict() == {
        "valid": 4,
        "rejected": 1,
    }


def test_weighing_on_any_line_closes_daily_window_exactly_at_grace_period_end(folder):
    monitor = MonitorHarness(folder, production.start_daily_close)
    monitor.feed(
        make_pack_event(at(5), 1.0),
        make_pack_event(at(2, days=1, microseconds=-1), 2.0),
        make_event(at(days=3)),
    )
    assert monitor.output.read(production.CLOSED_WINDOW).isEmpty()
    monitor.feed(unit(at(2, days=1), 14.0, line_id="L2"))
    assert collect_sorted(
        monitor.output.read(production.CLOSED_WINDOW), "window_start", "value_num"
    ) == [(at(0), 1.0)]


@pytest.mark.parametrize(
    ("start", "late"),
    [
        (production.start_daily_close, [2, 3]),
        (production.start_production_runs, [2]),
        (production.start_rejects_with_oil, [3, 5]),
    ],
    ids=["daily-close", "production-runs", "rejects-with-oil"],
)
def test_events_behind_watermark_are_written_to_late_table(
    folder, configure, start, late
):
    configure("spark.sql.shuffle.partitions", 2)
    monitor = MonitorHarness(folder, partial(start, late_to=(folder / "late").path))
    monitor.feed(make_pack_event(at(20, days=1), 1.0), unit(at(20, days=1), 1.0))
    monitor.feed(
        make_pack_event(at(5), 1.0),
        unit(at(5), 1.0),
        make_pack_event(at(days=1), 1.0),
        unit(at(days=1), 1.0),
    )
    assert (
        collect_sorted((folder / "late").read(schemas.ARCHIVED_EVENT), "arrival_seq")
        == late
    )


def test_custom_size_streaming_windows_align_with_batch_windows(spark, folder):
    rules = kpi.KpiRules(window=timedelta(hours=11))
    monitor = MonitorHarness(folder, partial(production.start_daily_close, rules=rules))
    closed_window_events = [
        make_pack_event(EPOCH - timedelta(days=1), 1.0),
        make_pack_event(at(0), 2.0),
    ]
    monitor.feed(*closed_window_events, make_pack_event(at(days=9), 4.0))
    expected_df = kpi.window_kpis(
        builders.make_archive_df(spark, closed_window_events), rules
    )
    actual_df = monitor.output.read(production.CLOSED_WINDOW)
    assert collect_sorted(actual_df, *kpi.KPI_COLUMNS) == collect_sorted(
        expected_df, *kpi.KPI_COLUMNS
    )


def test_crash_between_write_and_checkpoint_causes_no_duplicates_or_data_loss(
    folder, monkeypatch
):
    def append_then_crash(*args):
        append_once(*args)
        raise OSError("outage")

    monitor = MonitorHarness(folder, production.start_sliding_yield)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(production, "append_once", append_then_crash)
        monitor.feed(unit(at(0), 14.0))
    monitor.feed(unit(at(0), 16.0))
    updates_df = monitor.output.read(production.SLIDING_YIELD)
    assert (
        collect_sorted(updates_df, "units", "low_yield")
        == [(1, False)] * 4 + [(2, True)] * 4
    )


def test_production_run_continues_across_exact_max_gap_and_restart(spark, folder):
    monitor = MonitorHarness(folder, production.start_production_runs)
    monitor.feed(
        make_pack_event(at(0), 1.0), make_pack_event(at(30), 9.0, line_id=None)
    )
    monitor.feed(
        make_pack_event(at(30), None),
        make_pack_event(at(60, microseconds=1), 2.0),
        make_pack_event(at(70), 4.0),
    )
    columns = ("started_at", "ended_at", "packs", "total_weight")
    closed_runs = [(at(0), at(30), 2, 1.0), (at(30), at(30), 1, 9.0)]
    assert (
        collect_sorted(monitor.output.read(production.PRODUCTION_RUN), *columns)
        == closed_runs
    )
    runs_df = production.read_production_runs(
        spark, monitor.output.path, monitor.progress
    )
    assert collect_sorted(runs_df, *columns) == [
        *closed_runs,
        (at(60, microseconds=1), at(70), 2, 6.0),
    ]


def test_rejects_join_oil_readings_within_inclusive_30_minute_window(spark, folder):
    def make_oil_event(time):
        return make_event(time, metric="OIL_TEMP", value_num=170.0)

    monitor = MonitorHarness(
        folder, partial(production.start_rejects_with_oil, salts=3)
    )
    monitor.feed(
        unit(EPOCH, 1.0),
        make_oil_event(at(10, microseconds=-1)),
        make_oil_event(at(10)),
        unit(at(40), 16.0),
    )
    monitor.feed(
        make_oil_event(at(40)),
        unit(at(40), 14.0),
        unit(at(41), 1.0, line_id=None),
        unit(at(71), 1.0),
    )
    joined_df = production.read_rejects_with_oil(
        spark, monitor.output.path, monitor.progress
    )
    assert collect_sorted(joined_df, "reject_seq", "oil_seq") == [
        (0, None),
        (3, 2),
        (3, 4),
        (6, None),
        (7, None),
    ]


def test_silence_alert_fires_once_for_inactive_device_and_resolves_on_resume(
    spark, folder
):
    monitor = MonitorHarness(folder, alerts.start_silence_alerts)

    def collect_alerts():
        return collect_sorted(
            monitor.output.read(alerts.SILENCE_ALERT),
            "dev_eui",
            "alert_at",
            "resumed_at",
        )

    monitor.feed(
        make_event(at(0)),
        make_event(at(120), dev_eui="b2"),
        make_pack_event(at(500), 1.0),
    )
    assert collect_alerts() == []
    monitor.feed(make_event(at(120, microseconds=1), dev_eui="b2"))
    monitor.feed(make_event(at(130), dev_eui="b2"))
    assert collect_alerts() == [("a1", at(120), None)]
    monitor.feed(make_event(at(140)))
    assert collect_sorted(
        alerts.read_silence_alerts(spark, monitor.output.path), "resumed_at"
    ) == [at(140)]
