"""Tests for the catch-up, repair, retention and shift report jobs, using handwritten test data."""

import math
import random
import uuid
from collections import Counter

import pytest

from linepulse import schemas
from linepulse.jobs import retention
from linepulse.jobs.archive import load_raw_tables
from linepulse.jobs.catch_up import catch_up
from linepulse.jobs.repair import repair_warehouse
from linepulse.jobs.shifts import report_shifts
from linepulse.operators.edge_logs import LOG_ORIGIN
from linepulse.operators.records import with_origin
from linepulse.sinks.versioned import VersionedTable
from linepulse.sinks.warehouse import open_warehouse
from tests.builders import (
    make_archive_df,
    at,
    make_event,
    insert_log_rows,
    make_log_row,
    make_pack_event,
    collect_sorted,
    append_to_table,
    make_df,
    unit,
)


def test_catch_up_respects_batch_limit_and_time_order_across_restarts(
    spark, tmp_path, folder
):
    rng, db_dir = random.Random(1), tmp_path / "edge"
    excluded_rows = [
        make_log_row(97, at(0)),
        make_log_row(98, at(days=2)),
        make_log_row(99, at(5), topic=None),
    ]
    for db_name, row_count in (("a", 30), ("b", 12)):
        rows = [
            make_log_row(row_id, at(rng.randrange(1, 6))) for row_id in range(row_count)
        ]
        insert_log_rows(db_dir / f"{db_name}.sqlite", rows + excluded_rows)
    (db_dir / "c.sqlite").write_bytes(b"made up: not a database" * 50)

    def run_catch_up(cutoff=at(days=1), **options):
        paths = str(db_dir), (folder / "bus").path, (folder / "state").path
        report_df = catch_up(spark, *paths, at(0), cutoff, limit=11, **options)
        return collect_sorted(
            report_df, "source_file", "sent_rows", "pending_rows", "problem"
        )

    def read_published_rows():
        messages_df = with_origin(spark.read.parquet((folder / "bus").path), LOG_ORIGIN)
        return collect_sorted(messages_df, "batch", *LOG_ORIGIN.names, "msg_offset")

    assert run_catch_up(max_steps=1)[0][2] >= 30 - 11
    assert run_catch_up() == [
        ("a.sqlite", 30, 0, None),
        ("b.sqlite", 12, 0, None),
        ("c.sqlite", 0, 0, "file is not a database"),
    ]
    published_rows = read_published_rows()
    origins = [row[1:4] for row in published_rows]
    assert origins == sorted(set(origins)) and len(origins) == 42
    assert (
        max(Counter((batch, file) for batch, _, file, *_ in published_rows).values())
        <= 11
    )

    (db_dir / "c.sqlite").write_bytes(b"")
    insert_log_rows(db_dir / "c.sqlite", [make_log_row(1, at(1))])
    assert run_catch_up()[2] == run_catch_up()[2] == ("c.sqlite", 1, 0, None)
    assert read_published_rows()[:-1] == published_rows
    with pytest.raises(ValueError, match="another folder"):
        run_catch_up(cutoff=at(days=3))


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_repair_fixes_and_logs_only_discrepancies(spark, folder, kind):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    location = (folder / "tables").path if kind == "folder" else jdbc_url
    nan_or_null = math.nan if kind == "folder" else None
    intact = make_event(at(0), process="QC", value_num=nan_or_null)
    missing = make_event(at(days=1), process="ENV")
    duplicated = make_event(at(days=2))
    modified = make_event(at(days=3), device_name="a")
    warehouse_events = [
        intact,
        intact,
        duplicated,
        duplicated,
        modified | {"device_name": "a "},
        make_event(None),
    ]
    load_raw_tables(
        make_archive_df(spark, warehouse_events), open_warehouse(spark, location)
    )
    archive_path = append_to_table(
        make_archive_df(spark, [intact, intact, missing, duplicated, modified]),
        folder / "archive",
    )
    intact_paths = [
        part.path for part in folder.glob("tables/sensor_scale/event_date=*/*")
    ]

    def run_repair():
        report_df = repair_warehouse(
            spark, archive_path, location, (folder / "log").path
        )
        return [
            (table, *counts)
            for table, _, *counts in collect_sorted(report_df, *report_df.columns)
        ]

    assert run_repair() == [
        ("machine", 0, 1, 0, 1, 0),
        ("machine", 1, 2, 0, 1, 1),
        ("machine", 1, 1, 1, 1, 1),
        ("sensor_env", 1, 0, 1, 0, 1),
        ("sensor_scale", 2, 2, 0, 0, 2),
    ]
    assert [row[3:5] for row in run_repair()] == [(0, 0)] * 4
    log_df = spark.read.parquet((folder / "log/machine").path)
    expected_log = [(None, 0, 1), (None, 0, 1), ("a", 1, 0), ("a ", 0, 1)]
    assert (
        collect_sorted(log_df, "device_name", "missing_rows", "surplus_rows")
        == expected_log
    )
    assert [
        part.path for part in folder.glob("tables/sensor_scale/event_date=*/*")
    ] == intact_paths


def test_retention_retry_does_not_double_count_when_late_events_arrive(
    spark, folder, monkeypatch
):
    paths = (folder / "archive").path, (folder / "summary").path
    archive = retention.archive_table(spark, paths[0])
    original_commit = VersionedTable.commit
    initial_events = [
        make_event(at(0), value_num=1e308),
        make_event(at(1), value_bool=True),
        make_event(at(days=1)),
    ]
    retention.add_events(archive, make_archive_df(spark, initial_events), "first")

    def commit_only_summaries(table, rows, label, **options):
        if label != "fold":
            raise OSError("outage")
        original_commit(table, rows, label, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(VersionedTable, "commit", commit_only_summaries)
        retention.retire_events(spark, *paths, at(days=1))
    late_df = make_archive_df(
        spark,
        [make_event(at(2), value_num=1.5e308), make_event(at(2), value_num=math.nan)],
        3,
    )
    for _ in range(2):
        retention.add_events(archive, late_df, "late")
        tiers_df = retention.retire_events(spark, *paths, at(days=1))
        assert collect_sorted(
            tiers_df, "tier", "events", "value_count", "mean_value", "true_count"
        ) == [
            ("DETAIL", 1, 0, None, 0),
            ("SUMMARY", 4, 2, 1.25e308, 1),
        ]
    assert collect_sorted(archive.read(), "arrival_seq") == [2]
    with pytest.raises(ValueError, match="midnight"):
        retention.retire_events(spark, *paths, at(1))


def test_shift_oee_is_computed_over_planned_time_only(spark, folder):
    def make_calendar_entry(
        entry_id, kind, start, end, ideal_cycle_s=None, line_id="L1"
    ):
        timing_fields = {
            "starts_at": at(start),
            "ends_at": at(end),
            "ideal_cycle_s": ideal_cycle_s,
        }
        return {
            "entry_id": entry_id,
            "tenant_id": "F1",
            "line_id": line_id,
            "kind": kind,
            **timing_fields,
        }

    def make_state_event(minute, machine, is_running):
        return make_event(
            at(minute), dev_eui=machine, metric="RUNNING", value_bool=is_running
        )

    entries = [
        make_calendar_entry(1, "SHIFT", 0, 120, 600),
        make_calendar_entry(2, "SHIFT", 60, 180, 0),
        make_calendar_entry(3, "SHIFT", 0, 60, 9, "L2"),
    ]
    entries += [
        make_calendar_entry(4, "PLANNED_STOP", 20, 40),
        make_calendar_entry(5, "shift", 0, 9),
        make_calendar_entry(6, "SHIFT", 9, 9),
    ]
    # The fryer's state expires at minute 50. The sealer is stopped from 45 to 55 and runs until 115.
    events = [
        make_state_event(-10, "fryer", True),
        make_state_event(45, "sealer", False),
        make_state_event(55, "sealer", True),
    ]
    events += [make_pack_event(at(minute), None) for minute in (-1, 0, 20, 40, 120)]
    events += [unit(at(5), weight) for weight in (13.0, math.nan, None)]
    input_paths = (
        append_to_table(make_archive_df(spark, events), folder / "archive"),
        append_to_table(
            make_df(spark, schemas.SHIFT_ENTRY, entries), folder / "calendar"
        ),
    )
    for _ in range(2):
        report_df = report_shifts(spark, *input_paths, folder.path)

    assert collect_sorted(
        report_df,
        "entry_id",
        "planned_s",
        "observed_s",
        "running_s",
        "packs",
        "units",
        "oee",
    ) == [
        (1, 6000, 5700, 5100, 2, 2, pytest.approx(0.1)),
        (2, 7200, 3300, 3300, 1, 0, None),
        (3, 3600, 0, 0, 0, 0, None),
    ]
    rejected_df = spark.read.parquet((folder / "set_aside/v*2-*/rows").path)
    assert collect_sorted(rejected_df, "entry_id", "reason") == [
        (5, "UNKNOWN_KIND"),
        (6, "NO_DURATION"),
    ]
