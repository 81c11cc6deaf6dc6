"""Tests for batch and streaming reads of SQLite log databases."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import get_json_object, spark_partition_id

from linepulse.operators import edge_logs
from linepulse.schemas import EDGE_LOG
from linepulse.sources import edge_databases
from linepulse.sources.bus import FolderBus
from linepulse.sources.datasets import read_edge_logs
from linepulse.streaming.edge import start_edge_sender, start_log_collector
from linepulse.streaming.runtime import StreamConfig
from tests.builders import at, insert_log_rows, make_log_row, collect_sorted


def test_scan_reads_only_top_level_databases_without_modifying_them(spark, tmp_path):
    # The non-UTF-8 payload is synthetic.
    edge_case_rows = [
        make_log_row(1, "pending", line_id=7, payload=b"\xff"),
        make_log_row(2, None, line_id=" 동쪽 ", payload=None),
    ]
    for name in ("a #1?.sqlite", "b.db", "sub/c.sqlite", "folder.sqlite/d.sqlite"):
        insert_log_rows(tmp_path / name, edge_case_rows)
    insert_log_rows(tmp_path / "empty.sqlite", [])
    (tmp_path / "new.sqlite").touch()
    before = {file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()}

    logs_df, _ = read_edge_logs(spark, str(tmp_path), at(0), at(1))
    assert collect_sorted(
        logs_df, "source_file", "id", "received_at", "line_id", "payload"
    ) == [
        ("a #1?.sqlite", 1, "pending", "7", "\ufffd"),
        ("a #1?.sqlite", 2, None, " 동쪽 ", None),
    ]
    assert {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    } == before


def test_scan_of_empty_folder_returns_empty_dataframe_with_schema(spark, tmp_path):
    logs_df = edge_databases.scan(spark, str(tmp_path))
    assert (logs_df.schema, logs_df.count()) == (EDGE_LOG, 0)


def test_scan_splits_large_database_into_partitions(spark, tmp_path):
    ids = list(range(-500, 9000, 3))
    insert_log_rows(
        tmp_path / "big.sqlite", [make_log_row(row_id, at(0)) for row_id in ids]
    )
    logs_df = edge_databases.scan(spark, str(tmp_path), task_bytes=100_000)
    actual = collect_sorted(
        logs_df.withColumn("task", spark_partition_id()), "id", "task"
    )
    assert [row_id for row_id, _ in actual] == ids
    assert len({partition_id for _, partition_id in actual}) > 3


def test_rejects_object_store_paths():
    with pytest.raises(ValueError, match="mounted"):
        edge_databases.resolve_local_path("s3a://bucket/logs")


def test_tail_includes_late_rows_without_duplicates(spark, tmp_path):
    db_dir = tmp_path / "edge"
    table_path = str(tmp_path / "logs")
    config = StreamConfig(str(tmp_path / "checkpoint"), step_rows=2)
    insert_log_rows(
        db_dir / "a.sqlite", [make_log_row(1, at(10)), make_log_row(5, at(10))]
    )
    start_log_collector(spark, str(db_dir), table_path, config).awaitTermination()
    insert_log_rows(
        db_dir / "a.sqlite", [make_log_row(6, at(10)), make_log_row(9, at(0))]
    )
    insert_log_rows(db_dir / "b.sqlite", [make_log_row(1, "pending")])
    start_log_collector(spark, str(db_dir), table_path, config).awaitTermination()

    expected = [
        ("a.sqlite", 1, at(10)),
        ("a.sqlite", 5, at(10)),
        ("a.sqlite", 6, at(10)),
        ("a.sqlite", 9, at(0)),
    ]
    actual = collect_sorted(
        spark.read.parquet(table_path), "source_file", "id", "received_at"
    )
    assert actual == [*expected, ("b.sqlite", 1, None)]
    assert spark.read.parquet(table_path).select("batch").distinct().count() == 3


def test_tail_skips_corrupt_database_and_retains_its_offset(tmp_path, caplog):
    for name in ("a.sqlite", "b.sqlite"):
        insert_log_rows(tmp_path / name, [make_log_row(1, at(0))])
    reader = edge_databases.EdgeSQLiteDataSource({"path": str(tmp_path)}).streamReader(
        EDGE_LOG
    )
    reader.partitions({}, reader.latestOffset())
    original_bytes = (tmp_path / "a.sqlite").read_bytes()
    (tmp_path / "a.sqlite").write_bytes(b"made up: not a database" * 50)
    insert_log_rows(tmp_path / "b.sqlite", [make_log_row(2, at(0))])
    assert (
        reader.latestOffset() == {"a.sqlite": 1, "b.sqlite": 2}
        and "a.sqlite" in caplog.text
    )

    (tmp_path / "a.sqlite").write_bytes(original_bytes)
    insert_log_rows(tmp_path / "a.sqlite", [make_log_row(3, at(0))])
    assert reader.latestOffset() == {"a.sqlite": 3, "b.sqlite": 2}


def test_time_filter_pushdown_skips_only_valid_out_of_range_rows(spark, tmp_path):
    before_range = ["2023-06-01T10:00:00Z", "2023-06-01t10:00:00.123456789+09:00"]
    in_range = ["2023-12-31T06:00:01-18:00", "2024-01-01t18:00:01+18:00"]
    # These invalid timestamps are synthetic.
    invalid = [
        None,
        "",
        "1970-01-01T00:00:00Z",
        "2023-02-30T10:00:00Z",
        "2023-06-01 10:00:00Z",
    ]
    suffixes = ["", ".Z", "5Z", ".1.2Z", ".1234567890Z", "+19:00", "+09:60", "Z "]
    invalid += [f"2023-06-01T10:00:00{suffix}" for suffix in suffixes] + [
        "2023-06-01T24:00:00Z"
    ]
    rows = [
        make_log_row(row_id, ts)
        for row_id, ts in enumerate([*before_range, *in_range, *invalid])
    ]
    insert_log_rows(
        tmp_path / "edge/a.sqlite", [*rows, make_log_row(99, before_range[0], topic="")]
    )

    stream_df = edge_databases.tail(spark, str(tmp_path / "edge"), after=at(0))
    StreamConfig(str(tmp_path / "checkpoint")).append_to(
        stream_df, str(tmp_path / "out")
    ).awaitTermination()
    output_df = spark.read.parquet(str(tmp_path / "out"))
    unsendable_ids = [*range(4, len(rows)), 99]
    assert collect_sorted(output_df, "id") == [2, 3, *unsendable_ids]
    assert (
        collect_sorted(
            edge_logs.filter_unsendable(edge_logs.with_receive_time(output_df)), "id"
        )
        == unsendable_ids
    )
    for source in (tmp_path / "edge", tmp_path / "out"):
        assert collect_sorted(
            read_edge_logs(spark, str(source), at(0), at(1))[1], "id"
        ) == [2, 3]


def test_tail_retains_offset_of_missing_file_and_rejects_offset_regression(tmp_path):
    insert_log_rows(
        tmp_path / "a.sqlite", [make_log_row(1, at(0)), make_log_row(2, at(0))]
    )
    reader = edge_databases.EdgeSQLiteDataSource({"path": str(tmp_path)}).streamReader(
        EDGE_LOG
    )
    [partition] = reader.partitions(
        {"a.sqlite": 1, "away.sqlite": 7}, reader.latestOffset()
    )
    assert [batch["id"].to_pylist() for batch in reader.read(partition)] == [[2]]
    assert reader.latestOffset() == {"a.sqlite": 2, "away.sqlite": 7}
    with pytest.raises(RuntimeError, match="went back"):
        reader.partitions({"a.sqlite": 9}, reader.latestOffset())


def test_sender_keeps_first_launch_time_as_start_time_across_restarts(
    spark, tmp_path, folder
):
    db_dir = tmp_path / "edge"
    bus = FolderBus(folder / "topics")
    config = StreamConfig(str(tmp_path / "checkpoint"))
    sender_args = (f"sqlite:{db_dir}", bus.folder.path, str(tmp_path / "audit"), config)
    insert_log_rows(db_dir / "a.sqlite", [make_log_row(1, at(0))])
    start_edge_sender(spark, *sender_args).awaitTermination()
    during_outage = datetime.now(UTC)
    insert_log_rows(db_dir / "a.sqlite", [make_log_row(2, during_outage)])
    start_edge_sender(spark, *sender_args).awaitTermination()
    assert collect_sorted(
        bus.read().withColumn("id", get_json_object("origin", "$.id")), "id"
    ) == ["2"]
