"""Tests that writes are idempotent and recover from a crash at any step."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id

from linepulse.functions.instants import utc_date
from linepulse.jobs.archive import load_raw_tables
from linepulse.operators.routing import route_by_process
from linepulse.schemas import ARCHIVED_EVENT, MACHINE, SENSOR_ENV, SENSOR_SCALE
from linepulse.sinks.files import append_once
from linepulse.sinks.versioned import VersionedTable
from linepulse.sinks.warehouse import open_warehouse
from linepulse.storage import (
    Folder,
    materialize,
    materialize_step,
    scratch_folder,
    temporary_tables,
)
from tests.builders import make_archive_df, at, make_event, collect_sorted


@pytest.fixture(params=["folder", "database"])
def warehouse(request, spark, tmp_path):
    """Return a warehouse backed by files or by Spark's embedded in-memory Derby database."""
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return open_warehouse(
        spark, str(tmp_path) if request.param == "folder" else jdbc_url
    )


def make_readings_df(spark, values_by_day):
    return make_archive_df(
        spark,
        [make_event(at(days=day), value_num=value) for day, value in values_by_day],
    )


def make_machine_df(spark, values_by_day):
    return route_by_process(make_readings_df(spark, values_by_day))[MACHINE]


def test_routes_each_event_to_exactly_one_table(spark):
    events_df = make_archive_df(
        spark,
        [
            make_event(at(0), process=process)
            for process in ("ENV", "QC", "FRY", "env", None)
        ],
    )
    routed_dfs = route_by_process(events_df)
    assert {
        table: collect_sorted(df, "process") for table, df in routed_dfs.items()
    } == {
        SENSOR_ENV: ["ENV"],
        SENSOR_SCALE: ["QC"],
        MACHINE: [None, "FRY", "env"],
    }
    assert [len(df.columns) for df in routed_dfs.values()] == [14, 11, 12]


def test_append_once_is_idempotent_per_batch(spark, warehouse):
    df = make_machine_df(spark, [(0, 1.0), (0, 1.0), (1, None)])
    for label in ("one", "one", "two"):
        warehouse.append_once(MACHINE, df, label)
    expected = collect_sorted(df.union(df), *df.columns)
    assert collect_sorted(warehouse.read(MACHINE), *df.columns) == expected


def test_replace_days_overwrites_only_dates_in_input(spark, warehouse):
    warehouse.append_once(
        MACHINE,
        make_machine_df(spark, [(0.99, 1.0), (1, 2.0), (1.99, 2.5), (2, 3.0)]),
        "live",
    )
    warehouse.replace_days(MACHINE, make_machine_df(spark, [(1.5, 20.0), (3, 40.0)]))
    assert collect_sorted(warehouse.read(MACHINE), "value") == [1.0, 3.0, 20.0, 40.0]


def test_reload_removes_rerouted_event_from_previous_table(spark, warehouse):
    for process in ("QC", "ENV"):
        events = [
            make_event(at(0), process=process),
            make_event(at(days=1), process="QC"),
        ]
        load_raw_tables(make_archive_df(spark, events), warehouse)
    row_counts = [
        warehouse.read(table).count() for table in (SENSOR_ENV, SENSOR_SCALE, MACHINE)
    ]
    assert row_counts == [1, 1, 0]


def test_jdbc_warehouse_partitions_reads_and_passes_credentials_as_properties(
    spark, monkeypatch
):
    # Dummy credentials for this test only.
    monkeypatch.setenv("LINEPULSE_DB_PASSWORD", "made-up")
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    jdbc_warehouse = open_warehouse(spark, jdbc_url, {"user": "loader"})
    assert jdbc_warehouse.properties == {"user": "loader", "password": "made-up"}
    null_time_df = route_by_process(
        make_archive_df(spark, [make_event(None, value_num=-1.0)])
    )[MACHINE]
    jdbc_warehouse.append_once(
        MACHINE,
        make_machine_df(spark, [(n, float(n)) for n in range(30)]).union(null_time_df),
        "a",
    )
    actual = collect_sorted(
        jdbc_warehouse.read(MACHINE).withColumn("task", spark_partition_id()),
        "value",
        "task",
    )
    assert [value for value, _ in actual] == list(range(-1, 30))
    assert len({partition_id for _, partition_id in actual}) == 10
    schema_owners_df = spark.read.jdbc(jdbc_url, "sys.sysschemas").where(
        "SCHEMANAME = 'RAW'"
    )
    assert collect_sorted(schema_owners_df, "AUTHORIZATIONID") == ["LOADER"]


def test_batch_writes_one_file_per_day_regardless_of_input_partitions(spark, folder):
    df = make_machine_df(spark, [(i % 3, 1.0) for i in range(90)]).repartition(16)
    open_warehouse(spark, folder.path).append_once(MACHINE, df, "batch")
    assert folder.count("machine/event_date=*/batch=*/part-*") == 3


@pytest.mark.parametrize(
    ("partition", "moves_before_crash"),
    [(None, 0), ("third", 0), ("third", 1), ("third", 2)],
)
def test_retry_completes_interrupted_append(
    spark, folder, monkeypatch, partition, moves_before_crash
):
    df = spark.range(30, numPartitions=3).withColumn("third", col("id") % 3)
    original_move = Folder.move_to
    completed_moves = []

    def move_or_crash(source, target):
        if len(completed_moves) == moves_before_crash:
            raise OSError("crash")
        completed_moves.append(original_move(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "move_to", move_or_crash)
        append_once(df, folder, "batch", partition)
    append_once(df, folder, "batch", partition)
    assert collect_sorted(folder.read(df.schema), "id") == list(range(30))


def test_commit_is_atomic_and_overwrites_only_dates_in_input(spark, folder):
    table = VersionedTable(folder, ARCHIVED_EVENT, day=utc_date("edge_ingest_time"))
    table.commit(make_readings_df(spark, [(0, 1.0), (1, 2.0)]), "first")
    update_df = make_readings_df(spark, [(1, 20.0)])
    with pytest.raises(Exception, match="crash"):
        table.commit(
            update_df,
            "failed",
            journal=update_df.withColumn("f_cnt", raise_error("crash").cast("int")),
        )
    assert collect_sorted(table.read(), "value_num") == [1.0, 2.0]

    table.commit(update_df, "second", journal=update_df)
    assert (table.version, table.has("second"), table.has("failed")) == (2, True, False)
    assert collect_sorted(table.read(), "value_num") == [1.0, 20.0]
    assert collect_sorted(table.read(table.days_of(update_df)), "value_num") == [20.0]
    assert collect_sorted(table.journal(ARCHIVED_EVENT), "value_num") == [20.0]


def test_table_instance_expires_only_its_own_snapshots(spark, folder):
    single_row_df = spark.range(1)
    VersionedTable(folder, single_row_df.schema).commit(single_row_df, "earlier-run")
    table = VersionedTable(folder, single_row_df.schema)
    for label in ("a", "b", "b", "c", "d"):
        table.merge_once(single_row_df, label, lambda df: df)
    assert table.read().count() == 5
    assert [version.name.partition("-")[2] for version in folder.glob("v*")] == [
        "earlier-run",
        "b",
        "c",
        "d",
    ]
    with pytest.raises(PermissionError):
        folder.remove()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_intermediate_tables_are_deleted_on_step_or_context_exit(spark):
    def exists(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    def run_step():
        intermediate_dfs.append(materialize(source_df, "numbers"))
        return intermediate_dfs[0]

    source_df = materialize(spark.range(3), "numbers")
    intermediate_dfs = []
    with temporary_tables():
        result_df = materialize_step(run_step, "numbers")
        assert (exists(intermediate_dfs[0]), result_df.count()) == (False, 3)
    assert (exists(result_df), exists(source_df)) == (False, True)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")
