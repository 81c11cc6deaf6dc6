"""Reconcile the warehouse against the archive row by row and reload the days that differ."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from linepulse import schemas
from linepulse.functions.instants import utc_date
from linepulse.jobs.support import run_concurrently
from linepulse.operators.routing import route_by_process
from linepulse.sinks.files import append_once
from linepulse.sinks.warehouse import EVENT_DATE, Warehouse, open_warehouse
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder, materialize

_DIFF_METRICS = ("expected_rows", "found_rows", "missing_rows", "surplus_rows")


def repair_warehouse(
    spark: SparkSession, archive: str, warehouse: str, log: str
) -> DataFrame:
    """Repair the three raw tables after failed inserts, replays or incorrect loads.

    Rows are compared as multisets over all columns, where null equals null and NaN equals NaN, so
    a modified row counts as both missing and surplus. Only days that differ are reloaded.

    Args:
        archive: The events that the tables should contain.
        warehouse: A folder or a ``jdbc:`` URL; see ``open_warehouse`` for credentials.
        log: The audit log folder for missing and surplus rows, with one log per warehouse table.

    Returns:
        The expected, found, missing, surplus and final row counts per ``target`` table and day.
    """
    tables = open_warehouse(spark, warehouse)
    expected = route_by_process(read_table(spark, archive, schemas.CANONICAL_EVENT))
    repairs = [
        partial(_repair, tables, Folder(spark, log), *item) for item in expected.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, repairs))


def _repair(
    tables: Warehouse, log: Folder, table: schemas.WarehouseTable, expected: DataFrame
) -> DataFrame:
    day = utc_date(table.time).alias(EVENT_DATE)
    comparison = materialize(
        _compare(expected, tables.read(table), table), "comparison"
    )
    differences = comparison.where("missing_rows + surplus_rows > 0")
    days, digest = differences.agg(
        collect_set(array(col(EVENT_DATE).cast("string"))),
        F.hex(bit_xor(xxhash64("*"))),
    ).first()
    if days := [date for [date] in days]:
        # Label the log entry by content hash so retrying an interrupted repair won't duplicate it.
        log_entries = differences.select("row.*", "missing_rows", "surplus_rows")
        append_once(log_entries, log / table.name, f"repair-{digest}")
        is_affected = coalesce(day.cast("string"), lit("")).isin(
            [date or "" for date in days]
        )
        tables.replace_days(table, expected.where(is_affected), days)

    final_rows = tables.read(table).select(day, lit(1).alias("final_rows"))
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*_DIFF_METRICS, "final_rows")
    )
    metrics = comparison.drop("row").unionByName(final_rows, allowMissingColumns=True)
    report = metrics.groupBy(lit(table.name).alias("target"), EVENT_DATE).agg(*sums)
    return materialize(report, "repair")


def _compare(
    expected: DataFrame, actual: DataFrame, table: schemas.WarehouseTable
) -> DataFrame:
    """Compute ``_DIFF_METRICS`` for each mismatched ``row``, and per day for all matching rows."""
    combined = expected.withColumn("is_expected", lit(True)).unionByName(
        actual.withColumn("is_expected", lit(False))
    )
    counts = combined.groupBy(*table.schema.names).agg(
        count_if("is_expected").alias("expected"),
        count_if(~col("is_expected")).alias("found"),
    )
    diff = col("expected") - col("found")
    metric_exprs = [
        "expected",
        "found",
        greatest(diff, lit(0)),
        greatest(-diff, lit(0)),
    ]
    mismatched_row = when(diff != 0, struct(*table.schema.names)).alias("row")
    return counts.groupBy(utc_date(table.time).alias(EVENT_DATE), mismatched_row).agg(
        *(
            F.sum(expr).alias(name)
            for name, expr in zip(_DIFF_METRICS, metric_exprs, strict=True)
        )
    )
