"""Readers for the stored Parquet tables, using their declared schemas."""

import math
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linepulse import schemas
from linepulse.operators.edge_logs import prefilter_time_range
from linepulse.sources import edge_databases
from linepulse.storage import Folder

SQLITE_PREFIX = "sqlite:"
_MIN_SPLIT_BYTES = 4 * 2**20

# Schemas of the tables in a data directory; each is stored as ``<name>.parquet``.
DATASETS = {
    "raw_logs": schemas.EDGE_LOG,
    "raw_messages": schemas.MESSAGE,
    "ingest_messages": schemas.MESSAGE,
    "canonical_events": schemas.ARCHIVED_EVENT,
    "dead_letters": schemas.STORED_DEAD_LETTER,
    "kpi_snapshots": schemas.KPI_SNAPSHOT,
    "shift_calendar": schemas.SHIFT_ENTRY,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of one of the ``DATASETS`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``DATASETS`` from a data directory."""
    return read_table(spark, dataset_path(data_dir, name), DATASETS[name])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset for CPU-intensive processing, repartitioning it if it is small."""
    return repartition_small_input(
        read_dataset(spark, data_dir, name), dataset_path(data_dir, name)
    )


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition the data read from ``path`` if it has too few splits to keep the cores busy.

    Compressed JSON is tiny relative to its parsing cost. Larger inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = Folder(df.sparkSession, path.removeprefix(SQLITE_PREFIX)).file_sizes()
    cumulative_splits = accumulate(
        math.ceil(size / _MIN_SPLIT_BYTES) for size in file_sizes
    )
    has_enough_splits = any(splits > num_cores / 2 for splits in cumulative_splits)
    return df if has_enough_splits else df.repartition(num_cores)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event archive from a data directory."""
    return read_dataset(spark, data_dir, "canonical_events")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, dropping partition columns that are not in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_edge_logs(
    spark: SparkSession, location: str, after: datetime, until: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return all edge logs, and a subset coarsely prefiltered to a time range.

    ``location`` is a Parquet table or a directory of databases. The filter is pushed down to the
    source. Both DataFrames see the rows present at call time, whenever they are evaluated.
    """
    if _contains_databases(spark, location):
        id_ranges = edge_databases.DatabaseFolder(
            location.removeprefix(SQLITE_PREFIX)
        ).contents()
        prefiltered_df = edge_databases.read_ranges(spark, id_ranges, (after, until))
        return edge_databases.read_ranges(spark, id_ranges), prefiltered_df
    logs_df = read_table(spark, location, schemas.EDGE_LOG)
    return logs_df, prefilter_time_range(logs_df, after, until)


def stream_edge_logs(spark: SparkSession, location: str, after: datetime) -> DataFrame:
    """Stream the edge logs; the source may skip valid rows older than ``after``.

    Prefix the location with ``sqlite:`` if it is a database directory that is still empty.
    """
    if _contains_databases(spark, location):
        return edge_databases.tail(
            spark, location.removeprefix(SQLITE_PREFIX), after=after
        )
    return stream_table(spark, location, schemas.EDGE_LOG)


def _contains_databases(spark: SparkSession, location: str) -> bool:
    if location.startswith(SQLITE_PREFIX):
        return True
    return Folder(spark, location).count(f"*{edge_databases.SUFFIX}") > 0
