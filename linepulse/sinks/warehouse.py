"""Parquet and JDBC backends for the four warehouse tables that the loader writes."""

import os
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, timestamp_micros, unix_date

from linepulse.functions.instants import DAY, micros, period_start, shift, utc_date
from linepulse.schemas import STRING, WarehouseTable, build_schema
from linepulse.sinks.files import append_once, swap_batch_partitions
from linepulse.storage import Folder, create_empty_df

EVENT_DATE = "event_date"

# Environment variables for the database credentials, keyed by JDBC connection property.
CREDENTIAL_VARIABLES = {
    "user": "LINEPULSE_DB_USER",
    "password": "LINEPULSE_DB_PASSWORD",
}

# UTC dates as ISO strings; None represents rows with a null timestamp.
Days = Collection[str | None]


class Warehouse(Protocol):
    """Storage interface for reading and writing a ``WarehouseTable``."""

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read all rows of a table."""

    def append_once(self, table: WarehouseTable, rows: DataFrame, label: str) -> None:
        """Append a batch, unless one with this label has already been loaded."""

    def replace_days(
        self, table: WarehouseTable, rows: DataFrame, days: Days = ()
    ) -> None:
        """Overwrite only the UTC days listed in ``days`` or present in ``rows``."""


def open_warehouse(
    spark: SparkSession, location: str, properties: Mapping[str, str] | None = None
) -> Warehouse:
    """Open a database warehouse for a ``jdbc:`` URL, or a Parquet warehouse for a path.

    The database user and password come from ``properties`` or the ``CREDENTIAL_VARIABLES``, which
    keeps them out of the URL and therefore out of command lines and logs.
    """
    if not location.startswith("jdbc:"):
        return FolderWarehouse(Folder(spark, location))
    env_values = {
        name: os.environ.get(env_var) for name, env_var in CREDENTIAL_VARIABLES.items()
    }
    credentials = {
        name: value for name, value in env_values.items() if value is not None
    }
    return DatabaseWarehouse(spark, location, {**credentials, **(properties or {})})


def days_of(rows: DataFrame, time_col: str) -> Days:
    """Return the distinct UTC days in ``rows``. Collects only one row per day."""
    return [
        day
        for [day] in rows.select(utc_date(time_col).cast("string")).distinct().collect()
    ]


class FolderWarehouse:
    """A warehouse with one Parquet table per subdirectory, partitioned by UTC day."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self, table: WarehouseTable) -> DataFrame:
        return (self.folder / table.name).read(table.schema)

    def append_once(self, table: WarehouseTable, rows: DataFrame, label: str) -> None:
        append_once(
            self._dated(table, rows), self.folder / table.name, label, EVENT_DATE
        )

    def replace_days(
        self, table: WarehouseTable, rows: DataFrame, days: Days = ()
    ) -> None:
        swap_batch_partitions(
            self._dated(table, rows), self.folder / table.name, EVENT_DATE, days
        )

    @staticmethod
    def _dated(table: WarehouseTable, rows: DataFrame) -> DataFrame:
        return rows.select(*table.schema.names, utc_date(table.time).alias(EVENT_DATE))


class DatabaseWarehouse:
    """A JDBC warehouse. The ``raw`` and ``derived`` database schemas must already exist.

    Executors write to a staging table in parallel. One transaction then copies it into the target
    and records the batch label, so each batch is loaded atomically and exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        max_connections: int = 10,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.options = {
            "numPartitions": str(max_connections),
            "batchsize": "5000",
            **properties,
        }

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read a table in parallel by timestamp range; the first partition includes nulls."""
        table_name = self._name(table)
        time_col = f'"{table.time}"'
        bounds_sql = f"(SELECT min({time_col}) AS earliest, max({time_col}) AS latest FROM {table_name}) extremes"
        bounds_df = self.spark.read.jdbc(
            self.url, bounds_sql, properties=self.properties
        )
        lower, upper = bounds_df.select(
            *(bounds_df[column].cast("string") for column in bounds_df.columns)
        ).first()
        partition_options = {
            "partitionColumn": table.time,
            "lowerBound": lower,
            "upperBound": upper,
        }
        options = {
            "fetchsize": "5000",
            **self.options,
            **(partition_options if lower else {}),
        }
        return self.spark.read.jdbc(self.url, table_name, properties=options).select(
            *table.schema.names
        )

    def append_once(self, table: WarehouseTable, rows: DataFrame, label: str) -> None:
        batch_log_table = self._name(table, "_batches")
        log_options = {
            "createTableColumnTypes": "label VARCHAR(255)",
            **self.properties,
        }
        create_empty_df(self.spark, build_schema(label=STRING)).write.jdbc(
            self.url, batch_log_table, "append", log_options
        )
        with self._transaction() as execute:
            already_loaded = execute(
                f'SELECT count(*) FROM {batch_log_table} WHERE "label" = ?', label
            )
        if not already_loaded:
            insert_sql = self._stage(table, rows)
            with self._transaction() as execute:
                execute(insert_sql)
                execute(f"INSERT INTO {batch_log_table} VALUES (?)", label)

    def replace_days(
        self, table: WarehouseTable, rows: DataFrame, days: Days = ()
    ) -> None:
        target_table = self._name(table)
        days_table = self._name(table, "_days")
        days_df = self.spark.range(1).select(
            explode(lit(list(days)).cast("array<date>"))
        )
        day_starts = days_df.select(
            timestamp_micros(unix_date("col") * micros(DAY)).alias("since")
        )
        day_starts = day_starts.union(
            rows.select(period_start(table.time, DAY))
        ).distinct()
        self._fill(days_table, day_starts.withColumn("before", shift("since", DAY)))
        insert_sql = self._stage(table, rows)
        time_col = f'{target_table}."{table.time}"'
        with self._transaction() as execute:
            execute(
                f"DELETE FROM {target_table} WHERE EXISTS (SELECT 1 FROM {days_table} WHERE "
                f'{time_col} >= "since" AND {time_col} < "before" OR {time_col} IS NULL AND "since" IS NULL)'
            )
            execute(insert_sql)

    def _stage(self, table: WarehouseTable, rows: DataFrame) -> str:
        """Create the target if missing, load its staging table and return the INSERT statement."""
        target_table = self._name(table)
        staging_table = self._name(table, "_staging")
        create_empty_df(self.spark, table.schema).write.jdbc(
            self.url, target_table, "append", self.properties
        )
        self._fill(staging_table, rows.select(*table.schema.names))
        columns = ", ".join(f'"{name}"' for name in table.schema.names)
        return f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}"

    def _fill(self, table_name: str, rows: DataFrame) -> None:
        """Overwrite a staging table and check its row count for duplicates from task retries."""
        rows.write.jdbc(self.url, table_name, "overwrite", self.options)
        with self._transaction() as execute:
            actual_count = execute(f"SELECT count(*) FROM {table_name}")
        if actual_count != (expected_count := rows.count()):
            raise OSError(
                f"{table_name} holds {actual_count} rows instead of {expected_count}; load the batch again"
            )

    @staticmethod
    def _name(table: WarehouseTable, suffix: str = "") -> str:
        return f"{table.namespace}.{table.name}{suffix}"

    @contextmanager
    def _transaction(self) -> Iterator[Callable[..., int | None]]:
        """Yield a function that runs SQL in this transaction and returns any scalar result."""
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        properties.putAll(self.properties)
        connection = getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )

        def execute(sql: str, *parameters: str) -> int | None:
            statement = connection.prepareStatement(sql)
            for index, value in enumerate(parameters, start=1):
                statement.setString(index, value)
            if not statement.execute():
                return None
            result = statement.getResultSet()
            result.next()
            return result.getLong(1)

        try:
            connection.setAutoCommit(False)
            yield execute
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
