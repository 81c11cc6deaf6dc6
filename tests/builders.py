"""Test data builders. All IDs, names and malformed strings are synthetic."""

import json
import sqlite3
from collections.abc import Iterable
from contextlib import closing
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linepulse import schemas
from linepulse.sources.bus import ROUTE_COLUMN, with_route
from linepulse.storage import Folder

ABSENT = object()
BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(minutes: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return BASE_TIME + timedelta(minutes=minutes, **kwargs)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect sorted values (tuples for multiple columns), with UTC timestamps and nulls first."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return rows if len(columns) > 1 else [row[0] for row in rows]


def make_event(time: datetime, **fields: object) -> dict:
    defaults = {
        "tenant_id": "F1",
        "line_id": "L1",
        "dev_eui": "a1",
        "metric": "TEMP",
        "source_id": "s",
    }
    return {**defaults, "edge_ingest_time": time, **fields}


def make_pack_event(time: datetime, weight: float | None, **fields: object) -> dict:
    return make_event(
        time,
        **{
            "metric": "WEIGHT",
            "device_type": "PACK_SCALE",
            "value_num": weight,
            **fields,
        },
    )


def unit(time: datetime, weight: float | None, **fields: object) -> dict:
    return make_pack_event(time, weight, device_type="UNIT_SCALE", **fields)


def make_archive_df(
    spark: SparkSession, events: Iterable[dict], first_seq: int = 0
) -> DataFrame:
    """Build a DataFrame of archived events, assigning ``arrival_seq`` in input order."""
    rows = (
        {"arrival_seq": seq, **fields} for seq, fields in enumerate(events, first_seq)
    )
    return make_df(spark, schemas.ARCHIVED_EVENT, rows)


def _drop_absent(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_uplink(**overrides: object) -> dict:
    defaults = {
        "time": "2024-01-01T09:00:00+09:00",
        "deviceInfo": {"devEui": "a1", "deviceName": "env-1"},
        "fCnt": 7,
        "data": "y7gJxAH0",
    }
    return _drop_absent(defaults | overrides)


def make_envelope(
    time: datetime = BASE_TIME, body: dict | None = None, **overrides: object
) -> str:
    defaults = {
        "received_at": time.isoformat(),
        "tenant_id": "F1",
        "line_id": "L1",
        "process": "ENV",
        "device_type": "ENV_SENSOR",
        "metric": "TEMP",
        "payload": json.dumps(make_uplink() if body is None else body),
    }
    return json.dumps(_drop_absent(defaults | overrides))


def make_record(fields: dict) -> str:
    """Serialize fields as a camelCase JSON record for the parsed or KPI topic."""
    record = {
        name[0] + name.title().replace("_", "")[1:]: value
        for name, value in fields.items()
    }
    return json.dumps(record, default=datetime.isoformat)


def make_messages_df(
    spark: SparkSession,
    values: Iterable[str | None],
    topic: str = "sensor.env.raw",
    first_offset: int = 0,
) -> DataFrame:
    """Build a DataFrame of bus messages, assigning offsets and timestamps in input order."""
    metadata = {"topic": topic, "msg_partition": 0, "msg_key": "k"}
    rows = (
        {
            **metadata,
            "msg_offset": offset,
            "msg_time": at(days=9, seconds=offset),
            "msg_value": value,
        }
        for offset, value in enumerate(values, first_offset)
    )
    return make_df(spark, schemas.MESSAGE, rows)


def make_log_row(
    row_id: int, received_at: datetime | str | None, **fields: object
) -> dict:
    timestamp = (
        received_at.isoformat() if isinstance(received_at, datetime) else received_at
    )
    defaults = {
        "topic": "sensor.env.raw",
        "metric": "TEMP",
        "payload": json.dumps(make_uplink(fCnt=row_id)),
    }
    return {
        "id": row_id,
        "received_at": timestamp,
        "source_file": "a.sqlite",
        **defaults,
        **fields,
    }


def insert_log_rows(db_path: Path, rows: Iterable[dict]) -> None:
    """Insert log rows into an edge SQLite database, creating it if needed."""
    columns = schemas.EDGE_LOG.names[:-1]
    db_path.parent.mkdir(parents=True, exist_ok=True)
    with closing(sqlite3.connect(db_path)) as conn, conn:
        untyped_cols = ", ".join(columns[1:])
        conn.execute(
            f"CREATE TABLE IF NOT EXISTS raw_logs (id INTEGER PRIMARY KEY, {untyped_cols})"
        )
        values = [[row.get(name) for name in columns] for row in rows]
        conn.executemany(
            f"INSERT INTO raw_logs VALUES ({', '.join('?' * len(columns))})", values
        )


def append_to_table(df: DataFrame, target: Folder) -> str:
    """Append rows to a Parquet table and return its path."""
    df.coalesce(1).write.mode("append").parquet(target.path)
    return target.path


def append_to_bus(batch: DataFrame, bus: Folder) -> str:
    """Append messages unchanged to a file-based bus and return its path."""
    batch_dir = bus / f"batch=test-{len(bus.glob('batch=*'))}"
    batch_dir.fill_once(
        lambda staging: with_route(batch)
        .coalesce(1)
        .write.partitionBy(ROUTE_COLUMN)
        .parquet(staging.path)
    )
    return bus.path
