"""A Spark data source for the edge sites' SQLite log databases.

It reads the ``raw_logs`` table of every ``*.sqlite`` file in a directory (non-recursively).
Executors open the files directly, read-only, so the directory must be mounted at the same path on
every node. Large files are split by id range and small ones share a partition.

The stream checkpoints the highest id read from each file. Unlike a timestamp cursor, this does not
miss rows inserted late or with tied timestamps. It relies on ids increasing within a file.

A database that cannot be opened is logged and skipped, and the stream retains its offset until it
is readable again.
"""

import json
import logging
import math
import sqlite3
import time
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from linepulse.functions.instants import text_bounds
from linepulse.schemas import EDGE_LOG

SUFFIX = ".sqlite"
TASK_BYTES = 32 * 2**20

_TEXT_COLUMNS = [name for name in EDGE_LOG.names if name not in ("id", "source_file")]
_SELECT_SQL = f"SELECT id, {', '.join(f'CAST({name} AS TEXT)' for name in _TEXT_COLUMNS)} FROM raw_logs"
_TIMEZONE_SQL = "upper(ltrim(substr(received_at, 20), '.0123456789'))"
_FRACTIONAL_SECONDS_SQL = (
    f"substr(received_at, 20, length(received_at) - 19 - length({_TIMEZONE_SQL}))"
)
# True only for rows guaranteed to have a topic and a well-formed timestamp after the epoch.
_KNOWN_VALID_PREDICATE = f"""coalesce(
    length(topic) > 0 AND received_at >= '1970-01-03'
    AND strftime('%Y-%m-%dT%H:%M:%S', julianday(upper(substr(received_at, 1, 19))))
        = upper(substr(received_at, 1, 19))
    AND ({_TIMEZONE_SQL} = 'Z' OR {_TIMEZONE_SQL} GLOB '[+-][01][0-9]:[0-5][0-9]' AND substr({_TIMEZONE_SQL}, 2) < '18')
    AND ({_FRACTIONAL_SECONDS_SQL} = '' OR {_FRACTIONAL_SECONDS_SQL} GLOB '.?*' AND {_FRACTIONAL_SECONDS_SQL} NOT GLOB '.*.*')
    AND length({_FRACTIONAL_SECONDS_SQL}) <= 10, 0)"""
_OPEN_COST_BYTES = 2**20
_FETCH_ROWS = 8192
_PROBE_THREADS = 16
_MTIME_RESOLUTION_NS = 5 * 10**9

_log = logging.getLogger(__name__)


def scan(spark: SparkSession, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read all currently stored rows, with each database's file name as ``source_file``."""
    return read_ranges(spark, DatabaseFolder(folder).contents(), task_bytes=task_bytes)


def read_ranges(
    spark: SparkSession,
    id_ranges: Iterable["IdRange"],
    time_range: tuple[datetime, datetime] | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Read fixed id ranges, so every evaluation returns the same rows as the databases grow.

    With ``time_range``, a predicate pushed down to SQLite skips rows that cannot fall within it.
    """
    predicate = (
        "received_at BETWEEN '{}' AND '{}'".format(*text_bounds(*time_range))
        if time_range
        else "1"
    )
    ranges_json = json.dumps(
        [(str(r.file), r.first, r.last, r.size) for r in id_ranges]
    )
    spark.dataSource.register(EdgeSQLiteDataSource)
    reader = spark.read.format(EdgeSQLiteDataSource.name())
    return reader.options(
        taskBytes=task_bytes, ranges=ranges_json, condition=predicate
    ).load()


def tail(
    spark: SparkSession,
    folder: str,
    task_bytes: int = TASK_BYTES,
    after: datetime | None = None,
) -> DataFrame:
    """Stream the same rows as ``scan``, also picking up new rows and new databases.

    With ``after``, a predicate pushed down to SQLite skips valid rows that are definitely older.
    Rows without a usable timestamp or topic are still returned so they can be quarantined.
    """
    predicate = (
        f"received_at >= '{text_bounds(after)[0]}' OR NOT {_KNOWN_VALID_PREDICATE}"
        if after
        else "1"
    )
    spark.dataSource.register(EdgeSQLiteDataSource)
    reader = spark.readStream.format(EdgeSQLiteDataSource.name())
    return reader.options(taskBytes=task_bytes, condition=predicate).load(folder)


def resolve_local_path(location: str) -> Path:
    """Resolve a location to an absolute local path, since SQLite cannot open remote URLs."""
    url = urlsplit(location)
    if url.scheme not in ("", "file"):
        raise ValueError(
            f"edge databases must be on a mounted file system, not at {location}"
        )
    return Path(url.path if url.scheme else location).absolute()


@dataclass(frozen=True)
class IdRange:
    """An inclusive range of row ids in one database, with its estimated size in bytes."""

    file: Path
    first: int
    last: int
    size: float

    def part(self, first: int, last: int) -> "IdRange":
        fraction = (last - first + 1) / (self.last - self.first + 1)
        return IdRange(self.file, first, last, self.size * fraction)

    def pieces(self, target_bytes: int) -> Iterator["IdRange"]:
        """Split this range into consecutive subranges of about ``target_bytes`` each."""
        stride = -(
            -(self.last - self.first + 1) // max(1, math.ceil(self.size / target_bytes))
        )
        for first in range(self.first, self.last + 1, stride):
            yield self.part(first, min(first + stride - 1, self.last))

    def read(self, condition: str) -> Iterator[pa.RecordBatch]:
        query = f"{_SELECT_SQL} WHERE id BETWEEN ? AND ? AND ({condition})"
        with closing(_connect(self.file)) as connection:
            cursor = connection.execute(query, (self.first, self.last))
            while rows := cursor.fetchmany(_FETCH_ROWS):
                ids, *text_cols = zip(*rows, strict=True)
                columns = [
                    pa.array(ids, pa.int64()),
                    *(pa.array(c, pa.string()) for c in text_cols),
                ]
                source_file = pa.repeat(self.file.name, len(rows))
                yield pa.record_batch([*columns, source_file], names=EDGE_LOG.names)


def _connect(file: Path) -> sqlite3.Connection:
    connection = sqlite3.connect(f"{file.as_uri()}?mode=ro", uri=True, timeout=60)
    connection.text_factory = lambda raw_bytes: raw_bytes.decode(errors="replace")
    return connection


def _probe_id_range(file: Path) -> IdRange | None:
    """Return a database's id range using only index lookups, or None if it has no log rows yet."""
    with closing(_connect(file)) as connection:
        if not connection.execute("PRAGMA table_info(raw_logs)").fetchone():
            return None
        first, last = connection.execute(
            "SELECT (SELECT min(id) FROM raw_logs), (SELECT max(id) FROM raw_logs)"
        ).fetchone()
    return None if first is None else IdRange(file, first, last, file.stat().st_size)


def _get_file_signature(file: Path) -> list[tuple[int, int]]:
    """Return the mtime and size of a database and its write-ahead log, for change detection."""
    stats = (
        path.stat()
        for path in (file, file.with_name(f"{file.name}-wal"))
        if path.exists()
    )
    return [(stat.st_mtime_ns, stat.st_size) for stat in stats]


class DatabaseFolder:
    """The databases in one directory, excluding subdirectories.

    Attributes:
        unreadable: Error messages, by file name, for databases that failed to open when last tried.
    """

    def __init__(self, location: str):
        self.path = resolve_local_path(location)
        self.unreadable: dict[str, str] = {}
        self._settled: dict[Path, tuple[list, IdRange | None]] = {}

    def contents(self) -> list[IdRange]:
        """Return each readable database's id range, using cached results for unchanged files."""
        files = sorted(
            f for f in self.path.iterdir() if f.name.endswith(SUFFIX) and f.is_file()
        )
        with ThreadPoolExecutor(_PROBE_THREADS) as pool:
            return [id_range for id_range in pool.map(self._ids_of, files) if id_range]

    def _ids_of(self, file: Path) -> IdRange | None:
        try:
            signature = _get_file_signature(file)
            if file in self._settled and self._settled[file][0] == signature:
                return self._settled[file][1]
            # Mtimes are coarse, so only trust a signature once it is older than their resolution.
            is_cacheable = all(
                time.time_ns() - mtime > _MTIME_RESOLUTION_NS for mtime, _ in signature
            )
            id_range = _probe_id_range(file)
        except (sqlite3.Error, OSError) as error:
            if file.name not in self.unreadable:
                _log.warning("passing over %s, which cannot be read: %s", file, error)
            self.unreadable[file.name] = str(error)
            return None
        self.unreadable.pop(file.name, None)
        if is_cacheable:
            self._settled[file] = signature, id_range
        return id_range


class _BaseReader:
    """Partition planning and read logic shared by the batch and stream readers."""

    def __init__(self, options: Mapping[str, str]):
        self.task_bytes = int(options.get("taskBytes", TASK_BYTES))
        self.condition = options.get("condition", "1")

    def tasks(self, id_ranges: Iterable[IdRange]) -> list[InputPartition]:
        """Pack id ranges into partitions of about ``task_bytes``, always returning at least one."""
        partitions = [InputPartition([])]
        remaining_bytes = self.task_bytes
        for id_range in id_ranges:
            for split in id_range.pieces(self.task_bytes):
                if split.size > remaining_bytes and partitions[-1].value:
                    partitions.append(InputPartition([]))
                    remaining_bytes = self.task_bytes
                partitions[-1].value.append(split)
                remaining_bytes -= split.size + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            yield from split.read(self.condition)


class _BatchReader(_BaseReader, DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.ranges = [
            IdRange(Path(file), *fields)
            for file, *fields in json.loads(options["ranges"])
        ]

    def partitions(self) -> list[InputPartition]:
        return self.tasks(self.ranges)


class _StreamReader(_BaseReader, DataSourceStreamReader):
    """Stream reader whose offset maps file names to the last id read, even for missing files."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.folder = DatabaseFolder(options["path"])
        self.offered: dict[str, int] = {}
        self.consumed: dict[str, int] = {}

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        self.offered |= {
            id_range.file.name: id_range.last for id_range in self.folder.contents()
        }
        return dict(sorted((self.consumed | self.offered).items()))

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        self.consumed |= start
        changed_offsets = end.items() - self.consumed.items()
        return self.tasks(
            self._unread(name, last) for name, last in sorted(changed_offsets)
        )

    def _unread(self, name: str, last: int) -> IdRange:
        """Return a file's unread id range; raise rather than skip rows if it is lost or replaced."""
        id_range = _probe_id_range(self.folder.path / name)
        last_consumed = self.consumed.get(name)
        if id_range is None or (last_consumed is not None and last < last_consumed):
            raise RuntimeError(
                f"the ids in {name} went back; give a new database a new name"
            )
        first = (
            id_range.first
            if last_consumed is None
            else max(id_range.first, last_consumed + 1)
        )
        return id_range.part(min(first, last), last)


class EdgeSQLiteDataSource(DataSource):
    """The ``edge_sqlite`` format used by ``scan``, ``read_ranges`` and ``tail``."""

    @classmethod
    def name(cls) -> str:
        return "edge_sqlite"

    def schema(self) -> StructType:
        return EDGE_LOG

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options)
