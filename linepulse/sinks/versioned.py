"""Versioned Parquet tables with copy-on-write updates."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from linepulse.storage import Folder, create_empty_df

_DAY_COLUMN = "day"
_METADATA_FILE = "note.json"
_VERSION_DIGITS = 10
_RETAINED_SNAPSHOTS = 3


class VersionedTable:
    """A table stored as numbered versions, each committed by a single rename.

    An interrupted update therefore leaves the table unchanged. Assumes one writer at a time.

    Args:
        folder: The directory that contains the versions.
        schema: The table schema.
        day: A date expression to partition by. If set, a version stores only the days it replaces,
            so update cost scales with the affected days. Otherwise each version is a full snapshot.
    """

    def __init__(self, folder: Folder, schema: StructType, day: Column | None = None):
        self.folder = folder
        self.schema = schema
        self.day = None if day is None else day.cast("string")
        self._written: list[Folder] = []

    @property
    def version(self) -> int:
        """The latest version number, or 0 if nothing has been committed."""
        versions = self._versions()
        return _parse_version_number(versions[-1]) if versions else 0

    @property
    def note(self) -> object:
        """The most recently committed metadata, or None if no version has any."""
        metadata_files = self.folder.glob(f"v[0-9]*/{_METADATA_FILE}")
        return (
            json.loads(metadata_files[-1].parent.recall(_METADATA_FILE))
            if metadata_files
            else None
        )

    def has(self, label: str) -> bool:
        """Return whether a version was committed with ``label``."""
        return self.folder.count(f"v{'?' * _VERSION_DIGITS}-{label}") > 0

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct days in ``rows`` as ISO strings. Collects only one row per day."""
        return sorted(row[0] for row in rows.select(self.day).distinct().collect())

    def read(
        self, days: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the current rows. Partitioned tables can filter by ``days`` or as-of ``version``."""
        if self.day is None:
            return self._scan(
                [version_dir / "rows" for version_dir in self._versions()[-1:]],
                self.schema,
            )
        latest_partitions = {
            part_dir.name: part_dir
            for part_dir in self._parts("rows", days)
            if version is None
            or _parse_version_number(part_dir.parent.parent) <= version
        }
        return self._scan(list(latest_partitions.values()), self.schema)

    def journal(
        self, schema: StructType, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the journal entries from all versions of a day-partitioned table."""
        return self._scan(self._parts("journal", days), schema)

    def commit(
        self,
        rows: DataFrame,
        label: str,
        journal: DataFrame | None = None,
        note: object = None,
        emptied: Collection[str] = (),
    ) -> None:
        """Atomically commit ``rows``, journal entries and ``note`` metadata as the next version.

        The day partitions in ``emptied`` are replaced even if ``rows`` has no data for them.
        """
        if journal is not None and self.day is None:
            raise ValueError("only a table by day keeps a journal")

        def write_version(temp_dir: Folder) -> None:
            self._write(rows.select(*self.schema.names), temp_dir / "rows")
            if journal is not None:
                self._write(journal, temp_dir / "journal")
            if note is not None:
                temp_dir.remember(_METADATA_FILE, json.dumps(note))
            for day in emptied:
                (temp_dir / "rows" / f"{_DAY_COLUMN}={day}").create()

        version_dir = self.folder / f"v{self.version + 1:0{_VERSION_DIGITS}d}-{label}"
        version_dir.fill_once(write_version)
        if self.day is None:
            self._retire_own_snapshots(version_dir)

    def merge_once(
        self, rows: DataFrame, label: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``merge_fn`` to the union of stored and new rows, and commit once per ``label``."""
        if not self.has(label):
            self.commit(
                merge_fn(self.read().unionByName(rows.select(*self.schema.names))),
                label,
            )

    def _retire_own_snapshots(self, latest_snapshot: Folder) -> None:
        """Expire old snapshots written by this instance so a stream does not accumulate them."""
        self._written.append(latest_snapshot)
        while len(self._written) > _RETAINED_SNAPSHOTS:
            self._written.pop(0).remove()

    def _write(self, rows: DataFrame, target: Folder) -> None:
        if self.day is None:
            rows.write.parquet(target.path)
        else:
            rows.withColumn(_DAY_COLUMN, self.day).write.partitionBy(
                _DAY_COLUMN
            ).parquet(target.path)

    def _versions(self) -> list[Folder]:
        return self.folder.glob("v[0-9]*")

    def _parts(self, subdir: str, days: Collection[str] | None) -> list[Folder]:
        """List the day partition directories of all versions, oldest version first."""
        part_dirs = self.folder.glob(f"v[0-9]*/{subdir}/{_DAY_COLUMN}=*")
        if days is None:
            return part_dirs
        requested_names = {f"{_DAY_COLUMN}={day}" for day in days}
        return [part_dir for part_dir in part_dirs if part_dir.name in requested_names]

    def _scan(self, folders: list[Folder], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders))


def _parse_version_number(version_dir: Folder) -> int:
    return int(version_dir.name[1:].partition("-")[0])
