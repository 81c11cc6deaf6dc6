"""Helpers for directories and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temp_tables: ContextVar[list[Folder] | None] = ContextVar(
    "temporary_tables", default=None
)


class Folder:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._filled_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries under this directory that match ``pattern``, sorted by path."""
        paths = sorted(status.getPath().toString() for status in self._matches(pattern))
        return [Folder(self.spark, path) for path in paths]

    def count(self, pattern: str) -> int:
        """Count the entries under this directory that match ``pattern``."""
        return len(self._matches(pattern))

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of each data file at or under this path."""
        files = self._file_system.listFiles(self._location, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                yield file.getLen()

    def _matches(self, pattern: str) -> Sequence:
        return self._file_system.globStatus((self / pattern)._location) or []

    def move_to(self, target: Folder) -> None:
        """Rename this path, creating the target's parent directories."""
        target.parent.create()
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def fill_once(self, write_fn: Callable[[Folder], None]) -> None:
        """Create this path atomically, unless it already exists.

        ``write_fn`` writes to a hidden sibling that is then renamed, so readers never see partial
        output and a retry after a crash either finds the complete output or starts over.
        """
        if not self.exists():
            staging_path = self.parent / f"_draft-{uuid.uuid4().hex}"
            write_fn(staging_path)
            staging_path.move_to(self)
            self._filled_here = True

    def write_new(self, df: DataFrame, *partition_cols: str) -> None:
        """Write ``df`` to this path as a Parquet table, failing if the path already exists."""
        df.write.partitionBy(*partition_cols).parquet(self.path, mode="errorifexists")
        self._filled_here = True

    def remove(self) -> None:
        """Delete this path recursively; only allowed if this instance wrote it."""
        if not self._filled_here:
            raise PermissionError(f"{self.path} was not created by this run")
        self._file_system.delete(self._location, True)

    def remember(self, name: str, value: str) -> str:
        """Store ``value`` under ``name`` if absent, and return the stored text."""

        def write_value(staging_path: Folder) -> None:
            stream = staging_path._file_system.create(staging_path._location)
            try:
                stream.write(value.encode())
            finally:
                stream.close()

        (self / name).fill_once(write_value)
        return self.recall(name)

    def recall(self, name: str) -> str:
        """Read the text stored under ``name`` by ``remember``."""
        file = self / name
        stream = file._file_system.open(file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read(self, schema: StructType) -> DataFrame:
        """Read this path as a Parquet table, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A fresh path in this application's part of the shared ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp())
        checkpoint_dir = sc.getCheckpointDir()
    app_dir = Folder(spark, checkpoint_dir) / f"linepulse-{sc.applicationId}"
    return app_dir / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a Parquet table on shared storage and read it back.

    The table survives executor loss, truncates the lineage, and lets each later pass read only
    the columns it needs.
    """
    table_dir = scratch_folder(df.sparkSession, prefix)
    table_dir.write_new(df)
    if (temp_dirs := _temp_tables.get()) is not None:
        temp_dirs.append(table_dir)
    return df.sparkSession.read.schema(df.schema).parquet(table_dir.path)


@contextmanager
def temporary_tables() -> Iterator[list[Folder]]:
    """Track the tables that ``materialize`` creates in this context and delete them on exit."""
    temp_dirs: list[Folder] = []
    token = _temp_tables.set(temp_dirs)
    try:
        yield temp_dirs
    finally:
        _temp_tables.reset(token)
        for table_dir in temp_dirs:
            table_dir.remove()


def materialize_step(step: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Materialize the result of ``step`` and clean up its intermediate tables and shuffle files."""
    with temporary_tables() as temp_dirs, _eager_shuffle_cleanup(SparkSession.active()):
        result_df = materialize(step(), prefix)
        result_dir = temp_dirs.pop()
    if (outer_temp_dirs := _temp_tables.get()) is not None:
        outer_temp_dirs.append(result_dir)
    return result_df


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
