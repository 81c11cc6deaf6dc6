"""Idempotent writes to plain Parquet tables that any engine can read.

Each appended batch is stored in a ``batch=<label>`` directory, nested under its partition if the
table is partitioned. A single rename commits each directory, however many tasks wrote to it.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from linepulse.storage import Folder

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def generate_batch_label(job_name: str) -> str:
    """Return a unique batch label prefixed with ``job_name``."""
    return f"{job_name}-{uuid.uuid4().hex}"


def append_once(
    rows: DataFrame, table: Folder, label: str, partition: str | None = None
) -> None:
    """Append a labelled batch exactly once, even when retried after a crash at any point.

    A partitioned batch is rebalanced so that its file count depends on data size, not task count.
    It is fully written to a hidden staging directory before its partitions move into the table.
    The empty staging directory remains as the commit marker for the label.
    """
    if partition is None:
        (table / f"batch={label}").fill_once(
            lambda temp_dir: rows.write.parquet(temp_dir.path)
        )
        return
    for part_dir in _stage_partitions(
        rows.hint("rebalance", partition), table, label, partition
    ):
        part_dir.move_to(table / part_dir.name / f"batch={label}")


def append_new_rows(rows: DataFrame, table: Folder, key_cols: Sequence[str]) -> None:
    """Append the rows whose key is not yet in the table. ``key_cols`` must be non-null."""
    existing_keys = table.read(rows.schema).select(*key_cols)
    append_once(
        rows.join(existing_keys, list(key_cols), "left_anti"),
        table,
        generate_batch_label("added"),
    )


def swap_batch_partitions(
    rows: DataFrame,
    table: Folder,
    partition: str,
    partitions_to_clear: Iterable[str | None] = (),
) -> None:
    """Replace a batched table's partitions that appear in ``rows`` or ``partitions_to_clear``.

    The old data is moved to the hidden ``_replaced`` directory rather than deleted.
    """
    label = generate_batch_label("load")
    staged_dirs = {
        part_dir.name: part_dir
        for part_dir in _stage_partitions(rows, table, label, partition)
    }
    existing_names = {part_dir.name for part_dir in table.glob(f"{partition}=*")}
    names_to_clear = {
        f"{partition}={value or _NULL_PARTITION}" for value in partitions_to_clear
    }
    for name in sorted(names_to_clear | staged_dirs.keys()):
        if name in existing_names:
            (table / name).move_to(table / "_replaced" / label / name)
        if name in staged_dirs:
            staged_dirs[name].move_to(table / name / f"batch={label}")


def overwrite_partitions(rows: DataFrame, table: Folder, partition: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.partitionBy(partition).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(table.path)


def _stage_partitions(
    rows: DataFrame, table: Folder, label: str, partition: str
) -> list[Folder]:
    staging_dir = table / "_batches" / label
    staging_dir.fill_once(lambda temp_dir: temp_dir.write_new(rows, partition))
    return staging_dir.glob(f"{partition}=*")
