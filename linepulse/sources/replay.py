"""Replay historical data as a stream, in its original order."""

import math
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from linepulse.operators.blocks import find_split_points, write_slices
from linepulse.schemas import ARRIVAL_ORDER
from linepulse.sources.bus import ROUTE_COLUMN, with_route
from linepulse.storage import Folder

MIN_REPLAY_BATCHES = 3
ROWS_PER_CORE = 1_000_000


def replay_in_batches(
    df: DataFrame,
    order_cols: Sequence[str],
    target_dir: Folder,
    partition_cols: Sequence[str] = (),
    max_rows: int | None = None,
) -> Iterator[int]:
    """Write ``df`` unchanged to ``target_dir`` in ordered batches, yielding the index after each.

    A batch has at most about ``max_rows`` rows, by default ``ROWS_PER_CORE`` per cluster core.
    All batches are staged in one pass without a shuffle, then each is published by an atomic
    rename.
    """
    spark, row_count = df.sparkSession, df.count()
    max_rows = max_rows or ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    num_batches = max(MIN_REPLAY_BATCHES, math.ceil(row_count / max_rows))
    sort_key = struct(*order_cols)
    split_points_df = spark.createDataFrame(
        find_split_points(df, sort_key, size=max(1, math.ceil(row_count / num_batches)))
    )
    staging_dir = target_dir.parent / f"_waiting-{uuid.uuid4().hex}"
    batch_dirs = write_slices(
        df, sort_key, split_points_df, num_batches, staging_dir, partition_cols
    )

    target_dir.create()
    for batch_index, batch_dir in enumerate(batch_dirs):
        if batch_dir.exists():
            batch_dir.move_to(target_dir / f"batch=replay-{batch_index:08d}")
        yield batch_index


def deliver_messages(messages_df: DataFrame, target_dir: Folder) -> Iterator[int]:
    """Replay messages in arrival order, laid out so that ``target_dir`` can be opened as a bus."""
    return replay_in_batches(
        with_route(messages_df), ARRIVAL_ORDER, target_dir, [ROUTE_COLUMN]
    )
