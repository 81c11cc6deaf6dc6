"""Ordered per-key computations that stay parallel under data skew.

A plain window sends all rows of a key to one task. A timeline first splits every oversized ("hot")
key into consecutive blocks and runs the window per block. State needed from other blocks is
pre-aggregated to one row per block and joined back. Other keys are not split, and a table
without hot keys uses just the plain window.

Only per-block tables are broadcast; ``blocks.find_hot_keys`` bounds their row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    size,
    struct,
)

from linepulse.operators.blocks import SPLIT_POINTS, find_hot_keys, with_bucket_index
from linepulse.operators.scans import Scan
from linepulse.storage import materialize

BLOCK = "_block"
CARRIED_OVER = "_borrowed"
_HOT = "_hot"
_FIRST_BLOCK = "_first_block"
_UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with its partition keys and the columns that uniquely order each key's rows.

    Attributes:
        rows: The data, including a ``BLOCK`` number if any key is hot.
        blocks: The key and ``BLOCK`` number of every hot-key block, or None if no key is hot.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    blocks: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Build a timeline, splitting any hot keys into blocks.

        This reads the key and ordering columns, so expensive input should be materialized first.
        """
        unsplit = cls(df, tuple(keys), tuple(order_by))
        hot_keys = find_hot_keys(df, keys, unsplit.place)
        return unsplit if hot_keys is None else unsplit._cut_at(hot_keys)

    def _cut_at(self, hot_keys: pa.Table) -> Timeline:
        """Split the hot keys into consecutively numbered blocks, leaving other keys unsplit."""
        block_counts = pc.list_value_length(hot_keys[SPLIT_POINTS]).to_numpy() + 1
        block_offsets = pa.array(np.cumsum(block_counts) - block_counts, pa.int32())
        splits_df = self.rows.sparkSession.createDataFrame(
            hot_keys.append_column(_FIRST_BLOCK, block_offsets)
        )
        lookup_df = splits_df.select(
            struct(*self.keys).alias("_key"), SPLIT_POINTS, _FIRST_BLOCK
        )
        join_condition = [col(key).eqNullSafe(col("_key")[key]) for key in self.keys]
        joined_df = self.rows.join(broadcast(lookup_df), join_condition, "left")
        first_block = col(_FIRST_BLOCK)
        df = with_bucket_index(
            joined_df, BLOCK, col(SPLIT_POINTS), self.place, int(block_counts.max())
        ).select(
            *self.rows.columns,
            first_block.isNotNull().alias(_HOT),
            (coalesce(first_block, lit(_UNSPLIT_BLOCK)) + col(BLOCK)).alias(BLOCK),
        )
        block_numbers = explode(sequence(first_block, first_block + size(SPLIT_POINTS)))
        return replace(
            self,
            rows=df,
            blocks=splits_df.select(*self.keys, block_numbers.alias(BLOCK)),
        )

    @property
    def is_cut(self) -> bool:
        """Whether any key was split into blocks."""
        return self.blocks is not None

    @property
    def place(self) -> Column:
        """The row's sort key, as a struct of the ordering columns."""
        return struct(*self.order)

    @property
    def unit(self) -> tuple[str, ...]:
        """The partition columns that keep each group small enough for one task."""
        return (*self.keys, BLOCK, _HOT) if self.is_cut else self.keys

    @property
    def is_hot(self) -> Column:
        """Whether the row's key was split into blocks."""
        return col(_HOT) if self.is_cut else lit(False)

    def window(self, subkeys: Sequence[str] = ()) -> WindowSpec:
        """Return an ordered window over each block, further partitioned by ``subkeys``."""
        return Window.partitionBy(*self.unit, *subkeys).orderBy(*self.order)

    def result(self) -> DataFrame:
        """Return the rows without the internal block columns."""
        return self.rows.drop(BLOCK, _HOT)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows, preserving their block assignments."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *columns: str) -> Timeline:
        """Drop the given columns."""
        return replace(self, rows=self.rows.drop(*columns))

    def join(self, right_df: DataFrame) -> Timeline:
        """Left-join ``right_df`` on the keys, replicating a hot key's matches to every block."""
        if self.is_cut:
            hot_blocks_df = broadcast(self.blocks.withColumn(_HOT, lit(True)))
            right_df = right_df.join(hot_blocks_df, list(self.keys), "left").fillna(
                {BLOCK: _UNSPLIT_BLOCK, _HOT: False}
            )
        return replace(self, rows=self.rows.join(right_df, list(self.unit), "left"))

    def settled(self) -> Timeline:
        """Truncate the lineage, which doubles with each ``annotate`` once there are blocks."""
        return (
            replace(self, rows=materialize(self.rows, "timeline"))
            if self.is_cut
            else self
        )

    def annotate(self, subkeys: Sequence[str] = (), **scans: Scan) -> Timeline:
        """Add one column per scan, computed over each key's rows in order.

        ``subkeys`` names non-null, low-cardinality columns that further partition each key.
        """
        window = self.window(subkeys)
        local_cols = {name: scan.inside(window) for name, scan in scans.items()}
        if not self.is_cut:
            return self.with_columns(**local_cols)

        block_window = Window.partitionBy(*self.keys, *subkeys).orderBy(BLOCK)
        summaries = [
            scan.summary(self.place).alias(name) for name, scan in scans.items()
        ]
        cross_block_cols = {
            f"_outside_{name}": s.outside(col(name), block_window)
            for name, s in scans.items()
        }
        cross_block_df = (
            self.rows.where(self.is_hot)
            .groupBy(*self.unit, *subkeys)
            .agg(*summaries)
            .withColumns(cross_block_cols)
            .select(BLOCK, *subkeys, *cross_block_cols)
        )
        combined_cols = {
            name: scan.combine(col(name), col(f"_outside_{name}"))
            for name, scan in scans.items()
        }
        joined_df = self.rows.withColumns(local_cols).join(
            broadcast(cross_block_df), [BLOCK, *subkeys], "left"
        )
        return replace(
            self, rows=joined_df.withColumns(combined_cols).drop(*cross_block_cols)
        )

    def with_history(self, lookback: int) -> Timeline:
        """Copy at least the preceding ``lookback`` rows into each block, flagged ``CARRIED_OVER``.

        A computation that looks back that far can then run on each block independently.
        """
        original = self.with_columns(**{CARRIED_OVER: lit(False)})
        if not self.is_cut:
            return original

        hot_df = self.rows.where(self.is_hot)
        block_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        lookback_window = (
            Window.partitionBy(*self.keys).orderBy("_end").rangeBetween(1 - lookback, 0)
        )
        block_mapping_df = (
            hot_df.groupBy(*self.unit)
            .count()
            .withColumn("_end", F.sum("count").over(block_window))
            .select(
                lead(BLOCK).over(block_window).alias("_borrower"),
                collect_list(BLOCK).over(lookback_window).alias("_lenders"),
            )
            .where(col("_borrower").isNotNull())
            .select("_borrower", explode("_lenders").alias(BLOCK))
        )
        descending_window = Window.partitionBy(BLOCK).orderBy(*map(desc, self.order))
        carryover_df = (
            hot_df.withColumn("_from_end", row_number().over(descending_window))
            .where(col("_from_end") <= lookback)
            .join(broadcast(block_mapping_df), BLOCK)
            .withColumns({BLOCK: col("_borrower"), CARRIED_OVER: lit(True)})
        )
        return replace(
            self,
            rows=original.rows.unionByName(carryover_df.select(*original.rows.columns)),
        )
