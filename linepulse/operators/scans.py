"""Window functions that return the same result when a key's rows are split into blocks.

``Timeline.annotate`` evaluates them. Each defines a window expression within a block, a per-block
aggregate that is carried over to other blocks, and how to combine the two.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, last, lit, max_by, min_by, when

from linepulse.functions.columns import as_column


@dataclass(frozen=True)
class Scan:
    """A window function split into per-block and cross-block steps.

    Attributes:
        inside: Computes the local value over the ordered rows of the current block.
        summary: Aggregates one block, given the sort key of its rows.
        outside: Computes a block's carry-over value from the summary column and the ordered blocks.
        combine: Merges the local value with the carry-over value (null if there is none).
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(column: Column | str) -> Scan:
    """Compute the sum of a non-null column up to and including the current row."""
    return Scan(
        inside=lambda row_window: F.sum(column).over(_cumulative_frame(row_window)),
        summary=lambda _: F.sum(column),
        outside=lambda summary, block_window: F.sum(summary).over(
            _preceding_frame(block_window)
        ),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def preceding_max(column: Column | str) -> Scan:
    """Compute the maximum over all rows before the current row."""
    return Scan(
        inside=lambda row_window: F.max(column).over(_preceding_frame(row_window)),
        summary=lambda _: F.max(column),
        outside=lambda summary, block_window: F.max(summary).over(
            _preceding_frame(block_window)
        ),
        combine=greatest,
    )


def latest(column: Column | str) -> Scan:
    """Forward-fill with the last non-null value up to and including the current row."""
    return Scan(
        inside=lambda row_window: last(column, ignorenulls=True).over(
            _cumulative_frame(row_window)
        ),
        summary=lambda sort_key: max_by(
            column, when(as_column(column).isNotNull(), sort_key)
        ),
        outside=lambda summary, block_window: last(summary, ignorenulls=True).over(
            _preceding_frame(block_window)
        ),
        combine=coalesce,
    )


def lag(column: Column | str) -> Scan:
    """Get the previous row's value of a non-null column, or null for a key's first row."""
    return Scan(
        inside=lambda row_window: F.lag(column).over(row_window),
        summary=lambda sort_key: max_by(column, sort_key),
        outside=lambda summary, block_window: F.lag(summary).over(block_window),
        combine=coalesce,
    )


def lead(column: Column | str) -> Scan:
    """Get the next row's value of a non-null column, or null for a key's last row."""
    return Scan(
        inside=lambda row_window: F.lead(column).over(row_window),
        summary=lambda sort_key: min_by(column, sort_key),
        outside=lambda summary, block_window: F.lead(summary).over(block_window),
        combine=coalesce,
    )


def partition_aggregate(
    agg_func: Callable[[Column | str], Column], column: Column | str
) -> Scan:
    """Compute the sum, minimum or maximum over all rows with the same key."""
    return Scan(
        inside=lambda row_window: agg_func(column).over(_unbounded_frame(row_window)),
        summary=lambda _: agg_func(column),
        outside=lambda summary, block_window: agg_func(summary).over(
            _unbounded_frame(block_window)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )
