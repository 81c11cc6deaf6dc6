"""Aggregate at several named grains in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def rollup(
    df: DataFrame, grains: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by each grouping set in ``grains``, adding its name as the ``grain`` column.

    The name distinguishes a null from a rolled-up column from a null in the source data.
    """
    group_cols = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    grain_labels = []
    for name, grain in grains.items():
        grouping_mask = sum(
            1 << bit
            for bit, column in enumerate(reversed(group_cols))
            if column not in grain
        )
        grain_labels.append(when(grouping_id() == grouping_mask, name))
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *group_cols)
    return grouped.agg(coalesce(*grain_labels).alias("grain"), *aggregates)
