"""Queries over the append-only KPI snapshot table, whose values are cumulative within a day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct, unix_date, when

from linepulse.functions.instants import utc_date
from linepulse.operators.kpi import window_kpis
from linepulse.schemas import LINE_KEY

KPI_SERIES = (*LINE_KEY, "kpi_type", "kpi_key")


def closing_values(
    snapshots: DataFrame, series_keys: Sequence[str] = KPI_SERIES
) -> DataFrame:
    """Return the latest snapshot and the snapshot count per series and day.

    Ties on ``snapshot_time`` are broken by taking the highest value.
    """
    return (
        snapshots.groupBy(*series_keys, utc_date("snapshot_time").alias("kpi_date"))
        .agg(
            F.max(struct("snapshot_time", "value_num")).alias("last"),
            count("*").alias("snapshots"),
        )
        .select(*series_keys, "kpi_date", "last.*", "snapshots")
    )


def with_trailing_week_stats(snapshots: DataFrame) -> DataFrame:
    """Return each closing value with the previous day's value and the mean of the prior seven days.

    The window frames span calendar days; missing days are skipped rather than treated as zero.
    """
    day_window = Window.partitionBy(*KPI_SERIES).orderBy(unix_date("kpi_date"))
    week_window = day_window.rangeBetween(-7, -1)
    return closing_values(snapshots).select(
        *KPI_SERIES,
        "kpi_date",
        "value_num",
        F.max("value_num")
        .over(day_window.rangeBetween(-1, -1))
        .alias("previous_value"),
        count("*").over(week_window).cast("int").alias("week_days"),
        avg("value_num").over(week_window).alias("week_mean"),
    )


def reconcile(
    snapshots: DataFrame, events: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile reported closing values against values recomputed from the event archive.

    ``merge_action`` is ``KEPT`` if there are no weighings, ``INSERTED`` if no value was reported,
    ``CONFIRMED`` if the two values agree within ``tolerance``, and ``CORRECTED`` otherwise.
    """
    keys = [*LINE_KEY, "kpi_date", "kpi_type"]
    reports = snapshots.withColumn("kpi_date", utc_date("snapshot_time")).select(
        *keys, struct("snapshot_time", "value_num").alias("report")
    )
    recomputed = window_kpis(events).withColumn("kpi_date", utc_date("window_start"))
    reported = col("reported_value")
    actual = col("actual")
    merge_action = (
        when(actual.isNull(), "KEPT")
        .when(reported.isNull(), "INSERTED")
        .when(
            (actual == reported) | (F.abs(actual - reported) <= tolerance), "CONFIRMED"
        )
        .otherwise("CORRECTED")
    )
    return (
        reports.unionByName(
            recomputed.select(*keys, "value_num"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.max("report")["value_num"].alias("reported_value"),
            F.max("value_num").alias("actual"),
        )
        .select(
            *keys,
            reported,
            coalesce(actual, reported).alias("value_num"),
            merge_action.alias("merge_action"),
        )
    )
