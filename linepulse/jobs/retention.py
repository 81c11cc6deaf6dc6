"""Archive retention: roll up expired events into daily summaries and delete them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from linepulse import schemas
from linepulse.functions.instants import DAY, EPOCH, require_instant, utc_date
from linepulse.functions.numbers import finite_or_null
from linepulse.schemas import (
    ARCHIVED_EVENT,
    DATE,
    DOUBLE,
    LONG,
    build_schema,
    select_fields,
)
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder, create_empty_df

_SERIES_DAY = build_schema(
    select_fields(ARCHIVED_EVENT, *schemas.ROUTING, "dev_eui"), event_date=DATE
)
# Values are divided by this factor before summing so finite values cannot overflow to infinity.
_SUM_UNIT = 2.0**64
_SUMS = build_schema(
    events=LONG, value_count=LONG, value_sum=DOUBLE, true_count=LONG, false_count=LONG
)
_SUMMARY = build_schema(_SERIES_DAY, _SUMS, min_value=DOUBLE, max_value=DOUBLE)


def archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of events that have not been rolled up into a summary."""
    return VersionedTable(
        Folder(spark, path), ARCHIVED_EVENT, day=utc_date("edge_ingest_time")
    )


def summary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table with one mergeable summary per series, device and day."""
    return VersionedTable(Folder(spark, path), _SUMMARY, day=col("event_date"))


def append_to_archive(
    spark: SparkSession, source: str, archive: str, label: str
) -> None:
    """Append a table of events to the archive, unless ``label`` is already committed."""
    add_events(
        archive_table(spark, archive), read_table(spark, source, ARCHIVED_EVENT), label
    )


def add_events(archive: VersionedTable, events: DataFrame, label: str) -> None:
    """Append events once per ``label``, rewriting only the affected date partitions."""
    if not archive.has(label):
        combined = archive.read(archive.days_of(events)).unionByName(events)
        archive.commit(
            combined.withColumn("day", archive.day).hint("rebalance", "day"), label
        )


def retire_events(
    spark: SparkSession, archive: str, summary: str, cutoff: datetime | str
) -> DataFrame:
    """Roll up and delete the archived events before ``cutoff``, which must be a UTC midnight.

    The summary is committed first, along with the archive version and days it covers. This lets
    the next run complete an interrupted one, even if more events were archived in between.

    Returns:
        Daily metrics for each series, with their storage ``tier`` (SUMMARY or DETAIL).
    """
    cutoff_time = require_instant(cutoff, "the cutoff")
    if (cutoff_time - EPOCH) % DAY:
        raise ValueError(
            f"the cutoff must be a UTC midnight, not {cutoff_time.isoformat()}"
        )
    events = archive_table(spark, archive)
    summaries = summary_table(spark, summary)
    _remove_summarized_events(events, summaries)
    if days := events.days_of(
        events.read().where(col("edge_ingest_time") < cutoff_time)
    ):
        merged = _merge(
            summaries.read(days).unionByName(_as_summaries(events.read(days)))
        )
        summaries.commit(merged, "fold", note={"version": events.version, "days": days})
        _remove_summarized_events(events, summaries)

    detail = _merge(_as_summaries(events.read()))
    return _summary_metrics(summaries.read(), "SUMMARY").unionByName(
        _summary_metrics(detail, "DETAIL")
    )


def _remove_summarized_events(
    events: VersionedTable, summaries: VersionedTable
) -> None:
    metadata = summaries.note
    if metadata is None or events.has(label := f"retired-{metadata['version']}"):
        return
    days = metadata["days"]
    remaining = create_empty_df(events.folder.spark, ARCHIVED_EVENT)
    if events.version != metadata["version"]:
        remaining = events.read(days).exceptAll(events.read(days, metadata["version"]))
    events.commit(remaining, label, emptied=days)


def _as_summaries(events: DataFrame) -> DataFrame:
    value = finite_or_null("value_num")
    bool_value = col("value_bool")
    summary_columns = {
        "event_date": utc_date("edge_ingest_time"),
        "events": lit(1).cast("long"),
        "value_count": value.isNotNull().cast("long"),
        "value_sum": value / _SUM_UNIT,
        "true_count": bool_value.eqNullSafe(True).cast("long"),
        "false_count": bool_value.eqNullSafe(False).cast("long"),
        "min_value": value,
        "max_value": value,
    }
    return events.withColumns(summary_columns).select(*_SUMMARY.names)


def _merge(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_SERIES_DAY.names).agg(
        *(F.sum(name).alias(name) for name in _SUMS.names),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _summary_metrics(summaries: DataFrame, tier: str) -> DataFrame:
    return summaries.select(
        *_SERIES_DAY.names,
        lit(tier).alias("tier"),
        "events",
        "value_count",
        "min_value",
        (try_divide("value_sum", "value_count") * _SUM_UNIT).alias("mean_value"),
        "max_value",
        "true_count",
        "false_count",
    )
