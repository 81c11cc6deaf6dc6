"""Batch job that builds the shift report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linepulse import schemas
from linepulse.analytics.shifts import calendar_entry_error, shift_effectiveness
from linepulse.operators.kpi import DEFAULT_RULES, KpiRules
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder


def report_shifts(
    spark: SparkSession,
    archive: str,
    calendar: str,
    destination: str,
    rules: KpiRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per planned shift and return the report.

    Commits new versions of the ``report`` and ``set_aside`` tables under ``destination``. The
    latter quarantines invalid calendar entries, each with its rejection reason.
    """
    entries = read_table(spark, calendar, schemas.SHIFT_ENTRY)
    invalid = entries.withColumn("reason", calendar_entry_error()).where(
        col("reason").isNotNull()
    )
    quarantine_table = VersionedTable(
        Folder(spark, destination) / "set_aside", invalid.schema
    )
    quarantine_table.commit(invalid, "shifts")

    events = read_table(spark, archive, schemas.ARCHIVED_EVENT)
    shift_oee = shift_effectiveness(events, entries, rules=rules)
    report_table = VersionedTable(
        Folder(spark, destination) / "report", shift_oee.schema
    )
    report_table.commit(shift_oee, "shifts")
    return report_table.read()
