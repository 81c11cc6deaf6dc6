"""Edge backfill job that replays site logs to the raw topics, up to a cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linepulse.functions.instants import EPOCH, require_instant
from linepulse.jobs.support import run_concurrently
from linepulse.operators import edge_logs
from linepulse.schemas import LONG, STRING, TIMESTAMP, build_schema
from linepulse.sinks.files import append_new_rows
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources.bus import Bus, open_bus, publish_new
from linepulse.sources.datasets import read_edge_logs
from linepulse.storage import Folder

_PROGRESS = build_schema(
    source_file=STRING,
    sent_rows=LONG,
    pending_rows=LONG,
    unusable_rows=LONG,
    last_sent_at=TIMESTAMP,
)


def backfill_edge_logs(
    spark: SparkSession,
    source: str,
    destination: str,
    audit: str,
    cutoff: datetime | str,
) -> DataFrame:
    """Publish every log row received at or before the cutoff as an envelope keyed by device.

    Args:
        source: A Parquet table of edge logs, or a folder of edge databases.
        destination: The bus to publish to. Each message goes to the topic named in its row.
        audit: The folder for the ``progress`` report and the ``set_aside`` table, which
            quarantines rows without a valid timestamp or topic.
        cutoff: The inclusive upper bound, usually the time the streaming sender took over.

    Returns:
        A report of sent, pending and unusable row counts per source file.
    """
    until = require_instant(cutoff, "the backfill's cutoff")
    logs, sendable = read_backlog(spark, source, until)
    return send_backlog(
        logs, sendable, until, open_bus(spark, destination), Folder(spark, audit)
    )


def read_backlog(
    spark: SparkSession, source: str, until: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return all log rows with their receive times, and the subset to send up to ``until``."""
    logs, candidates = map(
        edge_logs.with_receive_time, read_edge_logs(spark, source, EPOCH, until)
    )
    return logs, edge_logs.filter_sendable(candidates, EPOCH, until)


def send_backlog(
    logs: DataFrame, sendable: DataFrame, until: datetime, bus: Bus, audit: Folder
) -> DataFrame:
    """Publish the ``read_backlog`` rows that are not yet on the bus, and audit all log rows."""
    report = VersionedTable(audit / "progress", _PROGRESS)

    def write_audit() -> None:
        progress, unusable = edge_logs.audit_logs(logs, until)
        writes = [
            lambda: append_new_rows(
                unusable, audit / "set_aside", edge_logs.LOG_ROW_KEY
            ),
            lambda: report.commit(progress, "backfill"),
        ]
        run_concurrently(logs.sparkSession, writes)

    envelopes = edge_logs.build_envelopes(sendable)
    run_concurrently(
        logs.sparkSession,
        [lambda: publish_new(bus, envelopes, "edge-backfill"), write_audit],
    )
    return report.read()
