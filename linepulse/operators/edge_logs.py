"""Filter edge site logs and convert them to outgoing messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, row_number, struct, when

from linepulse.functions.columns import with_column_evaluated_once
from linepulse.functions.instants import EPOCH, parse_instant, text_bounds
from linepulse.functions.uplinks import device_key
from linepulse.operators.records import to_outgoing_messages
from linepulse.operators.scans import preceding_max
from linepulse.operators.timeline import Timeline
from linepulse.schemas import EDGE_LOG, LONG, ROUTING, STRING, TIMESTAMP, build_schema
from linepulse.storage import materialize

# The unique key of a log row, and the columns that determine send order.
LOG_ROW_KEY = ("source_file", "id")
LOG_ORIGIN = build_schema(received_at=TIMESTAMP, source_file=STRING, id=LONG)


def prefilter_time_range(
    logs: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    """Apply a coarse time filter using string comparisons that can be pushed down to the scan."""
    lower_bound, upper_bound = text_bounds(after, until)
    return logs.where(
        (col("received_at") >= lower_bound) & (col("received_at") < upper_bound)
    )


def with_receive_time(logs: DataFrame) -> DataFrame:
    """Parse ``received_at`` (null if invalid), keeping the raw string as ``received_text``."""
    renamed_df = logs.withColumnRenamed("received_at", "received_text")
    return with_column_evaluated_once(
        renamed_df, "received_at", parse_instant(col("received_text"))
    )


def unsendable_reason() -> Column:
    """Return the reason a ``with_receive_time`` row is unsendable, or null if it is sendable."""
    return when(
        coalesce(col("received_at") <= EPOCH, lit(True)), "NO_USABLE_TIME"
    ).when(coalesce("topic", lit("")) == "", "NO_TOPIC")


def filter_time_range(
    logs: DataFrame, after: datetime, until: datetime | None = None
) -> DataFrame:
    """Return rows received after ``after`` and, if given, at or before ``until``."""
    filtered_df = logs.where(col("received_at") > after)
    return (
        filtered_df if until is None else filtered_df.where(col("received_at") <= until)
    )


def filter_sendable(
    logs: DataFrame, after: datetime, until: datetime | None = None
) -> DataFrame:
    """Return rows in the time range that have a non-empty topic."""
    return filter_time_range(logs, after, until).where(col("topic") != "")


def filter_unsendable(logs: DataFrame) -> DataFrame:
    """Return rows without a usable timestamp or topic, with their raw values and a ``reason``."""
    return (
        logs.withColumns(
            {"reason": unsendable_reason(), "received_at": col("received_text")}
        )
        .where(col("reason").isNotNull())
        .drop("received_text")
    )


def envelope() -> Column:
    """Build the envelope struct. The payload stays a string so a malformed one cannot break the JSON."""
    return struct("received_at", *ROUTING, "payload")


def build_envelopes(logs: DataFrame) -> DataFrame:
    """Build one outgoing message per row, on the row's topic and keyed by device."""
    return to_outgoing_messages(
        logs,
        topic=col("topic"),
        key=device_key(col("payload")),
        record=envelope(),
        origin=LOG_ORIGIN.names,
    )


def page_logs(
    logs: DataFrame, after: datetime, until: datetime, page_size: int = 1000
) -> DataFrame:
    """Return each file's earliest ``page_size`` rows in the time range, with their ``page_rank``.

    Spark applies the limit within each task before the shuffle, so large files stay cheap.
    """
    window_spec = Window.partitionBy("source_file").orderBy("received_at", "id")
    return (
        filter_time_range(logs, after, until)
        .withColumn("page_rank", row_number().over(window_spec))
        .where(col("page_rank") <= page_size)
    )


def replay_progress(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Count the sent, pending and unusable rows per file for a backfill up to ``cutoff``."""
    return logs.groupBy("source_file").agg(*_progress_aggregates(cutoff))


def audit_logs(logs: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Compute ``replay_progress`` and ``filter_unsendable`` in a single pass over the logs."""
    raw_cols = {"received_at": col("received_text").alias("received_at")}
    row = struct(
        *(raw_cols.get(name, name) for name in EDGE_LOG.names),
        unsendable_reason().alias("reason"),
    )
    grouped = logs.groupBy(
        "source_file", when(unsendable_reason().isNotNull(), row).alias("unsendable")
    )
    audit_df = materialize(grouped.agg(*_progress_aggregates(cutoff)), "audit")
    progress_df = audit_df.groupBy("source_file").agg(
        *(
            F.sum(name).alias(name)
            for name in ("sent_rows", "pending_rows", "unusable_rows")
        ),
        F.max("last_sent_at").alias("last_sent_at"),
    )
    return progress_df, audit_df.where("unusable_rows > 0").select("unsendable.*")


def _progress_aggregates(cutoff: datetime) -> list[Column]:
    sendable_time = when(unsendable_reason().isNull(), col("received_at"))
    return [
        count_if(sendable_time <= cutoff).alias("sent_rows"),
        count_if(sendable_time > cutoff).alias("pending_rows"),
        count_if(sendable_time.isNull()).alias("unusable_rows"),
        F.max(when(sendable_time <= cutoff, sendable_time)).alias("last_sent_at"),
    ]


def rows_behind_cursor(logs: DataFrame) -> DataFrame:
    """Return rows that a sender using only a timestamp cursor may skip.

    A row is ``TIED`` with or ``BEHIND`` the maximum timestamp previously inserted into its file.
    """
    received_at = col("received_at")
    cursor = col("cursor_time")
    return (
        Timeline.of(
            logs.select("source_file", "id", "received_at"), ["source_file"], ["id"]
        )
        .annotate(cursor_time=preceding_max(received_at))
        .result()
        .where(received_at <= cursor)
        .withColumn("risk", when(received_at == cursor, "TIED").otherwise("BEHIND"))
    )
