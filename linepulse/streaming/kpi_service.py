"""The KPI service, which updates each line's production and yield from the parsed topic.

Windows close on each line's own event time, at the first weighing past the grace period. Spark's
watermark is shared by all lines and advances only between batches, so it cannot express this rule.
Each micro-batch is therefore merged with the saved aggregates of the open windows using the batch
operators, which also prevent a high-volume line from skewing work into a single task.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from linepulse import schemas
from linepulse.functions.json_text import from_wire
from linepulse.jobs.support import run_concurrently
from linepulse.operators import kpi, records
from linepulse.sinks.files import append_once
from linepulse.sinks.versioned import VersionedTable
from linepulse.sources.bus import open_bus
from linepulse.storage import Folder
from linepulse.streaming.runtime import StreamConfig
from linepulse.streaming.throttle import create_redelivery_deduplicator

# ``edge_ingest_time`` is the window's latest event time; ``changed`` marks last-batch updates.
_OPEN_WINDOW = schemas.build_schema(
    kpi.KPI_GROUP,
    kpi.KPI_ACCUMULATOR,
    edge_ingest_time=schemas.TIMESTAMP,
    changed=schemas.BOOLEAN,
)


def start_kpi_service(
    spark: SparkSession,
    source: str,
    destination: str,
    quarantine: str,
    progress: StreamConfig,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
) -> StreamingQuery:
    """Publish a cumulative update for every window that a micro-batch changes.

    A record with the same origin as an earlier one is a redelivery and is counted only once.

    Args:
        source: The bus with the parsed topic.
        destination: The bus for the KPI topic.
        quarantine: The table for undecodable records.
        progress: The checkpoint and trigger settings; the checkpoint also holds the open windows.
        rules: The window, grace period and weight band.
    """
    bus = open_bus(spark, destination)
    quarantine_dir = Folder(spark, quarantine)
    state_table = VersionedTable(progress.notes(spark) / "open-windows", _OPEN_WINDOW)
    deduplicator = create_redelivery_deduplicator(progress.notes(spark))

    def aggregate_and_publish(decoded_df: DataFrame, batch_label: str) -> None:
        if not state_table.has(batch_label):
            state_table.commit(
                _update_open_windows(
                    state_table.read(), records.timed_events(decoded_df), rules
                ),
                batch_label,
            )
        changed_df = kpi.with_kpi_values(state_table.read().where("changed"), rules)
        bus.publish(
            records.to_kpi_messages(kpi.to_kpi_events(changed_df, datetime.now(UTC))),
            batch_label,
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with deduplicator.kept(batch_df, batch_label) as decoded_df:
            run_concurrently(
                spark,
                [
                    lambda: aggregate_and_publish(decoded_df, batch_label),
                    lambda: append_once(
                        records.failed_records(decoded_df), quarantine_dir, batch_label
                    ),
                ],
            )

    decoded_df = records.decode_canonical(
        open_bus(spark, source).stream([schemas.PARSED_TOPIC])
    )
    is_relevant = col("fault").isNotNull() | kpi.is_weighing()
    filtered_df = records.clear_valid_msg_values(decoded_df).where(is_relevant)
    projected_df = filtered_df.select(
        *schemas.MESSAGE.names, *kpi.WEIGHING_FIELDS, "fault"
    )
    return progress.for_each_batch(
        projected_df, "kpi", process_batch, order=schemas.ARRIVAL_ORDER
    )


def _update_open_windows(
    open_windows_df: DataFrame, events_df: DataFrame, rules: kpi.KpiRules
) -> DataFrame:
    """Merge a batch of events into the open windows and return the updated state.

    The saved windows sort before the new events, newest first. This restores each line's maximum
    event time and lets the late-event filter also evict the windows that have since closed.
    """
    weighings_df = kpi.extract_weighings(events_df, rules).select(
        *kpi.KPI_GROUP.names,
        *kpi.KPI_ACCUMULATOR.names,
        "edge_ingest_time",
        _arrival_order().alias("arrival"),
    )
    combined_df = open_windows_df.drop("changed").unionByName(
        weighings_df, allowMissingColumns=True
    )
    combined_df = combined_df.withColumn("age", -unix_micros("window_start"))
    return (
        kpi.drop_late(combined_df, rules, order=["arrival", "age"])
        .groupBy(*kpi.KPI_GROUP.names)
        .agg(
            *kpi.accumulator_sums(),
            F.max("edge_ingest_time").alias("edge_ingest_time"),
            (count("arrival") > 0).alias("changed"),
        )
    )


def _arrival_order() -> Column:
    """Build the arrival sort key, using the raw message's position if the parser recorded it."""
    origin = from_wire("origin", schemas.ARRIVAL)
    arrival_time = coalesce(origin["msg_time"], col("msg_time")).alias("time")
    return struct(arrival_time, origin.alias("raw"), "msg_partition", "msg_offset")
