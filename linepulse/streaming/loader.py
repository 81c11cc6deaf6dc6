"""Streaming loader that writes parsed events and KPI updates to the four warehouse tables."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from linepulse.jobs.support import run_concurrently
from linepulse.operators import records
from linepulse.operators.routing import route_by_process
from linepulse.schemas import (
    ARRIVAL_ORDER,
    KPI,
    KPI_TOPIC,
    LOADED_TOPICS,
    PARSED_TOPIC,
    WarehouseTable,
)
from linepulse.sinks.files import append_once
from linepulse.sinks.warehouse import open_warehouse
from linepulse.sources.bus import open_bus
from linepulse.storage import Folder
from linepulse.streaming.runtime import StreamConfig
from linepulse.streaming.throttle import create_redelivery_deduplicator

RETRY_DELAYS_S = (1.0, 5.0, 25.0)

_log = logging.getLogger(__name__)


def start_loader(
    spark: SparkSession,
    source: str,
    destination: str,
    quarantine: str,
    progress: StreamConfig,
    kpi_table: WarehouseTable = KPI,
    retry_pauses_s: Sequence[float] = RETRY_DELAYS_S,
) -> StreamingQuery:
    """Start a query that appends every decodable message to its table exactly once.

    Messages that were published more than once are deduplicated by topic and origin.

    Args:
        source: The message bus that holds the parsed and KPI topics.
        destination: The warehouse location, either a directory or a ``jdbc:`` URL.
        quarantine: The table for undecodable records and their bus positions.
        progress: Checkpoint and trigger settings.
        kpi_table: ``KPI``, or ``KPI_WITH_WINDOW`` to also store each value's daily window.
        retry_pauses_s: Backoff delays in seconds for failed writes. Once retries are exhausted,
            the query fails without committing the batch and reprocesses it on restart.
    """
    warehouse = open_warehouse(spark, destination)
    quarantine_table = Folder(spark, quarantine)
    deduplicator = create_redelivery_deduplicator(progress.notes(spark))

    def load_batch(messages: DataFrame, label: str) -> None:
        events = records.decode_canonical(messages)
        kpi_updates = records.decode_kpi_events(messages)
        decoded = events.unionByName(kpi_updates, allowMissingColumns=True)
        with deduplicator.kept(
            records.clear_valid_msg_values(decoded), label
        ) as deduped:
            valid = records.valid_records(deduped)
            routed = route_by_process(valid.where(col("topic") == PARSED_TOPIC))
            routed[kpi_table] = valid.where(col("topic") == KPI_TOPIC)
            writes = [
                partial(warehouse.append_once, table, df, label)
                for table, df in routed.items()
            ]
            writes.append(
                partial(
                    append_once,
                    records.failed_records(deduped),
                    quarantine_table,
                    label,
                )
            )
            run_concurrently(
                spark,
                [
                    partial(_write_with_retries, write, retry_pauses_s)
                    for write in writes
                ],
            )

    stream = open_bus(spark, source).stream(LOADED_TOPICS)
    return progress.for_each_batch(stream, "loader", load_batch, order=ARRIVAL_ORDER)


def _write_with_retries(write: Callable[[], None], pauses_s: Sequence[float]) -> None:
    for delay_s in pauses_s:
        try:
            return write()
        except Exception:
            _log.warning("a write failed; trying again in %s s", delay_s, exc_info=True)
            time.sleep(delay_s)
    return write()
