"""End-to-end backfill that rebuilds all outputs from the edge logs in one batch run."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linepulse import schemas
from linepulse.functions.instants import require_instant
from linepulse.jobs.archive import load_raw_tables
from linepulse.jobs.edge import read_backlog, send_backlog
from linepulse.jobs.kpi import publish_changed_kpis
from linepulse.jobs.normalize import publish_outcomes
from linepulse.jobs.support import run_concurrently
from linepulse.operators import kpi, validation
from linepulse.operators.edge_logs import LOG_ORIGIN
from linepulse.operators.parsing import SCALES_AND_MACHINES, PayloadValuePaths
from linepulse.sinks.warehouse import FolderWarehouse
from linepulse.sources.bus import FolderBus
from linepulse.sources.datasets import repartition_small_input
from linepulse.storage import Folder, materialize


def backfill_everything(
    spark: SparkSession,
    source: str,
    destination: str,
    cutoff: datetime | str,
    values: PayloadValuePaths = SCALES_AND_MACHINES,
    rules: kpi.KpiRules = kpi.DEFAULT_RULES,
) -> DataFrame:
    """Backfill messages, events, dead letters, KPIs and the four tables from edge logs.

    Writes the bus (``topics``), the warehouse (``tables``) and the edge backfill audit (``audit``)
    under ``destination``. Stored logs have no broker ordering, so retransmissions are deduplicated
    in order of receive time, file and ID. Returns the loaded KPI table.
    """
    until = require_instant(cutoff, "the backfill's cutoff")
    order_columns = LOG_ORIGIN.names
    root = Folder(spark, destination)
    bus = FolderBus(root / "topics")
    tables = FolderWarehouse(root / "tables")
    logs, sendable = read_backlog(spark, source, until)

    def derive_kpis(events: DataFrame) -> None:
        aggregates = materialize(kpi.aggregate_windows(events, rules), "kpis")
        updates = kpi.to_kpi_events(aggregates, datetime.now(UTC))
        writes = [
            lambda: publish_changed_kpis(updates, bus),
            lambda: tables.replace_days(schemas.KPI_WITH_WINDOW, updates),
        ]
        run_concurrently(spark, writes)

    def derive_events() -> None:
        validated = validation.validate_logs(
            repartition_small_input(sendable, source), values
        )
        deduplicated = validation.drop_retransmissions(validated, order=order_columns)
        events = validation.valid_events(deduplicated, order_columns)
        writes = [
            lambda: publish_outcomes(deduplicated, bus, bus, order_columns),
            lambda: load_raw_tables(events, tables),
            lambda: derive_kpis(events),
        ]
        run_concurrently(spark, writes)

    run_concurrently(
        spark,
        [
            derive_events,
            lambda: send_backlog(logs, sendable, until, bus, root / "audit"),
        ],
    )
    return tables.read(schemas.KPI_WITH_WINDOW)
