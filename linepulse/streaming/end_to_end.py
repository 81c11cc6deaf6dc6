"""Run the parser, KPI service and loader as one application."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from linepulse.operators.kpi import DEFAULT_RULES, KpiRules
from linepulse.operators.parsing import SCALES_AND_MACHINES, PayloadValuePaths
from linepulse.schemas import KPI_WITH_WINDOW
from linepulse.streaming.kpi_service import start_kpi_service
from linepulse.streaming.loader import start_loader
from linepulse.streaming.parser import start_parser
from linepulse.streaming.runtime import StreamConfig, start_chain


def start_all_stages(
    spark: SparkSession,
    source: str,
    bus: str,
    destination: str,
    quarantine: str,
    progress: StreamConfig,
    values: PayloadValuePaths = SCALES_AND_MACHINES,
    rules: KpiRules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Start the three services in order, each with its own checkpoint.

    Args:
        source: The bus with the raw topics.
        bus: The intermediate bus between stages, which also receives the dead letters.
        destination: The warehouse; its KPI table receives every update with its daily window.
        quarantine: The directory in which each stage stores a table of undecodable records.
        progress: The parent checkpoint directory and the trigger settings.
    """
    stages = [
        lambda: start_parser(spark, source, bus, bus, progress.stage("parser"), values),
        lambda: start_kpi_service(
            spark, bus, bus, f"{quarantine}/kpi", progress.stage("kpi"), rules
        ),
        lambda: start_loader(
            spark,
            bus,
            destination,
            f"{quarantine}/loader",
            progress.stage("loader"),
            KPI_WITH_WINDOW,
        ),
    ]
    return start_chain(stages, progress)
