"""Route events to their warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linepulse.operators.signals import ENVIRONMENT
from linepulse.schemas import MACHINE, SENSOR_ENV, SENSOR_SCALE, WarehouseTable

# The process step whose events are routed to the scale table.
QUALITY_CONTROL = "QC"


def route_by_process(events: DataFrame) -> dict[WarehouseTable, DataFrame]:
    """Split events by process among the three raw tables, projecting to each table's schema.

    The machine table is the default for all other processes, including null, so no event is dropped.
    """
    is_environment = col("process").eqNullSafe(ENVIRONMENT)
    is_quality_control = col("process").eqNullSafe(QUALITY_CONTROL)
    predicates = {
        SENSOR_ENV: is_environment,
        SENSOR_SCALE: is_quality_control,
        MACHINE: ~is_environment & ~is_quality_control,
    }
    aliased_df = events.withColumns(
        {"weight": col("value_num"), "value": col("value_num")}
    )
    return {
        table: aliased_df.where(predicate).select(*table.schema.names)
        for table, predicate in predicates.items()
    }
