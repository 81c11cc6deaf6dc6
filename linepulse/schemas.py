"""Topic names and schemas shared by all pipeline stages. Schemas are never inferred from data."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()

# Topics that connect the pipeline stages.
RAW_TOPICS = ("sensor.env.raw", "sensor.scale.raw", "machine.raw")
PARSED_TOPIC = "sensor.parsed"
DEAD_LETTER_TOPIC = "sensor.parse.dlq"
KPI_TOPIC = "kpi.event"
LOADED_TOPICS = (PARSED_TOPIC, KPI_TOPIC)

# Dead-letter reason codes.
PARSE_FAILED = "PARSE_FAILED"
NULL_EVENT = "NULL_EVENT"

LINE_KEY = ("tenant_id", "line_id")
ROUTING = (*LINE_KEY, "process", "device_type", "metric")
POSITION = ("topic", "msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *POSITION)
TIME_ORDER = ("edge_ingest_time", "arrival_seq")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


EDGE_LOG = build_schema(
    id=LONG,
    received_at=STRING,
    topic=STRING,
    tenant_id=STRING,
    line_id=STRING,
    process=STRING,
    device_type=STRING,
    metric=STRING,
    payload=STRING,
    source_file=STRING,
)

# ``origin`` is JSON that identifies the message's source row; external producers leave it null.
MESSAGE = build_schema(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
    origin=STRING,
)
ARRIVAL = select_fields(MESSAGE, *ARRIVAL_ORDER)

CANONICAL_EVENT = build_schema(
    event_time=TIMESTAMP,
    edge_ingest_time=TIMESTAMP,
    tenant_id=STRING,
    line_id=STRING,
    process=STRING,
    dev_eui=STRING,
    device_type=STRING,
    metric=STRING,
    device_name=STRING,
    value_num=DOUBLE,
    value_bool=BOOLEAN,
    f_cnt=INT,
    battery_mv=INT,
    battery_status=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    source_id=STRING,
)
CANONICAL_FIELDS = tuple(CANONICAL_EVENT.names)
ARCHIVED_EVENT = build_schema(build_schema(arrival_seq=LONG), CANONICAL_EVENT)

DEAD_LETTER = build_schema(raw=STRING, reason=STRING, occurred_at=TIMESTAMP)
STORED_DEAD_LETTER = build_schema(DEAD_LETTER, msg_key=STRING)

KPI_SNAPSHOT = build_schema(
    snapshot_time=TIMESTAMP,
    tenant_id=STRING,
    line_id=STRING,
    kpi_type=STRING,
    kpi_key=STRING,
    value_num=DOUBLE,
)
# For each window, the update with the highest ``revision`` supersedes the others.
KPI_WINDOW = build_schema(window_start=TIMESTAMP, window_end=TIMESTAMP, revision=LONG)
KPI_EVENT = build_schema(
    KPI_SNAPSHOT, build_schema(value_text=STRING, value_bool=BOOLEAN), KPI_WINDOW
)

SHIFT_ENTRY = build_schema(
    entry_id=LONG,
    tenant_id=STRING,
    line_id=STRING,
    kind=STRING,
    label=STRING,
    starts_at=TIMESTAMP,
    ends_at=TIMESTAMP,
    time_zone=STRING,
    ideal_cycle_s=INT,
)

QUARANTINED_MESSAGE = build_schema(
    select_fields(MESSAGE, *POSITION, "msg_time", "msg_key", "msg_value"), reason=STRING
)


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table's namespace, name, schema, and timestamp column for date partitioning."""

    namespace: str
    name: str
    schema: StructType
    time: str


def _build_event_table(name: str, *value_cols: str) -> WarehouseTable:
    full_schema = build_schema(CANONICAL_EVENT, weight=DOUBLE, value=DOUBLE)
    common_cols = ("event_time", "edge_ingest_time", *ROUTING, "dev_eui", "device_name")
    return WarehouseTable(
        "raw",
        name,
        select_fields(full_schema, *common_cols, *value_cols, "source_id"),
        "edge_ingest_time",
    )


SENSOR_ENV = _build_event_table(
    "sensor_env", "temperature", "humidity", "battery_mv", "battery_status"
)
SENSOR_SCALE = _build_event_table("sensor_scale", "weight")
MACHINE = _build_event_table("machine", "value", "value_bool")
KPI = WarehouseTable("derived", "kpi", KPI_SNAPSHOT, "snapshot_time")
KPI_WITH_WINDOW = WarehouseTable(
    "derived", "kpi", build_schema(KPI_SNAPSHOT, KPI_WINDOW), "window_start"
)
