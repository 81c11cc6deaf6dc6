"""Queries that move parsed events between the message bus, the archive and the warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linepulse import schemas
from linepulse.jobs import archive
from linepulse.operators import records
from linepulse.plans.trial import RunContext
from linepulse.sinks import warehouse
from linepulse.sources.datasets import read_for_parsing
from linepulse.streaming.loader import start_loader

_LOADED_COLUMNS = (
    "target",
    "event_time",
    "edge_ingest_time",
    "snapshot_time",
    *schemas.ROUTING,
    "dev_eui",
    "device_name",
    "battery_mv",
    "battery_status",
    "temperature",
    "humidity",
    "weight",
    "value_num",
    "value_bool",
    "source_id",
    "kpi_type",
    "kpi_key",
)


def ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming loader with restarts and return the union of its four tables."""
    ctx = RunContext(spark, data_dir)
    start_service = partial(
        start_loader,
        source=ctx.inbox,
        destination=ctx.output,
        quarantine=ctx.set_aside,
        progress=ctx.progress,
    )
    ctx.replay_messages("ingest_messages", schemas.LOADED_TOPICS, start_service)
    tables = warehouse.open_warehouse(spark, ctx.output)
    table_dfs = [
        tables.read(table)
        .withColumnRenamed("value", "value_num")
        .withColumn("target", lit(table.name))
        for table in (
            schemas.SENSOR_ENV,
            schemas.SENSOR_SCALE,
            schemas.MACHINE,
            schemas.KPI,
        )
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_dfs
    ).select(*_LOADED_COLUMNS)


def decode_canonical_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the parsed topic into a typed event table, dropping undecodable records."""
    decoded_df = records.decode_canonical(
        read_for_parsing(spark, data_dir, "ingest_messages")
    )
    return records.valid_records(decoded_df).select(
        *schemas.POSITION, *schemas.CANONICAL_FIELDS
    )


def encode_canonical_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the event archive to the parsed topic and return the messages."""
    ctx = RunContext(spark, data_dir)
    archive.republish_archive(spark, ctx.source("canonical_events"), ctx.topics)
    origin_schema = schemas.select_fields(schemas.ARCHIVED_EVENT, "arrival_seq")
    messages_df = records.with_origin(
        ctx.published(schemas.PARSED_TOPIC), origin_schema
    )
    return messages_df.select("arrival_seq", "topic", "msg_key", "msg_value")


def quarantine_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records the loader cannot decode and return them with their source offsets."""
    ctx = RunContext(spark, data_dir)
    return archive.quarantine_undecodable(
        spark, ctx.source("ingest_messages"), ctx.output
    ).drop("msg_time")


def rebuild_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the three raw tables from the archive and return daily statistics per table."""
    ctx = RunContext(spark, data_dir)
    return archive.rebuild_tables(spark, ctx.source("canonical_events"), ctx.output)


def merge_events_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly parsed messages into the archive, deduplicating to one row per event."""
    ctx = RunContext(spark, data_dir)
    inputs = ctx.source("canonical_events"), ctx.source("ingest_messages")
    return archive.merge_into_archive(spark, *inputs, ctx.output, ctx.set_aside)
