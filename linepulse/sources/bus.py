"""The message bus between pipeline stages, backed by Kafka or by a directory of Parquet files.

Both backends read messages as ``schemas.MESSAGE`` and publish the output of
``records.to_outgoing_messages``. Both order each key's messages by ``origin`` and store that origin
with the message. Published messages are immutable, because consumers track them by offset.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from linepulse.functions.json_text import to_wire
from linepulse.schemas import MESSAGE
from linepulse.sinks.files import generate_batch_label
from linepulse.sources.datasets import repartition_small_input, stream_table
from linepulse.storage import Folder

KAFKA_PREFIX = "kafka://"
ROUTE_COLUMN = "route"

_PATH_SAFE_TOPIC_PATTERN = r"^[A-Za-z0-9._-]{1,200}\z"
_OFFSET_BITS = 33
_KAFKA_READ_OPTIONS = {
    "includeHeaders": "true",
    "startingOffsets": "earliest",
    "kafka.isolation.level": "read_committed",
}
_KAFKA_WRITE_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "100",
}


class Bus(Protocol):
    """Interface for publishing and consuming messages by topic."""

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all messages on ``topics`` (all topics by default)."""

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream the messages on ``topics``, starting from the earliest offset."""

    def may_hold(self, topics: Sequence[str] | None = None) -> bool:
        """Return False only if nothing has been published to ``topics`` (all by default)."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish one batch. ``label`` must be stable across retries.

        The file backend skips labels it has already published. Kafka cannot, so a retry produces
        duplicates, which consumers detect by their origin.
        """


def publish_new(
    bus: Bus, messages: DataFrame, job_name: str, topics: Sequence[str] | None = None
) -> None:
    """Publish messages, skipping any whose topic and origin already appear on ``topics``.

    A rerun therefore publishes only new source records, even if the source has moved.
    """
    if bus.may_hold(topics):
        existing_keys = bus.read(topics).select(
            struct("topic", "origin").alias("known")
        )
        dedup_key = struct("topic", to_wire("origin").alias("origin"))
        messages = messages.join(existing_keys, dedup_key == col("known"), "left_anti")
    bus.publish(messages, generate_batch_label(job_name))


def open_bus(spark: SparkSession, location: str) -> Bus:
    """Open the bus at ``kafka://host:port[,...][?connector.option=value&...]`` or at a path."""
    if location.startswith(KAFKA_PREFIX):
        servers, _, query_string = location.removeprefix(KAFKA_PREFIX).partition("?")
        return KafkaBus(spark, servers, dict(parse_qsl(query_string)))
    return FolderBus(Folder(spark, location))


def with_route(messages: DataFrame) -> DataFrame:
    """Add the ``route`` partition column: the topic if it is path-safe, otherwise ``other``."""
    topic = col("topic")
    return messages.withColumn(
        ROUTE_COLUMN,
        when(topic.rlike(_PATH_SAFE_TOPIC_PATTERN), topic).otherwise("other"),
    )


class FolderBus:
    """A message bus backed by Parquet files in ``batch=<label>/route=<topic>``.

    ``read`` also accepts a plain Parquet table of messages. Offsets are unique as long as each
    topic has one publisher at a time.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.folder.spark.read.schema(MESSAGE).option(
            "recursiveFileLookup", True
        )
        if topics and self.may_hold(topics):
            messages = reader.parquet((self.folder / self._routes(topics)).path)
        else:
            messages = reader.parquet(self.folder.path)
        filtered_df = messages.where(col("topic").isin(*topics)) if topics else messages
        return repartition_small_input(filtered_df, self.folder.path)

    def stream(self, topics: Sequence[str]) -> DataFrame:
        return stream_table(
            self.folder.spark, (self.folder / self._routes(topics)).path, MESSAGE
        )

    def may_hold(self, topics: Sequence[str] | None = None) -> bool:
        return self.folder.count(self._routes(topics or ["*"])) > 0

    def publish(self, messages: DataFrame, label: str) -> None:
        def write_batch(temp_dir: Folder) -> None:
            self._positioned(messages).write.partitionBy(ROUTE_COLUMN).parquet(
                temp_dir.path
            )

        (self.folder / f"batch={label}").fill_once(write_batch)

    def _positioned(self, messages: DataFrame) -> DataFrame:
        """Sort and serialize a batch, and assign each message a partition and offset.

        Messages are range-partitioned by origin, regardless of key. This spreads hot keys evenly
        and stops a multi-day backlog from making one scale's events late relative to another's.
        A batch's offsets start above those of all previous attempts.
        """
        counter_dir = self.folder / "_batch_numbers"
        batch_number = int(
            counter_dir.remember(
                generate_batch_label("attempt"), str(counter_dir.count("*"))
            )
        )
        order_by = [ROUTE_COLUMN, "origin"]
        row_in_partition = monotonically_increasing_id().bitwiseAND(2**_OFFSET_BITS - 1)
        return (
            with_route(messages)
            .repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .select(
                ROUTE_COLUMN,
                "topic",
                spark_partition_id().alias("msg_partition"),
                (row_in_partition + (batch_number << _OFFSET_BITS)).alias("msg_offset"),
                current_timestamp().alias("msg_time"),
                "msg_key",
                to_wire("record").alias("msg_value"),
                to_wire("origin").alias("origin"),
            )
        )

    @staticmethod
    def _routes(topics: Sequence[str]) -> str:
        return f"batch=*/{ROUTE_COLUMN}={{{','.join(topics)}}}"


class KafkaBus:
    """A message bus backed by Kafka, using Spark's ``spark-sql-kafka`` connector."""

    def __init__(self, spark: SparkSession, servers: str, options: Mapping[str, str]):
        if "maxoffsetspertrigger" in map(str.lower, options):
            # This limit caps each partition separately, so partitions would drift apart in time.
            raise ValueError(
                "limit a catch-up with step_rows, which keeps the order of arrival"
            )
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        options = _KAFKA_READ_OPTIONS | self.options | subscription
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        subscription = {"subscribe": ",".join(topics)}
        options = _KAFKA_READ_OPTIONS | self.options | subscription
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def may_hold(self, topics: Sequence[str] | None = None) -> bool:
        return True

    def publish(self, messages: DataFrame, label: str) -> None:
        to_kafka_rows(messages).write.format("kafka").options(
            **_KAFKA_WRITE_OPTIONS | self.options
        ).save()


def from_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``schemas.MESSAGE``."""
    origin = get(F.filter("headers", lambda header: header["key"] == "origin"), 0)[
        "value"
    ]
    return records.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        origin.cast("string").alias("origin"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the Kafka sink schema.

    Kafka preserves order only per producer, so one task sends all messages for a key. Messages
    with a null key need no ordering and are distributed across all tasks.
    """
    null_key_salt = when(col("msg_key").isNull(), col("origin"))
    header = struct(
        lit("origin").alias("key"), to_wire("origin").cast("binary").alias("value")
    )
    return (
        messages.repartition("topic", "msg_key", null_key_salt)
        .sortWithinPartitions("origin")
        .select(
            "topic",
            col("msg_key").alias("key"),
            to_wire("record").alias("value"),
            array(header).alias("headers"),
        )
    )
