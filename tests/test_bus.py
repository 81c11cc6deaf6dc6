"""Tests for publishing to and reading from a message bus, and replaying a table as a stream."""

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    now,
    raise_error,
    rand,
    spark_partition_id,
    struct,
    when,
)

from linepulse.operators.records import to_outgoing_messages
from linepulse.schemas import (
    ARCHIVED_EVENT,
    ARRIVAL_ORDER,
    MESSAGE,
    POSITION,
    TIME_ORDER,
)
from linepulse.sources import replay
from linepulse.sources.bus import (
    FolderBus,
    KafkaBus,
    from_kafka_rows,
    open_bus,
    publish_new,
    to_kafka_rows,
)
from tests.builders import make_archive_df, at, make_event, collect_sorted


def make_numbered_messages(spark, count, topic="a.raw"):
    """Build shuffled messages with one hot key, using each row's ID as its payload and origin."""
    shuffled_ids = spark.range(count).orderBy(rand(1))
    key = when(col("id") % 10 == 0, "rare").otherwise("flooding")
    return to_outgoing_messages(shuffled_ids, lit(topic), key, struct("id"), ["id"])


def test_publish_spreads_hot_key_across_partitions_and_preserves_order(
    spark, folder, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    bus = FolderBus(folder)
    bus.publish(make_numbered_messages(spark, 500), "flood")
    messages = collect_sorted(bus.read(), *ARRIVAL_ORDER, "msg_value")
    assert [row[-1] for row in messages] == [
        f'{{"id":{message_id}}}' for message_id in range(500)
    ]
    assert bus.read().select("msg_partition").distinct().count() > 1


def test_publish_is_idempotent_by_label_or_origin_and_positions_stay_unique(
    spark, folder
):
    bus = FolderBus(folder)
    bus.publish(make_numbered_messages(spark, 3), "first")
    bus.publish(make_numbered_messages(spark, 9), "first")
    first_batch = collect_sorted(bus.read(), "msg_offset", "msg_time", "msg_value")
    assert len(first_batch) == 3
    publish_new(bus, make_numbered_messages(spark, 4), "rerun")
    bus.publish(make_numbered_messages(spark, 2), "second")
    assert bus.read().count() == bus.read().select(*POSITION).distinct().count() == 6
    assert (
        collect_sorted(bus.read(), "msg_offset", "msg_time", "msg_value")[:3]
        == first_batch
    )


def test_failed_rerun_preserves_published_messages(spark, folder):
    bus = FolderBus(folder)
    publish_new(bus, make_numbered_messages(spark, 100), "backfill")
    failing_messages = make_numbered_messages(spark, 200).withColumn(
        "msg_key", raise_error("outage").cast("string")
    )
    with pytest.raises(Exception, match="outage"):
        publish_new(bus, failing_messages, "backfill")
    assert bus.read().count() == 100


def test_special_topic_names_round_trip_and_reads_filter_by_topic(spark, folder):
    bus = FolderBus(folder)
    bus.publish(
        make_numbered_messages(spark, 1).union(
            make_numbered_messages(spark, 1, " ../Ünï/* ")
        ),
        "mixed",
    )
    assert collect_sorted(bus.read(), "topic") == [" ../Ünï/* ", "a.raw"]
    assert collect_sorted(bus.read(["a.raw", "b.raw"]), "topic") == ["a.raw"]
    assert bus.read(["b.raw"]).isEmpty()


def test_parses_connector_options_from_kafka_url(spark):
    bus = open_bus(spark, "kafka://one:9092,two:9092?kafka.security.protocol=SSL")
    assert isinstance(bus, KafkaBus)
    assert bus.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    with pytest.raises(ValueError, match="step_rows"):
        open_bus(spark, "kafka://one:9092?maxOffsetsPerTrigger=10")


def test_kafka_rows_preserve_per_key_order_and_origin(spark):
    sent = to_kafka_rows(make_numbered_messages(spark, 20))
    kafka_source_columns = {
        "key": col("key").cast("binary"),
        "value": col("value").cast("binary"),
        "partition": spark_partition_id(),
        "offset": monotonically_increasing_id(),
        "timestamp": now(),
    }
    received = from_kafka_rows(sent.withColumns(kafka_source_columns))
    assert received.schema.toNullable() == MESSAGE
    assert received.select("msg_key", "msg_partition").distinct().count() == 2

    sorted_rows = collect_sorted(
        received, "msg_key", "msg_offset", "msg_value", "origin"
    )
    expected_ids = [*range(1, 10), *range(11, 20), 0, 10]
    assert [row[2:] for row in sorted_rows] == [
        (f'{{"id":{message_id}}}',) * 2 for message_id in expected_ids
    ]


@pytest.mark.parametrize("count", [0, 1, 600])
def test_replay_delivers_rows_exactly_once_in_order_with_tied_timestamps(
    spark, folder, count
):
    events = make_archive_df(
        spark, [make_event(at(-seq // 250)) for seq in range(count)]
    )
    inbox = folder / "inbox"
    batch_ids = list(replay.replay_in_batches(events, TIME_ORDER, inbox, max_rows=100))
    assert len(batch_ids) == max(3, count // 100)
    batches = [
        collect_sorted(batch_dir.read(ARCHIVED_EVENT), *TIME_ORDER)
        for batch_dir in inbox.glob("batch=*")
    ]
    assert [row for batch in batches for row in batch] == collect_sorted(
        events, *TIME_ORDER
    )
    assert all(len(batch) < 250 for batch in batches)
