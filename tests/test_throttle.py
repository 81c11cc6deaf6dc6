"""Tests for anchor-based batch and streaming deduplication against a row-by-row reference model."""

import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from linepulse.functions.instants import EPOCH
from linepulse.operators.blocks import MIN_BLOCK_ROWS_SETTING
from linepulse.operators.throttle import apply_throttle
from linepulse.operators.validation import (
    RETRANSMISSION_RULE,
    drop_retransmissions,
    validate_messages,
)
from linepulse.schemas import ARCHIVED_EVENT
from linepulse.sinks.files import append_once
from linepulse.sources.datasets import stream_table
from linepulse.streaming.runtime import StreamConfig
from linepulse.streaming.throttle import StreamDeduplicator
from tests.builders import (
    ABSENT,
    make_archive_df,
    at,
    make_envelope,
    make_event,
    make_messages_df,
    collect_sorted,
    append_to_table,
    make_uplink,
)
from tests.comparison import assert_same_table


def model(events):
    """Compute the expected (arrival_seq, accepted, anchor_arrival_seq) one event at a time."""
    anchors, results = {}, []
    for seq, event in enumerate(events):
        key = event["dev_eui"], event["f_cnt"]
        millis = (event["edge_ingest_time"] - EPOCH) // timedelta(milliseconds=1)
        anchor_seq, anchor_millis = anchors.get(key, (None, -math.inf))
        accepted = millis - anchor_millis > 30 * 60_000
        results.append((seq, accepted, anchor_seq))
        if accepted:
            anchors[key] = seq, millis
    return results


def generate_skewed_uplinks(count):
    """Generate uplinks, some late or duplicated, with half on one hot key (a stuck frame counter)."""
    rng, events = random.Random(3), []
    for i in range(count):
        time = at(
            i - rng.choice([0, 0, 0, 1, 45, 300]),
            microseconds=rng.choice([0, 999, 1000]),
        )
        key = (
            ("stuck", 7) if i % 2 else (rng.choice("abc"), rng.randrange(-20, 20) * 100)
        )
        events += [make_event(time, dev_eui=key[0], f_cnt=key[1])] * rng.choice(
            [1, 1, 1, 3]
        )
    return events


def run_throttled_stream(spark, folder, batches, allowed_lateness=None):
    """Stream the batches in order, restarting the query for each, and return the accepted rows."""
    stream_config = StreamConfig((folder / "checkpoint").path)
    seq = 0

    def write_batch(batch_df, label):
        with make_deduplicator(folder, allowed_lateness).kept(
            batch_df, label
        ) as deduplicated_df:
            append_once(deduplicated_df, folder / "out", label)

    for batch in batches:
        source_path = append_to_table(make_archive_df(spark, batch, seq), folder / "in")
        seq += len(batch)
        stream_df = stream_table(spark, source_path, ARCHIVED_EVENT)
        stream_config.for_each_batch(stream_df, "test", write_batch).awaitTermination()
    return (folder / "out").read(ARCHIVED_EVENT)


def make_deduplicator(folder, allowed_lateness=None):
    return StreamDeduplicator(
        folder / "state",
        RETRANSMISSION_RULE,
        ["arrival_seq"],
        allowed_lateness,
        merge_every=2,
    )


def test_anchor_is_last_accepted_row(spark):
    times_by_device = {
        "steady": [at(minute) for minute in (0, 20, 30, 40, 60, 71)],
        "same-millisecond": [at(0), at(30, microseconds=999)],
        "next-millisecond": [at(0, microseconds=999), at(30, milliseconds=1)],
        "backwards": [at(60), at(0)],
    }
    events = [
        make_event(time, dev_eui=device, f_cnt=1)
        for device, times in times_by_device.items()
        for time in times
    ]
    accepted_df = apply_throttle(
        make_archive_df(spark, events), RETRANSMISSION_RULE, ["arrival_seq"]
    ).where("accepted")
    assert collect_sorted(accepted_df, "arrival_seq") == [0, 3, 5, 6, 8, 9, 10]


@pytest.mark.parametrize(
    "block_rows", [50_000, 60, 4], ids=["whole", "cut-and-walked", "cut-and-doubled"]
)
def test_accepted_flags_and_anchors_match_reference_model(spark, configure, block_rows):
    configure(MIN_BLOCK_ROWS_SETTING, block_rows)
    events = generate_skewed_uplinks(500)
    events_df = make_archive_df(spark, events)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    flagged_df = apply_throttle(
        events_df, RETRANSMISSION_RULE, ["arrival_seq"], recall=["arrival_seq"]
    )
    assert collect_sorted(
        flagged_df, "arrival_seq", "accepted", "anchor_arrival_seq"
    ) == model(events)


def test_incomplete_message_suppresses_duplicates_but_parse_failure_does_not(spark):
    no_counter_envelope = make_envelope(body=make_uplink(fCnt=ABSENT))
    envelopes = [
        make_envelope(at(0), make_uplink(fCnt=1), metric=None),
        make_envelope(at(1), make_uplink(fCnt=1)),
        make_envelope(at(0), make_uplink(fCnt=2, time="soon")),
        make_envelope(at(1), make_uplink(fCnt=2)),
        make_envelope(at(1), make_uplink(fCnt=2), metric="HUMIDITY"),
        no_counter_envelope,
        no_counter_envelope,
    ]
    deduplicated_df = drop_retransmissions(
        validate_messages(make_messages_df(spark, envelopes))
    )
    expected = [(0, "NULL_EVENT"), (2, "PARSE_FAILED"), (3, None), (5, None), (6, None)]
    assert collect_sorted(deduplicated_df, "msg_offset", "reason") == expected


def test_stream_matches_reference_model_across_restarts(spark, folder, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    events = generate_skewed_uplinks(300)
    deduplicated_df = run_throttled_stream(
        spark, folder, [events[n : n + 120] for n in range(0, len(events), 120)]
    )
    assert collect_sorted(deduplicated_df, "arrival_seq") == [
        seq for seq, accepted, _ in model(events) if accepted
    ]


def test_hot_key_with_increasing_timestamps_is_split_across_tasks(
    spark, folder, configure
):
    configure(MIN_BLOCK_ROWS_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    batch_df = spark.range(30_000).select(
        col("id").alias("arrival_seq"),
        lit("a1").alias("dev_eui"),
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("f_cnt"),
        timestamp_seconds("id").alias("edge_ingest_time"),
    )
    for _ in ("first attempt", "retry"):
        with make_deduplicator(folder).kept(batch_df, "batch") as deduplicated_df:
            assert collect_sorted(
                deduplicated_df.where("f_cnt = 0"), "arrival_seq"
            ) == list(range(0, 30_000, 1803))
    flagged_df = spark.read.parquet((folder / "state/verdicts-batch").path)
    assert (
        max(collect_sorted(flagged_df.groupBy("_metadata.file_name").count(), "count"))
        < 30_000 / 6
    )


def test_stream_with_lateness_bound_evicts_state_as_time_advances(spark, folder):
    deduplicator = StreamDeduplicator(
        folder, RETRANSMISSION_RULE, ["arrival_seq"], timedelta(hours=1)
    )
    for day in range(3):
        with deduplicator.kept(
            make_archive_df(spark, [make_event(at(days=day), f_cnt=day)], day), str(day)
        ) as deduplicated_df:
            assert deduplicated_df.count() == 1
    assert collect_sorted(deduplicator.anchors(ARCHIVED_EVENT), "f_cnt") == [1, 2]
    assert [table.name for table in folder.glob("*")] == ["anchors-1", "verdicts-2"]


def test_stream_passes_rows_through_unchanged(spark, folder):
    events = [
        make_event(
            at(0),
            f_cnt=1,
            value_num=math.nan,
            event_time=datetime(9999, 12, 31, tzinfo=UTC),
        ),
        make_event(
            at(0), f_cnt=2, value_num=None, device_name='"\\🌡', value_bool=False
        ),
        make_event(at(0), f_cnt=None),
        make_event(at(0), f_cnt=None),
    ]
    deduplicated_df = run_throttled_stream(spark, folder, [events])
    assert_same_table(
        deduplicated_df.toArrow(), make_archive_df(spark, events).toArrow()
    )


def test_stream_evicts_only_state_beyond_allowed_lateness(spark, folder):
    initial_events = [
        make_event(EPOCH, f_cnt=9000),
        make_event(at(0), f_cnt=1),
        make_event(at(100), f_cnt=2),
        make_event(at(189), f_cnt=3),
    ]
    repeated_key_events = [
        make_event(at(130), f_cnt=2),
        make_event(at(131), f_cnt=2),
        make_event(at(190), f_cnt=1),
    ]
    later_batches = [
        [make_event(at(days=5), dev_eui="b2", f_cnt=counter)] for counter in (4, 5, 6)
    ]
    deduplicated_df = run_throttled_stream(
        spark,
        folder,
        [initial_events[:2], initial_events[2:], repeated_key_events, *later_batches],
        timedelta(hours=1),
    )
    assert collect_sorted(deduplicated_df, "arrival_seq") == [0, 1, 2, 3, 5, 6, 7, 8, 9]
    assert collect_sorted(
        make_deduplicator(folder).anchors(ARCHIVED_EVENT), "f_cnt"
    ) == [4, 5, 6]
