"""Tests that shards are balanced, have contiguous slots and colocate linked documents."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from linepulse.llm import sharding
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    rows,
    with_conflicting_columns,
)


def validate_and_get_shard_sizes(manifest):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, size in collect_sorted(manifest, "shard", "slot", "size"):
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return shard_sizes


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(5, 40)) for _ in range(700)]
    texts += texts[:30] * 3 + [texts[40]] * 500
    manifest = sharding.shard_documents(make_numbered_docs(spark, texts), 8)

    shard_sizes = validate_and_get_shard_sizes(manifest)
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.03 * min(shard_sizes.values())
    shards_by_text = defaultdict(Counter)
    for doc_id, shard in collect_sorted(
        manifest.select("document.id", "shard"), "id", "shard"
    ):
        shards_by_text[texts[doc_id]][shard] += 1
    assert sum(len(shards_by_text[text]) == 1 for text in texts[:30]) >= 24
    assert max(shards_by_text[texts[40]].values()) > 1.5 * 500 / 8


def test_edge_cut_beats_random_assignment_when_shards_are_full(spark, large_tables):
    groups = [range(start, start + 4) for start in range(0, 400, 4)]
    pairs = [(a, b) for group in groups for a in group for b in group if a < b]
    links = rows(
        spark, "source long, target long", [*pairs, (1, None), (1, 999), (2, 2)]
    )
    docs = make_numbered_docs(spark, [f"text {doc_id:03d}" for doc_id in range(400)])
    manifest = sharding.shard_documents(docs, 2, links, passes=2)

    assert max(validate_and_get_shard_sizes(manifest).values()) <= 1.02 * 400 * 9 / 2
    shard_by_doc = dict(
        collect_sorted(manifest.select("document.id", "shard"), "id", "shard")
    )
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in pairs) < 0.15 * len(pairs)


def test_edge_case_rows_are_assigned_slots_and_written_to_shards(spark, tmp_path):
    values = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000]),
        (None, "One"),
        (3, "One"),
        (3, "Other"),
    ]
    docs = with_conflicting_columns(
        documents(spark, values), "node", "size", "shard", "slot"
    )
    manifest = sharding.shard_documents(docs, 3)
    validate_and_get_shard_sizes(manifest)
    contents = [(text or "").encode() for _, text in values]
    expected = sorted((len(content) + 1, zlib.crc32(content)) for content in contents)
    assert collect_sorted(manifest, "size", "text_crc32") == expected

    sharding.write_shards(docs, manifest, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written, "doc_id", "text") == collect_sorted(
        docs, "doc_id", "text"
    )
    assert collect_sorted(written, "shard", "slot") == collect_sorted(
        manifest, "shard", "slot"
    )


def test_empty_input_returns_empty_manifest(spark):
    assert sharding.shard_documents(make_numbered_docs(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        sharding.shard_documents(make_numbered_docs(spark, []), 0)
