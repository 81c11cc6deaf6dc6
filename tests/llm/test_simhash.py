"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from linepulse.llm import simhash
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    rows,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def reference_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", range(8))
def test_ring_chains_cover_pairs_within_hamming_distance(distance):
    rng = random.Random(11)
    chains = simhash.ring_chains(distance)
    exhaustive_cases = list(combinations(range(64), min(distance, 2)))
    for bits in [
        *exhaustive_cases,
        *(rng.sample(range(64), distance) for _ in range(3000)),
    ]:
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            not diff_mask & c.equal and (diff_mask & c.loose).bit_count() <= 1
            for c in chains
        )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_produce_same_components_as_all_pairs_reference(
    spark, configure, distance
):
    rng = random.Random(12)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randrange(1, 5))
        values.append(rng.choice(values[:60]) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted({value - 2**63 for value in values})
    fingerprints = rows(spark, "fingerprint long", [(value,) for value in values])
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    links = simhash.link_fingerprints(fingerprints, distance).distinct()
    actual = [(values.index(a), values.index(b)) for a, b in links.collect()]
    expected = reference_near_duplicate_pairs(values, distance)
    assert reference_connected_components(
        len(values), actual
    ) == reference_connected_components(len(values), expected)


def test_near_duplicate_groups_are_transitive(spark, large_tables):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE  two",
        "a b c d",
        generate_text(rng, 70_000),
        generate_text(rng, 400),
    ]
    for _ in range(60):
        texts.append(f"{texts[-1]} {generate_text(rng, rng.randrange(3))}")
    groups = simhash.near_duplicate_groups(
        with_conflicting_columns(make_numbered_docs(spark, texts), "fingerprint")
    )
    actual = sorted(
        (row.document.id, row.fingerprint % 2**64, row.leader.id)
        for row in groups.collect()
    )

    expected = [fingerprint(text) for text in texts]
    component_ids = reference_connected_components(
        len(texts), reference_near_duplicate_pairs(expected, 2)
    )
    assert actual == list(zip(range(len(texts)), expected, component_ids, strict=True))
    assert len(set(component_ids)) < len(set(expected)) - 10


def test_drop_near_duplicates_keeps_one_row_per_group(spark, large_tables):
    values = [
        (None, "a"),
        (4, "A"),
        (4, "A"),
        (4, "b"),
        (None, "c"),
        (None, "c"),
        (7, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(documents(spark, values), "leader", "group_rows")
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (None, "c"),
        (4, "A"),
        (4, "b"),
        (6, ""),
    ]
    assert simhash.drop_near_duplicates(make_numbered_docs(spark, [])).isEmpty()
