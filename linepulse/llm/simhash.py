"""Near-duplicate detection by SimHash fingerprints, with pigeonring filtering.

The filter follows Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search"
(2018). Split the 64 bits into a ring of m segments. If two fingerprints differ in at most d bits,
then from some segment on, every chain of l consecutive segments differs in at most l * d / m bits.

With m = 2 * (d + 1), a chain starts with segments that must match exactly, followed by segments
that may differ in one bit in total. Fingerprints are therefore partitioned by a chain minus one of
the later segments, and each task probes that segment with every single-bit flip. Only pairs within
a whole chain's thresholds become candidates, and only those get the full Hamming distance check.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, posexplode

from linepulse.llm.batches import with_text_results
from linepulse.llm.frames import (
    prefiltered_left_join,
    document_key,
    skew_join,
    temp_column_name,
)
from linepulse.llm.words import build_translation_table, tokenize
from linepulse.operators.components import connected_components
from linepulse.storage import materialize, materialize_step

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_LOWER_CASE = build_translation_table(lower_case=True)
_SHINGLE_BATCH_SIZE = 2**16
_MAX_SUPPORTED_DISTANCE = 7


class Chain(NamedTuple):
    """Consecutive segments of the ring, as bit masks."""

    equal: int
    """The segments that must match exactly."""
    loose: int
    """The one segment, if any, that may differ in a single bit."""


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with each text's 64-bit SimHash as a long.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in
    over half of the shingles' XXH64 hashes, so a tie leaves it unset. A text shorter than a
    shingle counts as one shingle. Null texts and texts with no words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_fingerprints(texts, shingle_words)]

    return with_text_results(
        docs, text_column, lambda: fingerprint_batch, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, group ``leader`` and ``group_rows``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is a group. Its leader is the key of the member with the smallest id.

    Null texts and texts with no words share fingerprint zero and are linked as usual. Duplicate
    rows are preserved. A null id is the leader only if the group has no other id, and ties on id
    are broken by text hash. Empty input returns no rows; extra columns are ignored.
    """
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        col(text_column).alias("text"),
    )
    fingerprints = materialize(
        with_fingerprints(texts, shingle_words).drop("text"), "fingerprints"
    )
    groups = materialize_step(
        lambda: _non_singleton_groups(fingerprints, max_distance), "groups"
    )
    return skew_join(fingerprints, groups, "fingerprint", "left").select(
        "document",
        "fingerprint",
        coalesce("leader", "document").alias("leader"),
        coalesce("group_rows", lit(1)).alias("group_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the leader of each group from ``near_duplicate_groups``.

    All columns are preserved. If the leader's row is duplicated, an arbitrary copy is kept.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    join_key = temp_column_name("key")
    leader_count = temp_column_name("leading_rows")
    duplicate_keys = (
        groups.where("group_rows > 1")
        .groupBy(col("document").alias(join_key))
        .agg(count_if(col("document") == col("leader")).alias(leader_count))
    )
    duplicate_keys = materialize(
        duplicate_keys.where(col(leader_count) != 1), "verdicts"
    )
    keyed_docs = docs.withColumn(join_key, document_key(id_column, text_column))
    unique_leaders = prefiltered_left_join(keyed_docs, duplicate_keys, join_key).where(
        col(leader_count).isNull()
    )
    deduped_leaders = skew_join(
        keyed_docs, duplicate_keys.where(col(leader_count) > 1), join_key
    ).dropDuplicates([join_key])
    return unique_leaders.unionByName(deduped_leaders).drop(join_key, leader_count)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting near-duplicates among distinct ``fingerprint`` values.

    Each task reduces its matching pairs to one edge per fingerprint, which preserves the connected
    components. At the default distance a bucket fixes at least 42 bits, so it holds at most 2**22
    fingerprints for any corpus.
    """
    chains = ring_chains(max_distance)
    masks = (
        np.array([chain.equal for chain in chains], np.uint64).view(np.int64).tolist()
    )
    buckets = array(
        *(col("fingerprint").bitwiseAND(lit(m).cast("long")) for m in masks)
    )
    entries = fingerprints.select(
        "fingerprint", posexplode(buckets).alias("chain", "bucket")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, chain_ids in _rebatch_by_bucket(batches):
            pairs = [
                pair
                for chain_id in np.unique(chain_ids)
                for pair in _near_pairs(
                    hashes[chain_ids == chain_id], chains[chain_id], max_distance
                )
            ]
            if pairs:
                edges = _to_star_edges(np.concatenate(pairs, axis=1))
                yield pa.record_batch(
                    [nodes.view(np.int64) for nodes in edges], names=["a", "b"]
                )

    partitioned = entries.repartition("chain", "bucket").sortWithinPartitions(
        "chain", "bucket"
    )
    return partitioned.mapInArrow(find_edges, "a long, b long")


def ring_chains(max_distance: int) -> list[Chain]:
    """Return chains such that any pair within ``max_distance`` bits satisfies at least one."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    num_segments = 2 * (max_distance + 1)
    bounds = [_BITS * i // num_segments for i in range(num_segments + 1)]
    segments = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    chains = set()
    for start in range(num_segments):
        ring = list(zip(segments[start:] + segments[:start], thresholds, strict=True))
        chain_mask = sum(segment for segment, threshold in ring if threshold <= 1)
        for probe_mask in [
            segment for segment, threshold in ring if threshold == 1
        ] or [0]:
            chains.add(Chain(chain_mask - probe_mask, probe_mask))
    return sorted(chains)


def _non_singleton_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``leader`` and ``group_rows`` for each fingerprint whose group has multiple rows."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("document").alias("leader"), count("*").alias("group_rows")
    )
    distinct = materialize(distinct, "distinct")
    components = connected_components(link_fingerprints(distinct, max_distance))
    members = skew_join(
        distinct,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("group_rows").alias("group_rows")
    )
    groups = materialize(groups.where("group_rows > 1"), "leaders")
    return skew_join(members.select("fingerprint", "root"), groups, "root").drop("root")


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = tokenize(texts, _LOWER_CASE)
    text_bytes = words.spaced.tobytes()
    majority_bits = np.zeros((len(texts), _BITS), bool)
    for row, (first, end) in enumerate(pairwise(words.firsts.tolist())):
        if first == end:
            continue
        width = min(shingle_words, end - first)
        starts = words.bounds[first : end - width + 1]
        stops = words.bounds[first + width : end + 1] - 1
        bit_counts = np.zeros(_BITS, np.int64)
        for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
            batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
            shingles = [
                text_bytes[a:b]
                for a, b in zip(starts[batch].tolist(), stops[batch].tolist())
            ]
            digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
            bit_counts += bits.sum(axis=0, dtype=np.int32)
        majority_bits[row] = 2 * bit_counts > len(starts)
    return np.packbits(majority_bits).view(">i8").astype(np.int64)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and chain ids from sorted batches without splitting any bucket."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.argmax((entries[1:] == entries[1:, -1:]).all(axis=0))
        yield entries[0, :last_bucket_start].view(np.uint64), entries[
            1, :last_bucket_start
        ]
        pending = entries[:, last_bucket_start:]
    yield pending[0].view(np.uint64), pending[1]


def _near_pairs(
    hashes: np.ndarray, chain: Chain, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of pairs that pass the ``chain`` filter and Hamming distance check."""
    mask = np.uint64(chain.equal | chain.loose)
    hashes = hashes[np.argsort(hashes & mask)]
    keys = hashes & mask
    indices = np.arange(len(hashes))
    for flip_mask in [0, *(1 << bit for bit in range(_BITS) if chain.loose >> bit & 1)]:
        probe_keys = keys ^ np.uint64(flip_mask)
        left = indices
        right = np.maximum(np.searchsorted(keys, probe_keys), indices + 1)
        stop = np.searchsorted(keys, probe_keys, "right")
        while (has_more := right < stop).any():
            left = left[has_more]
            right = right[has_more]
            stop = stop[has_more]
            is_match = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
            yield np.stack([hashes[left[is_match]], hashes[right[is_match]]])
            right = right + 1


def _to_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(pairs, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]
