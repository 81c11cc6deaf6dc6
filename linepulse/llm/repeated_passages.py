"""Passage-level deduplication using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Its *anchor* is its minimizer, the minimum hash
of the shorter n-grams it contains, so identical windows share an anchor. There are four steps:

1. Compute anchors for all documents and assign each repeated anchor a routing key (``home``).
   Extract the *segments* (``stretches``) whose windows have such anchors and tag them with that
   key. Windows outside these segments are unique, and all copies of a window share a routing key.
2. Count the windows in the segments to confirm which are duplicated, and merge adjacent duplicated
   windows into *passages* as long as they always occur together.
3. Shard the passages by routing key and compile them into automata. Scan the segments with the
   same keys to locate every byte-exact occurrence. Routing text only to the automata that can
   match it keeps the work linear as the number of shards grows.
4. Remove all but the earliest occurrence of each passage.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from linepulse.llm.batches import flat_map_texts, sanitize_utf8, with_text_results
from linepulse.llm.frames import (
    prefiltered_left_join,
    document_key,
    skew_join,
    shuffle_partitions,
    temp_column_name,
)
from linepulse.llm.words import combine_hashes, ngram_hashes, tokenize
from linepulse.storage import materialize, materialize_step

WINDOW_WORDS = 20

# Maximum windows per segment. Longer segments are split with overlap so that no window is lost.
_SEGMENT_WINDOWS = 256
# An automaton uses about 100 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 2**20
_STREAMED_BYTES = 16 * 2**20
_SHARDS_PER_TASK = 4


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each word covered by a ``window``-word n-gram that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by document id, then start offset, and are detected on the original input, before any removal.
    Adds or replaces ``kept_text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed_spans`` (``start`` and ``stop`` as zero-based word offsets).

    Null or blank text has no words and produces an empty ``kept_text``. Duplicate rows count as one
    document, so they get the same result and are not deduplicated against each other. Null ids sort
    last, and different texts sharing an id are ordered by text hash. Empty input returns no rows.
    """
    key = temp_column_name("key")
    spans_column = temp_column_name("repeats")
    spans = find_repeated_passages(docs, window, id_column, text_column).toDF(
        key, spans_column
    )
    joined = prefiltered_left_join(
        docs.withColumn(key, document_key(id_column, text_column)), spans, key
    )
    schema = (
        "kept_text string, n_words long, n_removed long, "
        "removed_spans array<struct<start int, stop int>>"
    )
    deduplicated = with_text_results(
        joined, text_column, lambda: _remove_spans, schema, col(spans_column)
    )
    return deduplicated.drop(key, spans_column)


def find_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``document`` that repeats earlier text, with sorted duplicate word ``spans``."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    doc_key = document_key(id_column, text_column)
    texts = docs.select(
        xxhash64(doc_key).alias("doc"),
        doc_key.alias("document"),
        sanitize_utf8(text_column).alias("text"),
    )

    def compute_spans() -> DataFrame:
        routes = materialize_step(lambda: _routes(texts, window), "routes")
        segments = materialize_step(
            lambda: _build_segments(texts, routes, window), "stretches"
        )
        passages = materialize_step(
            lambda: _build_passages(segments, window), "passages"
        )
        return _duplicate_spans(
            materialize_step(lambda: _locate_passages(passages, segments), "found")
        )

    return materialize_step(compute_spans, "repeats")


def _routes(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's ``runs`` of windows with a repeated anchor, and their routing keys.

    The routing key is the minimum hash of the documents containing the anchor, so a copied text
    has the same key throughout.
    """
    anchors = flat_map_texts(
        texts.select("doc", "text"),
        partial(_anchor_runs, window=window),
        "anchor long, doc long, start int, windows int, places int",
    )
    anchors = materialize(anchors, "anchors")
    routing_keys = anchors.groupBy("anchor").agg(
        F.min("doc").alias("home"), F.sum("places").alias("n")
    )
    routing_keys = materialize(routing_keys.where("n > 1").drop("n"), "homes")
    runs = array_sort(collect_set(struct("start", "windows", "home")))
    return (
        skew_join(anchors, routing_keys, "anchor")
        .groupBy("doc")
        .agg(runs.alias("runs"))
    )


def _anchor_runs(batch: pa.RecordBatch, window: int) -> list[np.ndarray]:
    """Return runs of consecutive windows sharing an anchor, with its occurrence count per run."""
    words = tokenize(batch["text"])
    starts = words.run_starts(window)
    ngram_size = (window + 1) // 2
    hashes = ngram_hashes(words.hashes(), ngram_size)
    min_hashes = hashes
    for _ in range(window - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    anchors = min_hashes[starts]
    rows = words.owners()[starts]

    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    # An anchor that slides out of the window may occur again later in the same run.
    is_new_occurrence = is_run_start | np.roll(hashes[starts] == anchors, 1)
    run_ids = np.cumsum(is_run_start) - 1
    return [
        anchors[is_run_start].view(np.int64),
        batch["doc"].to_numpy()[rows[is_run_start]],
        starts[is_run_start] - words.firsts[rows[is_run_start]],
        np.bincount(run_ids),
        np.bincount(run_ids[is_new_occurrence]),
    ]


def _build_segments(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract the routed text as segments with unique ids, with one space after each word."""
    segment_fields = StructType.fromDDL("home long, start int, text binary")
    schema = StructType([texts.schema["document"], *segment_fields])
    routed = skew_join(texts, routes, "doc")
    segments = flat_map_texts(routed, partial(_extract_segments, window=window), schema)
    return segments.withColumn("stretch", monotonically_increasing_id())


def _extract_segments(batch: pa.RecordBatch, window: int) -> list:
    words = tokenize(batch["text"])
    rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths().to_numpy())
    starts, lengths, keys = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    run_offsets = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    rows, keys, starts = (np.repeat(values, lengths) for values in (rows, keys, starts))
    starts = starts + run_offsets
    # A run can only extend past the end of the text if two document hashes collide.
    in_bounds = starts + window <= np.diff(words.firsts)[rows]
    rows, keys, starts = rows[in_bounds], keys[in_bounds], starts[in_bounds]

    indices = np.arange(len(rows))
    is_boundary = np.ones(len(rows), bool)
    is_boundary[1:] = (
        (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]) | (np.diff(starts) != 1)
    )
    offsets_from_boundary = indices - np.maximum.accumulate(
        np.where(is_boundary, indices, 0)
    )
    first_indices = np.flatnonzero(offsets_from_boundary % _SEGMENT_WINDOWS == 0)
    stops = (
        starts[first_indices] + np.diff(first_indices, append=len(rows)) + window - 1
    )
    texts = words.cut(rows[first_indices], starts[first_indices], stops)
    return [
        batch["document"].take(rows[first_indices]),
        keys[first_indices],
        starts[first_indices],
        texts,
    ]


def _build_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Extract each confirmed duplicate passage from the first segment that contains it."""
    windows = flat_map_texts(
        stretches.select("stretch", "home", "text"),
        partial(_hashed_windows, window=window),
        "content long, address long, next_word int",
    )
    window_counts = windows.groupBy("content").agg(
        F.min("address").alias("address"),
        count("*").alias("copies"),
        (F.min("next_word") != F.max("next_word")).alias("forks"),
    )
    duplicates = window_counts.where("copies > 1").select(
        expr(f"address DIV {_SEGMENT_WINDOWS}").alias("stretch"),
        expr(
            f"(2 * copies + int(forks)) * {_SEGMENT_WINDOWS} + address % {_SEGMENT_WINDOWS}"
        ),
    )
    metadata = (
        duplicates.toDF("stretch", "mark").repartition("stretch").groupBy("stretch")
    )
    metadata = materialize(metadata.agg(collect_list("mark").alias("marks")), "marks")
    return flat_map_texts(
        skew_join(stretches.select("stretch", "home", "text"), metadata, "stretch"),
        partial(_extract_passages, window=window),
        "passage long, home long, text binary",
    )


def _hashed_windows(batch: pa.RecordBatch, window: int) -> list[np.ndarray]:
    words = tokenize(batch["text"])
    hashes = words.hashes()
    starts = words.run_starts(window)
    rows = words.owners()[starts]
    routing_keys = batch["home"].to_numpy().view(np.uint64)[rows]
    content_hashes = combine_hashes(ngram_hashes(hashes, window)[starts], routing_keys)
    addresses = (
        batch["stretch"].to_numpy()[rows] * _SEGMENT_WINDOWS
        + starts
        - words.firsts[rows]
    )
    next_word_hashes = hashes.take(starts + window, mode="clip").astype(np.int32) | 1
    is_last = starts + window == words.firsts[rows + 1]
    return [
        content_hashes.view(np.int64),
        addresses,
        np.where(is_last, 0, next_word_hashes),
    ]


def _extract_passages(batch: pa.RecordBatch, window: int) -> list:
    """Merge adjacent duplicated windows into passages.

    Each value in ``marks`` packs a window's occurrence count, branching flag and offset. Two
    adjacent windows always occur together if their counts are equal and the first is always
    followed by the same word.
    """
    rows = np.repeat(np.arange(len(batch)), batch["marks"].value_lengths().to_numpy())
    packed_stats, offsets = np.divmod(
        batch["marks"].flatten().to_numpy(), _SEGMENT_WINDOWS
    )
    sort_order = np.argsort(rows * _SEGMENT_WINDOWS + offsets)
    offsets, (counts, branch_flags) = offsets[sort_order], np.divmod(
        packed_stats[sort_order], 2
    )
    is_adjacent = (np.diff(rows) == 0) & (np.diff(offsets) == 1)
    can_merge = is_adjacent & (np.diff(counts) == 0) & (branch_flags[:-1] == 0)
    first_indices = np.flatnonzero(np.concatenate([[True], ~can_merge]))
    lengths = np.diff(first_indices, append=len(rows)) + window - 1
    rows = rows[first_indices]
    offsets = offsets[first_indices]
    return [
        batch["stretch"].to_numpy()[rows] * _SEGMENT_WINDOWS + offsets,
        batch["home"].take(rows),
        tokenize(batch["text"]).cut(rows, offsets, offsets + lengths),
    ]


def _locate_passages(passages: DataFrame, stretches: DataFrame) -> DataFrame:
    """Find passage occurrences by scanning each shard's segments with its automata.

    Skewed shards are salted on both sides: passages by ``part`` and segments by ``portion``. Each
    side is replicated across the other's salts, so every pair is matched in a bounded-size group.
    """
    total_bytes = F.sum(octet_length("text"))
    passage_bytes, segment_bytes = (
        df.agg(total_bytes).first()[0] or 1 for df in (passages, stretches)
    )
    num_shards = max(
        2 * passage_bytes // _AUTOMATON_BYTES,
        _SHARDS_PER_TASK * shuffle_partitions(passages),
    )
    bucket_bytes = min(2 * segment_bytes // num_shards + 1, _STREAMED_BYTES)
    shard = pmod(xxhash64("home"), lit(num_shards)).alias("shard")

    def count_buckets(target_bytes: int) -> Column:
        return least(ceil(total_bytes / target_bytes), count("*"))

    passage_buckets = passages.groupBy(shard).agg(
        count_buckets(_AUTOMATON_BYTES).alias("parts")
    )
    segment_buckets = stretches.groupBy(shard).agg(
        count_buckets(bucket_bytes).alias("portions")
    )
    bucket_counts = materialize(passage_buckets.join(segment_buckets, "shard"), "grid")

    def salt_and_group(
        df: DataFrame, id_column: str, salt: str, other_salt: str
    ) -> GroupedData:
        salted = skew_join(df.withColumn("shard", shard), bucket_counts, "shard")
        salted = salted.withColumn(salt, pmod(xxhash64(id_column), col(f"{salt}s")))
        salted = salted.withColumn(
            other_salt, explode(sequence(lit(0), col(f"{other_salt}s") - 1))
        )
        return salted.drop("home", "parts", "portions").groupBy(
            "shard", "part", "portion"
        )

    match_fields = StructType.fromDDL("passage long, start int, stop int")
    groups = salt_and_group(passages, "passage", "part", "portion").cogroup(
        salt_and_group(stretches, "stretch", "portion", "part")
    )
    return groups.applyInArrow(
        _match_passages, StructType([stretches.schema["document"], *match_fields])
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Return the passage occurrences in one cogroup.

    Only a passage's first match in the group can be the globally earliest. Later matches are known
    duplicates, so they get a null passage id and are merged where they overlap or touch. Segments
    are deduplicated first so that duplicate input rows do not count as repeats of each other.
    """
    keys = stretches.select(["document", "start"]).flatten()
    indexed = keys.append_column("row", pa.array(np.arange(keys.num_rows)))
    distinct = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    sorted_keys = distinct.sort_by([(name, "ascending") for name in keys.column_names])
    stretches = stretches.take(sorted_keys["row_min"])
    seen, first_matches, repeats = set(), [], []
    for row, passage_id, start, stop in _occurrences(passages, stretches):
        if passage_id not in seen:
            seen.add(passage_id)
            first_matches.append([row, passage_id, start, stop])
        elif (
            repeats
            and repeats[-1][0] == row
            and repeats[-1][2] <= start <= repeats[-1][3]
        ):
            repeats[-1][3] = stop
        else:
            repeats.append([row, None, start, stop])
    fields = {
        "row": pa.int64(),
        "passage": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
    matches = pa.Table.from_struct_array(
        pa.array(map(tuple, first_matches + repeats), pa.struct(fields))
    )
    return matches.set_column(0, "document", stretches["document"].take(matches["row"]))


def _occurrences(
    passages: pa.Table, stretches: pa.Table
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (segment row, passage id, start, stop) for each match.

    Every word has a space on both sides, so the automaton only matches whole words.
    """

    def decode_and_pad(texts: pa.ChunkedArray) -> Iterator[str]:
        return (" " + text.decode("latin-1") for text in texts.to_pylist())

    if not passages.num_rows:
        return
    automaton = ahocorasick.Automaton()
    for passage_id, text in zip(
        passages["passage"].to_pylist(), decode_and_pad(passages["text"])
    ):
        automaton.add_word(text, (passage_id, text.count(" ") - 1))
    automaton.make_automaton()
    starts = stretches["start"].to_pylist()
    for row, text in enumerate(decode_and_pad(stretches["text"])):
        stop, cursor = starts[row], 0
        for end, (passage_id, length) in automaton.iter(text):
            stop = stop + text.count(" ", cursor, end)
            cursor = end
            yield row, passage_id, stop - length, stop


def _duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Return each document's sorted match spans, excluding each passage's earliest occurrence."""
    position = struct("document", "start")
    is_candidate = col("passage").isNotNull()
    earliest = (
        occurrences.where(is_candidate)
        .groupBy("passage")
        .agg(F.min(position).alias("earliest"))
    )
    candidates = skew_join(
        occurrences.where(is_candidate), materialize(earliest, "earliest"), "passage"
    )
    duplicates = candidates.where(position != col("earliest")).drop("earliest")
    spans = sort_array(collect_set(struct("start", "stop"))).alias("spans")
    return (
        occurrences.where(~is_candidate)
        .unionByName(duplicates)
        .groupBy("document")
        .agg(spans)
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> Iterator[tuple]:
    words, results = tokenize(texts), []
    text_bytes = words.spaced.tobytes()
    row_offsets = words.firsts.tolist()
    for (start, end), spans in zip(
        pairwise(row_offsets), repeats.to_pylist(), strict=True
    ):
        byte_offsets, text_parts, merged_spans, cursor = (
            words.bounds[start : end + 1],
            [],
            [],
            0,
        )
        for span in spans or []:
            if not merged_spans or span["start"] > cursor:
                text_parts.append(
                    text_bytes[byte_offsets[cursor] : byte_offsets[span["start"]]]
                )
                merged_spans.append(span)
            cursor = merged_spans[-1]["stop"] = max(cursor, span["stop"])
        text_parts.append(text_bytes[byte_offsets[cursor] : byte_offsets[-1]])
        num_removed = sum(span["stop"] - span["start"] for span in merged_spans)
        results.append(
            (b"".join(text_parts)[:-1], end - start, num_removed, merged_spans)
        )
    return zip(*results)
