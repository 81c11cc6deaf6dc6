"""Tests for passage deduplication against a brute-force sliding window reference."""

import random

import pytest

from linepulse.llm import repeated_passages
from linepulse.llm.repeated_passages import remove_repeated_passages
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    with_conflicting_columns,
)


def reference_passage_dedup(texts, window):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            phrase = tuple(words[start : start + window])
            if phrase in seen:
                removed.update(range(start, start + window))
            seen.add(phrase)
        kept_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), kept_text.decode()))
    return results


def make_overlapping_corpus():
    """Build texts with exact and near duplicates, excerpts, repetition and random overlaps."""
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randrange(10, 700)) for _ in range(12)]
    for _ in range(90):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = generate_text(rng, 1, 3)
        start = rng.choice([0, rng.randrange(len(words))])
        texts.append(
            "\n".join(words[start:]) + " " + generate_text(rng, rng.randrange(30))
        )
    texts += [generate_text(rng, 400, 2) for _ in range(10)]
    texts += [
        "a " * 19,
        "a " * 20,
        "a " * 21,
        "é 🌡 c " * 400,
        generate_text(rng, 23) * 2,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 400_000)} {texts[0]}",
    ]


@pytest.mark.parametrize(("window", "plan"), [(20, "configure"), (7, "large_tables")])
def test_passage_deduplication_matches_reference(
    spark, request, monkeypatch, window, plan
):
    request.getfixturevalue(plan)
    monkeypatch.setattr(repeated_passages, "_AUTOMATON_BYTES", 3000)
    texts = make_overlapping_corpus()
    deduplicated = remove_repeated_passages(make_numbered_docs(spark, texts), window)
    assert collect_sorted(
        deduplicated, "doc_id", "n_words", "n_removed", "kept_text"
    ) == reference_passage_dedup(texts, window)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    values = [(None, "x a b c"), (5, "a b c"), (5, "a b c"), (7, "b c d a b")]
    docs = with_conflicting_columns(
        documents(spark, values), "runs", "spans", "kept_text"
    )
    assert collect_sorted(
        remove_repeated_passages(docs, 2),
        "doc_id",
        "kept_text",
        "removed_spans",
        "spans",
    ) == [
        (None, "x", [{"start": 1, "stop": 4}], "extra"),
        (5, "a b c", [], "extra"),
        (5, "a b c", [], "extra"),
        (7, "d", [{"start": 0, "stop": 2}, {"start": 3, "stop": 5}], "extra"),
    ]


def test_duplicate_rows_in_same_automaton_keep_their_text(spark):
    rng = random.Random(11)
    # Use enough texts to balance the shards, so none is split in a way that separates duplicate rows.
    texts = [generate_text(rng, 30) for _ in range(600)]
    texts += [
        texts[0],
        generate_text(rng, 25) + f" {texts[1]}",
        f"{generate_text(rng, 300)} " * 2,
    ]
    deduplicated = remove_repeated_passages(documents(spark, [*enumerate(texts)] * 3))
    actual = collect_sorted(deduplicated, "doc_id", "n_words", "n_removed", "kept_text")
    assert actual == sorted(reference_passage_dedup(texts, 20) * 3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_numbered_docs(spark, [])).isEmpty()
