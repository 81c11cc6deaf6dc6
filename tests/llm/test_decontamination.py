"""Tests for phrase search, proximity search and decontamination against a brute-force scan."""

import random
import re

import pytest

from linepulse.llm import positional_index
from linepulse.llm.decontamination import measure_contamination, drop_contaminated
from linepulse.storage import materialize
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    rows,
    with_conflicting_columns,
)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, items, window):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        terms = words(item)
        width = min(window, len(terms))
        phrases = {
            tuple(terms[n : n + width]) for n in range(len(terms) - width + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + width]) in phrases:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        rows(spark, "item_id long, text string", items), "terms", "words"
    )


@pytest.mark.parametrize(
    "plan", ["configure", "large_tables"], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_reference(spark, request, plan):
    request.getfixturevalue(plan)
    rng = random.Random(5)
    items = list(
        enumerate(generate_text(rng, rng.randrange(3, 9), 6) for _ in range(12))
    )
    items += [
        (20, "ONE"),
        (20, "ONE"),
        (21, None),
        (22, "?!"),
        (23, "école İstanbul"),
        (24, "École"),
    ]
    items += [(None, "isn't it"), (25, "w1 w2 unseen"), (26, "a a a a a")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 60, 6) for _ in range(30)),
        "A, a; a-a a a b " * 50,
    ]
    texts.append("filler " * 30_000 + items[0][1])

    docs = with_conflicting_columns(
        make_numbered_docs(spark, texts), "term", "position", "words", "header"
    )
    report = measure_contamination(
        docs, make_benchmark_df(spark, items), window=4
    ).collect()
    assert len(report) == len(texts)
    for row in report:
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == reference_contamination(
            texts[row.document.id], items, 4
        )
        assert row.n_hit == len(hit_positions)


def test_proximity_search_matches_terms_in_any_order(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 80, 12) for _ in range(10)]
    queries = list(enumerate([["w1", "w2", "w3"], ["w4", "w4"], ["w5", "unseen"], []]))
    index = materialize(
        positional_index.build_index(make_numbered_docs(spark, texts)), "index"
    )
    matches = positional_index.find_nearby(
        index, rows(spark, "query long, terms array<string>", queries), 5
    )
    matches = matches.join(positional_index.indexed_documents(index), "doc").select(
        "*", "document.id"
    )
    assert collect_sorted(matches, "query", "id", "start") == [
        (query, doc_id, start)
        for query, terms in queries
        for doc_id, text in enumerate(texts)
        for start, word in enumerate(text.split())
        if word in terms and set(terms) <= set(text.split()[start : start + 5])
    ]


def test_document_order_index_requires_no_sort_or_shuffle(spark, capsys):
    docs = materialize(make_numbered_docs(spark, ["a b"]), "documents")
    positional_index.build_index(docs, by_term=False).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and "Sort" not in plan and "Exchange" not in plan


def test_document_order_index_hit_counts_match_reference(spark):
    rng = random.Random(7)
    texts = [None, *(generate_text(rng, 40, 5) for _ in range(20))]
    items = [(1, "w1 w2 w3 w4")]
    report = measure_contamination(
        make_numbered_docs(spark, texts),
        make_benchmark_df(spark, items),
        3,
        by_term=False,
    )
    assert {row.document.id: row.n_hit for row in report.collect()} == {
        doc_id: len(reference_contamination(text, items, 3)[1])
        for doc_id, text in enumerate(texts)
    }


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    clean_rows = [(None, "red sky"), (1, "blue fox"), (1, "red hen"), (1, "red hen")]
    docs = with_conflicting_columns(
        documents(
            spark, [*clean_rows, (None, "a red fox"), (1, "Red fox"), (1, "Red fox")]
        )
    )
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, [(1, "red fox")]))
    assert (
        decontaminated.columns,
        collect_sorted(decontaminated, "doc_id", "text"),
    ) == (docs.columns, clean_rows)


def test_handles_empty_benchmark_or_documents(spark):
    assert collect_sorted(
        measure_contamination(
            make_numbered_docs(spark, ["a b"]), make_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [0]
    assert measure_contamination(
        make_numbered_docs(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
