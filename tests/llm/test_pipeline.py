"""End-to-end tests for the corpus pipeline. The toxic text and PII are synthetic."""

import random

import pytest

import corpus_pipeline
from linepulse.llm.corpus import TABLES, read_corpus
from linepulse.sources.datasets import dataset_path
from linepulse.storage import materialize
from tests.builders import collect_sorted
from tests.llm.builders import generate_text, rows, with_conflicting_columns

CLEAN, TOXIC = range(60), range(100, 140)
COPY, LEAK, PRIVATE, NULL, EMPTY, LONG = range(200, 206)
KEPT = [None, *CLEAN, PRIVATE, NULL, LONG]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(14)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    question = generate_text(rng, 15)
    texts = {doc_id: generate_text(rng, 60) for doc_id in [None, *CLEAN]}
    texts |= {doc_id: f"{generate_text(rng, 40)} you soggy turnip" for doc_id in TOXIC}
    texts |= {
        COPY: texts[3].upper(),
        LEAK: f"{generate_text(rng, 30)} {question}",
        PRIVATE: f"{generate_text(rng, 30)} born May 5, 1990",
        NULL: None,
        EMPTY: "",
        LONG: generate_text(rng, 20_000),
    }
    rows_by_table = {
        "documents": [
            (doc_id, text, None, None, None)
            for doc_id, text in [*texts.items(), (5, texts[5])]
        ],
        "labels": [
            (doc_id, 1, int(doc_id in TOXIC)) for doc_id in [*CLEAN[:50], *TOXIC[:30]]
        ],
        "benchmark": [(1, question), (2, None)],
    }
    for name, values in rows_by_table.items():
        rows(spark, TABLES[name], values).write.parquet(dataset_path(corpus_dir, name))
    return corpus_dir


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, corpus):
    docs = with_conflicting_columns(
        read_corpus(spark, corpus, "documents"), "score", "pseudonyms", "n_hit"
    )
    columns, dropped_ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus), "stage")
        dropped_ids.append(
            set(collect_sorted(input_docs, "doc_id"))
            - set(collect_sorted(docs, "doc_id"))
        )
        assert docs.columns == columns
    assert dropped_ids == [set(TOXIC), {COPY, EMPTY}, {LEAK}, set()]
    [(text, n_chars)] = collect_sorted(
        docs.where(f"doc_id = {PRIVATE}"), "text", "n_chars"
    )
    assert "May 5, 1990" not in text and n_chars == len(text)


def test_pipeline_packs_each_retained_document_once(spark, corpus):
    assert (
        collect_sorted(corpus_pipeline.run(spark, corpus).where("piece = 0"), "doc_id")
        == KEPT
    )


def test_all_stages_handle_empty_input(spark, corpus):
    empty_docs = rows(spark, TABLES["documents"], [])
    assert all(
        stage(spark, empty_docs, corpus).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
