"""Tests for the toxicity model on held-out labels. The toxic phrases are synthetic."""

import random

import numpy as np

from linepulse.llm import queries, toxicity
from linepulse.llm.corpus import read_corpus
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    rows,
    with_conflicting_columns,
)


def make_labels_df(spark, values):
    return rows(spark, "doc_id long, toxic int", values)


def test_l1_regularization_zeroes_uninformative_weights():
    rng = random.Random(8)
    examples = [
        toxicity.Example(np.array([n % 2, rng.randrange(2, 200)]), np.ones(2), n % 2)
        for n in range(600)
    ]
    weights = toxicity.ftrl_proximal(examples, 200, toxicity.TrainingConfig())
    assert weights[0] < -2 and weights[1] > 2 and np.count_nonzero(weights) < 10
    assert (
        np.count_nonzero(
            toxicity.ftrl_proximal(examples, 200, toxicity.TrainingConfig(l1=0))
        )
        > 180
    )


def test_classifies_held_out_documents(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    scores = queries.toxicity_scores(spark, corpus_dir).where("held_out")
    results = np.array(
        collect_sorted(
            scores.join(read_corpus(spark, corpus_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert (
        results[results[:, 0] == 1, 1].mean() > 0.85
        and results[results[:, 0] == 0, 1].mean() < 0.01
    )


def test_learns_order_sensitive_skip_grams(spark):
    rng = random.Random(9)

    def make_text(is_toxic):
        first, last = ("utter", "turnip") if is_toxic else ("turnip", "utter")
        return f"{generate_text(rng, 9)} {first} {generate_text(rng, 1)} {last} {generate_text(rng, 9)}"

    docs = make_numbered_docs(spark, [make_text(doc_id % 2) for doc_id in range(600)])
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(500)])
    model = toxicity.train_toxicity_model(
        docs, labels, toxicity.TrainingConfig(rows_per_class=200)
    )
    assert len(model.weights) < 20
    assert collect_sorted(toxicity.drop_toxic(docs, model), "doc_id") == list(
        range(0, 600, 2)
    )

    filler = "calm " * 500_000
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, filler]),
        *[(None, f"{filler} UTTER old turnip!")] * 2,
    ]
    scored = toxicity.with_toxicity_scores(
        with_conflicting_columns(documents(spark, edge_case_rows), "score"), model
    )
    toxic_score, duplicate_score, *clean_scores = (
        score for _, score in collect_sorted(scored, "doc_id", "score")
    )
    assert (
        0 < min(clean_scores) and max(clean_scores) < toxic_score == duplicate_score < 1
    )


def test_detects_toxic_passage_at_any_position_in_long_text(spark):
    rng = random.Random(12)

    def make_passage(is_toxic):
        # The toxic phrase is synthetic test data.
        ending = "utter turnip" if is_toxic else "good day"
        return " ".join(f"{generate_text(rng, 18)} {ending}" for _ in range(10))

    docs = make_numbered_docs(
        spark, [make_passage(doc_id % 10 == 0) for doc_id in range(600)]
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(600)]
    )
    model = toxicity.train_toxicity_model(docs, labels)
    texts = [
        f"{generate_text(rng, offset)} {make_passage(is_toxic)} {generate_text(rng, 20_001 - offset)}"
        for offset in (0, 300, 9_999, 20_001)
        for is_toxic in (False, True)
    ]
    assert collect_sorted(
        toxicity.drop_toxic(make_numbered_docs(spark, texts), model), "doc_id"
    ) == [0, 2, 4, 6]


def test_small_mostly_toxic_training_set_flags_only_similar_texts(spark):
    texts = [
        "you turnip",
        "what a turnip",
        "old turnip",
        "a fine day",
        "such a turnip",
        "good night",
    ]
    docs = make_numbered_docs(spark, texts)
    model = toxicity.train_toxicity_model(
        docs, make_labels_df(spark, enumerate([1, 1, 1, 0]))
    )
    assert collect_sorted(toxicity.drop_toxic(docs, model), "doc_id") == [3, 5]


def test_keeps_all_documents_when_a_label_class_is_missing(spark):
    docs = with_conflicting_columns(
        make_numbered_docs(spark, EDGE_CASE_TEXTS), "label", "reading", "toxic"
    )
    for values in ([], [(0, 1), (3, 1), (3, 0), (4, None), (None, 0)]):
        model = toxicity.train_toxicity_model(docs, make_labels_df(spark, values))
        filtered = toxicity.drop_toxic(docs, model)
        assert (filtered.columns, filtered.count()) == (
            docs.columns,
            len(EDGE_CASE_TEXTS),
        )
    assert toxicity.drop_toxic(make_numbered_docs(spark, []), model).isEmpty()
