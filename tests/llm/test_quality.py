"""Tests for rule statistics against reference counts and the isolation forest on held-out labels."""

import random
import re

import numpy as np
import pytest

from linepulse.llm import quality
from linepulse.llm.corpus import read_corpus
from linepulse.llm.isolation_forest import fit_forest
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    rows,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated_positions),
    )


def test_rule_statistics_match_reference_counts(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b\n \na b\n \na b\r\n#|é",
        *(generate_text(rng, 90, 5) for _ in range(9)),
    ]
    actual = quality.with_rule_statistics(make_numbered_docs(spark, texts))
    expected = [
        (doc_id, *reference_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(actual, "doc_id", *quality.STATISTICS[:5]) == expected


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(300, 3)), [[9, -9, 9]]])
    scores = fit_forest(points, trees=100, tree_points=256).scores(points)
    assert scores.argmax() == 300 and np.median(scores) < 0.5 < 0.7 < scores[300]


@pytest.mark.parametrize("count", [0, 1, 40])
def test_forest_fit_on_constant_or_empty_data_returns_neutral_scores(count):
    forest = fit_forest(np.ones((count, 2)), trees=5, tree_points=16)
    assert forest.scores(np.array([[1.0, 1.0], [5.0, 0.0]])) == pytest.approx(0.5)


def test_calibrated_threshold_is_midpoint_of_best_split(spark):
    scored = [
        (0.4, True),
        (0.45, False),
        (0.5, True),
        (0.5, True),
        (0.7, False),
        (0.9, None),
    ]
    labelled = rows(spark, "anomaly_score double, good boolean", scored)
    assert quality.calibrate_threshold(labelled, 0.9) == pytest.approx(0.6, abs=0.002)
    assert quality.calibrate_threshold(labelled.where("good"), 0.9) == 0.9


def test_predictions_match_held_out_labels(spark, samples):
    docs, labels = (
        read_corpus(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions = quality.assess_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = predictions.where("NOT base_failed AND doc_id % 2 = 1").join(
        labels, "doc_id"
    )
    results = np.array(collect_sorted(held_out, "quality", "kept"))
    assert (
        results[results[:, 0] == 1, 1].mean() > 0.98
        and results[results[:, 0] == 0, 1].mean() < 0.05
    )


def test_base_rules_apply_to_edge_case_rows_without_usable_labels(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        None,
        make_distinct_words(49),
        make_distinct_words(50),
        "a " * 30 + make_distinct_words(30),
        "a " * 31 + make_distinct_words(30),
    ]
    values = [
        *enumerate(texts),
        (2, make_distinct_words(50)),
        (None, make_distinct_words(400_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, values), "n_words", "kept", "quality"
    )
    labels = rows(
        spark, "doc_id long, quality int", [(None, 0), (2, None), (3, 1), (3, 1)]
    )
    predictions = quality.assess_quality(docs, labels, default_threshold=1.0)
    expected = [
        (None, True),
        (0, False),
        (1, False),
        (2, True),
        (2, True),
        (3, True),
        (4, False),
    ]
    assert collect_sorted(predictions, "doc_id", "kept", "base_failed") == [
        (*row, not row[1]) for row in expected
    ]
    assert quality.assess_quality(
        make_numbered_docs(spark, []), labels.limit(0)
    ).isEmpty()
