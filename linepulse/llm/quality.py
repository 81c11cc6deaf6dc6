"""Quality filtering with fixed base rules followed by an isolation forest on text statistics.

The forest is trained unsupervised to detect outliers in the corpus. Labels are used only to
calibrate the anomaly score threshold.
"""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    col,
    count_if,
    floor,
    greatest,
    lit,
    xxhash64,
)

from linepulse.functions.columns import with_column_evaluated_once
from linepulse.llm.batches import as_bytes, with_text_results
from linepulse.llm.frames import bounded_sample, skew_join
from linepulse.llm.isolation_forest import IsolationForest, fit_forest
from linepulse.storage import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_marks",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_UNCOUNTED = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_SCORE_BINS = 1000


def with_rule_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``STATISTICS`` columns, computed on the full text (0 for null text).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_capitals`` ASCII uppercase letters and ``n_marks`` ASCII
    punctuation. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """

    def compute_batch_stats(texts: pa.Array) -> Iterator[tuple]:
        return zip(*map(_statistics, as_bytes(texts)))

    output_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_text_results(
        docs, text_column, lambda: compute_batch_stats, output_schema
    )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = 300,
    rows_per_tree: int = 128,
    max_sample_rows: int = 20_000,
    default_threshold: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return each row's id, ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` of them are repeated. The forest is fitted on up to ``max_sample_rows``
    passing documents. A passing document is kept if its score is below the threshold that best
    separates all labelled passing documents (1 is good, 0 is bad). ``default_threshold`` is used
    if either class is missing.

    Null or empty text has no words and fails. Labels with a null id or value are ignored, and an
    id with conflicting labels is treated as bad. Duplicate rows and rows with a null id are scored
    normally. Empty input returns no rows, and extra columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    stats = with_rule_statistics(texts).drop("text")
    stats = stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    stats = materialize(stats, "statistics")

    features = _features()
    sampled_stats = bounded_sample(
        stats.where("NOT base_failed"), max_sample_rows, xxhash64("id", *STATISTICS)
    )
    sample = np.array(sampled_stats.select(*features).collect(), float)
    forest = fit_forest(sample.reshape(-1, len(features)), num_trees, rows_per_tree)
    scored = with_column_evaluated_once(
        stats, "anomaly_score", _score(forest, features)
    )

    doc_labels = labels.groupBy(col(id_column).alias("id")).agg(
        bool_and(col(label_column).cast("int") != 0).alias("good")
    )
    labelled = skew_join(
        scored.where("NOT base_failed"), materialize(doc_labels, "labels"), "id"
    )
    threshold = calibrate_threshold(labelled, default_threshold)
    passes_filter = ~col("base_failed") & (col("anomaly_score") < threshold)
    return scored.withColumn("kept", passes_filter).withColumnRenamed("id", id_column)


def calibrate_threshold(labelled: DataFrame, default: float) -> float:
    """Return the ``anomaly_score`` threshold that minimizes errors against the ``good`` label.

    Uses a score histogram over all rows and breaks ties by taking the middle candidate. Returns
    ``default`` if either class is missing.
    """
    score_bin = floor(col("anomaly_score") * _SCORE_BINS)
    histogram = labelled.groupBy(score_bin).agg(
        count_if("good"), count_if(~col("good"))
    )
    good_counts, bad_counts = np.zeros((2, _SCORE_BINS + 1))
    for bin_index, num_good, num_bad in histogram.collect():
        good_counts[bin_index], bad_counts[bin_index] = num_good, num_bad
    if not good_counts.any() or not bad_counts.any():
        return default
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS


def _features() -> list[Column]:
    """Return ratio features, so that length alone does not make a document an outlier.

    Duplicate lines are captured by the repeated-word ratio. With a duplicate-line ratio, a single
    duplicate would flag a short text.
    """
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_marks", "n_words"),
        ("n_marks", "word_chars"),
    ]
    return [col(numer) / greatest(col(denom), lit(1)) for numer, denom in ratios]


def _score(forest: IsolationForest, features: list[Column]) -> Column:
    @arrow_udf("double")
    def anomaly_score(vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(vectors.flatten().to_numpy().reshape(len(vectors), -1))
        )

    return anomaly_score(array(*features))


def _statistics(text: bytes) -> tuple[int, ...]:
    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count(_UNCOUNTED),
        count(_SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        count(_CAPITALS),
        count(_PUNCTUATION),
    )


def _repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + int(np.minimum(np.diff(starts), 3).sum())
