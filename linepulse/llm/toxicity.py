"""Toxicity scores from logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-coordinate learning rates let weights for rare words converge quickly, and L1
regularization leaves most weights at exactly zero, so the model is small enough to broadcast.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit, xxhash64

from linepulse.llm.batches import (
    BatchFunction,
    iter_slices,
    release_memory_after,
    sanitize_utf8,
    with_text_results,
)
from linepulse.llm.frames import bounded_sample, skew_join, temp_column_name
from linepulse.llm.words import (
    TokenizedTexts,
    combine_hashes,
    build_translation_table,
    tokenize,
)
from linepulse.storage import materialize, temporary_tables

_WORDS = build_translation_table(lower_case=True, separators=string.punctuation)
# Word prefixes of these lengths also count as unigrams, so that inflected forms share a weight.
_STEM_BYTES = (5, 7)
# Distance between the words of a pair: 1 for bigrams, more for skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Hash words, stems and pairs into separate ranges so the many pairs don't collide with rare words.
_RANGE_BITS = 22
_WORD, _STEM, _PAIR = range(3)
BUCKETS = 3 << _RANGE_BITS
# Cap the bias so a text with no toxic features scores below 0.5, regardless of class balance.
_MAX_BIAS = -0.1
# Stride of the smallest window, which spans two strides. Shorter windows cause false positives.
_STEP_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for ``train_toxicity_model``."""

    rows_per_class: int = 10_000
    """Maximum number of training rows sampled from each class (toxic and clean)."""
    epochs: int = 4
    min_updates: int = 1000
    """Small samples are trained for extra epochs to reach about this many updates."""
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    min_evidence: float = 10.0
    """Minimum G statistic between a feature and the label for the feature to be selected."""


class ToxicityModel(NamedTuple):
    """Sparse model holding the nonzero weights, at most ``BUCKETS`` of them."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


class Example(NamedTuple):
    """A sparse training example for ``ftrl_proximal``."""

    features: np.ndarray
    values: np.ndarray
    label: int


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of a bounded sample of the labelled rows (1 toxic, 0 clean).

    Labels with a null id or value are ignored, an id with conflicting labels is toxic, and texts
    are deduplicated within each class. If either class is missing, the model gives every text the
    same low score.
    """
    doc_labels = labels.groupBy(col(id_column).alias("id")).agg(
        bool_or(col(label_column).cast("int") != 0).cast("int").alias("label")
    )
    texts = docs.select(
        col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    texts = texts.withColumn("content", xxhash64("text"))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit(batches, config)
        yield pa.record_batch([[field] for field in model], names=model._fields)

    with temporary_tables():
        labelled = skew_join(
            texts.drop("text"), materialize(doc_labels, "labels"), "id"
        )
        labelled = materialize(
            labelled.select("content", "label").distinct(), "labelled"
        )
        class_dfs = [labelled.where(col("label") == label) for label in (0, 1)]
        max_rows = config.rows_per_class
        clean, toxic = (
            bounded_sample(df, max_rows, col("content")) for df in class_dfs
        )
        downsample_factors = [max(df.count() / max_rows, 1) for df in class_dfs]
        sample = skew_join(texts, materialize(clean.union(toxic), "sample"), "content")
        # Stream the sample twice: once to select features, then to build the training examples.
        training_rows = sample.select("content", "label", "text").distinct()
        training_rows = training_rows.withColumn("reading", explode(lit([1, 2])))
        sorted_rows = training_rows.repartition(1).sortWithinPartitions(
            "reading", "content", "label"
        )
        model_df = sorted_rows.mapInArrow(
            lambda batches: release_memory_after(fit_partition(batches)),
            "buckets array<long>, weights array<double>, bias double",
        )
        # Spark runs no task for an empty sample.
        [(buckets, weights, bias)] = model_df.collect() or [_fit(iter(()), config)]
    # Correct the bias for downsampling so it reflects the class prior of all labelled rows.
    bias += (
        math.log(downsample_factors[1] / downsample_factors[0]) if any(weights) else 0
    )
    bias = min(bias, _MAX_BIAS)
    return ToxicityModel(
        np.array(buckets, np.int32), np.array(weights, np.float32), bias
    )


def with_toxicity_scores(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add or replace ``score_column`` with each text's score from 0 (clean) to 1 (toxic).

    The score is the maximum over half-overlapping windows of 200 words, 400 words, and so on up to
    the full text. Each size covers all words, so a toxic passage is not diluted in a long text.

    Only the text is read, so duplicate rows get the same score and other columns pass through. A
    null or empty text is scored from the bias alone. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_scorer() -> BatchFunction:
        buckets, weights, bias = broadcast_model.value
        dense_weights = np.zeros(BUCKETS, np.float32)
        dense_weights[buckets] = weights

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [_sigmoid(bias + _max_window_scores(texts, dense_weights))]

        return score_batch

    return with_text_results(docs, text_column, make_scorer, f"`{score_column}` double")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    score_column = temp_column_name("score")
    scored = with_toxicity_scores(docs, model, text_column, score_column)
    return scored.where(col(score_column) < threshold).drop(score_column)


def ftrl_proximal(
    examples: Sequence[Example], num_features: int, config: TrainingConfig
) -> np.ndarray:
    """Fit a logistic regression with online updates and return its ``num_features`` weights."""
    z, n = np.zeros((2, num_features))

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
        return -soft_thresholded / (
            (config.beta + np.sqrt(n)) / config.alpha + config.l2
        )

    for _ in range(max(config.epochs, config.min_updates // max(len(examples), 1))):
        for features, values, label in examples:
            n_old = n[features]
            weights = compute_weights(z[features], n_old)
            gradient = (_sigmoid(weights @ values) - label) * values
            n_new = n[features] = n_old + gradient**2
            z[features] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha * weights
            )
    return compute_weights(z, n)


def _fit(batches: Iterator[pa.RecordBatch], config: TrainingConfig) -> ToxicityModel:
    count_type = np.min_scalar_type(config.rows_per_class).type
    doc_freqs = np.zeros((2, BUCKETS), count_type)
    class_counts = np.zeros(2, np.int64)
    scales, examples = None, []
    for batch in batches:
        second_pass_start = int(np.searchsorted(batch["reading"].to_numpy(), 2))
        first_pass = batch[:second_pass_start]
        second_pass = batch[second_pass_start:]
        for row_slice in iter_slices(first_pass["text"]):
            labels = first_pass["label"][row_slice].to_numpy()
            rows, features, _ = _features(first_pass["text"][row_slice])
            np.add.at(
                doc_freqs.reshape(-1), labels[rows] * BUCKETS + features, count_type(1)
            )
            class_counts += np.bincount(labels, minlength=2)
        if len(second_pass) and scales is None:
            scales = _log_count_ratios(doc_freqs, class_counts, config.min_evidence)
            selected_buckets = np.flatnonzero(scales)
        for row_slice in iter_slices(second_pass["text"]):
            examples += _examples(second_pass[row_slice], scales, selected_buckets)
    if not class_counts.all():
        return ToxicityModel([0], [0.0], -math.log(class_counts.sum() + 2))
    *weights, bias = ftrl_proximal(examples, len(selected_buckets) + 1, config)
    weights = weights * scales[selected_buckets].astype(float)
    return ToxicityModel(selected_buckets[weights != 0], weights[weights != 0], bias)


def _log_count_ratios(
    doc_freqs: np.ndarray, class_counts: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Return each bucket's log ratio of toxic to clean rates, or 0 unless significantly positive.

    Scaling features by this ratio follows Wang and Manning, "Baselines and Bigrams" (2012). For
    small samples, ``min_evidence`` is capped at half the G statistic of a perfect predictor.
    """
    scales = np.zeros(BUCKETS, np.float32)
    if not class_counts.all():
        return scales
    min_evidence = min(
        min_evidence, class_counts[1] * math.log(class_counts.sum() / class_counts[1])
    )
    for buckets in np.array_split(np.flatnonzero(doc_freqs[1] > 1), 16):
        observed = doc_freqs[:, buckets]
        expected = observed.sum(axis=0) * (class_counts / class_counts.sum())[:, None]
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
        clean_rate, toxic_rate = (
            observed / class_counts[:, None] + 4 / class_counts.sum()
        )
        is_significant = (g_statistic >= min_evidence) & (toxic_rate > clean_rate)
        scales[buckets] = np.where(is_significant, np.log(toxic_rate / clean_rate), 0)
    return scales


def _examples(
    batch: pa.RecordBatch, scales: np.ndarray, selected_buckets: np.ndarray
) -> Iterator[Example]:
    """Yield examples with features indexed by position in ``selected_buckets``, bias last."""
    rows, buckets, values = _features(batch["text"], scales)
    features = np.searchsorted(selected_buckets, buckets)
    values = scales[buckets] * values
    bounds = pairwise(np.searchsorted(rows, np.arange(len(batch) + 1)))
    for (start, end), label in zip(bounds, batch["label"].to_pylist(), strict=True):
        yield Example(
            np.append(features[start:end], len(selected_buckets)).astype(np.int32),
            np.append(values[start:end], 1).astype(np.float32),
            label,
        )


def _max_window_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's maximum weighted feature sum over sliding windows of all sizes."""
    words = tokenize(texts, _WORDS)
    rows, positions, buckets = _occurrences(words, weights)
    lengths = np.diff(words.firsts)

    def compute_max_scores(stride: int) -> np.ndarray:
        window_counts = np.maximum((lengths - 1) // stride, 1)
        offsets = np.cumsum(window_counts) - window_counts
        starts = (
            np.arange(window_counts.sum()) - np.repeat(offsets, window_counts)
        ) * stride
        # A word is in the first half of one window and in the second half of the previous window.
        steps = positions // stride
        window_ids = offsets[rows] + steps
        in_first_half = steps < window_counts[rows]
        in_second_half = steps > 0
        span_ids, features, values = _feature_rates(
            np.concatenate([window_ids[in_first_half], window_ids[in_second_half] - 1]),
            np.concatenate([buckets[in_first_half], buckets[in_second_half]]),
            np.minimum(np.repeat(lengths, window_counts) - starts, 2 * stride),
        )
        window_scores = np.bincount(span_ids, values * weights[features], len(starts))
        return np.maximum.reduceat(window_scores, offsets)

    stride, max_scores = _STEP_WORDS, compute_max_scores(_STEP_WORDS)
    while 2 * stride < lengths.max(initial=0):
        stride *= 2
        max_scores = np.maximum(max_scores, compute_max_scores(stride))
    return max_scores


def _features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (row, bucket) pairs and full-text values, filtered by ``bucket_mask``."""
    words = tokenize(texts, _WORDS)
    rows, _, buckets = _occurrences(words, bucket_mask)
    return _feature_rates(rows, buckets, np.diff(words.firsts))


def _feature_rates(
    span_ids: np.ndarray, buckets: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (span, bucket) pairs and their values, where a span is a text or a window.

    The value is the square root of the feature's rate per 100 words, so length alone does not
    inflate the score. Lengths are smoothed by adding 100 words, to limit the effect of one word.
    """
    pairs, counts = np.unique(span_ids * BUCKETS + buckets, return_counts=True)
    span_ids, buckets = np.divmod(pairs, BUCKETS)
    return span_ids, buckets, np.sqrt(100 * counts / (100 + lengths[span_ids]))


def _occurrences(
    words: TokenizedTexts, bucket_mask: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's row, word position and bucket, skipping zeros in ``bucket_mask``."""
    word_rows, matches = words.owners(), []
    for feature_type, ends, hashes in _hash_ngrams(words, word_rows):
        buckets = (combine_hashes(hashes, 0) >> (64 - _RANGE_BITS)).view(np.int64) + (
            feature_type << _RANGE_BITS
        )
        keep = slice(None) if bucket_mask is None else bucket_mask[buckets] != 0
        matches.append((ends[keep], buckets[keep].astype(np.int32)))
    ends, buckets = map(np.concatenate, zip(*matches))
    rows = word_rows[ends]
    return rows, ends - words.firsts[rows], buckets


def _hash_ngrams(
    words: TokenizedTexts, word_rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the feature type, last-word indices and hashes for each n-gram family."""
    hashes = words.hashes()
    ends = np.arange(len(word_rows), dtype=np.int32)
    yield _WORD, ends, hashes
    prefixes = words.eight_bytes()
    for length in _STEM_BYTES:
        has_stem = np.diff(words.bounds) > length
        stems = prefixes[has_stem] & np.uint64(256**length - 1)
        yield _STEM, ends[has_stem], combine_hashes(stems, length)
    for distance in _PAIR_DISTANCES:
        same_row = word_rows[distance:] == word_rows[:-distance]
        pairs = combine_hashes(hashes[:-distance], hashes[distance:]) + np.uint64(
            distance > 1
        )
        yield _PAIR, ends[distance:][same_row], pairs[same_row]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
