"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, JASA 1989).

Good and bad documents are each modelled as a Gaussian over features transformed to be approximately normal.
Class moments are aggregated in Spark over all labelled rows using fixed-point integers, so the model does not depend
on partitioning. Scoring needs only each class's mean and the Cholesky factor of its regularised covariance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from cratewise.llm.blocks import (
    Texts,
    group_sums,
    byte_isin,
    list_array,
    counts_to_group_ids,
    splitmix64,
    slice_by_size,
    split_words,
)
from cratewise.llm.corpus import select_document_texts, deduplicate_by_id, to_valid_utf8

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "symbols": b"#*$%&|<>{}[]\\^~",
    "exclamations": b"!",
}

FEATURE_NAMES = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "full_stops",
    "short_words",
    "stutter",
    "repeated_triples",
)

# Typical rates for prose. Additive smoothing with ten pseudo-words at these rates stabilises very short texts.
_BASELINE_BYTE_RATES = np.array([[0.02], [0], [0]])
_BASELINE_WORD_RATES = np.array([[0.07], [0.45], [0], [0]])
_ADDED_WORDS, _ADDED_BYTES = 10, 60

_NUM_TERMS = len(FEATURE_NAMES) + 1
_FIXED_POINT_SCALE = 1 << 16
_ROWS_PER_SUM = 1 << 16
_MIN_VARIANCE = 1e-4


def _count_repeated_trigrams(
    ids: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the word trigrams in each text that repeat an earlier one, comparing by hash."""
    trigram_hashes = splitmix64(
        splitmix64(splitmix64(ids[:-2] + 1) + ids[1:-1]) + ids[2:]
    )
    text_index_shift = 64 - num_texts.bit_length()
    packed_keys = (text_indices[2:].astype(np.uint64) << text_index_shift) | (
        trigram_hashes >> num_texts.bit_length()
    )
    packed_keys = np.sort(packed_keys[text_indices[2:] == text_indices[:-2]])
    return np.bincount(
        (
            packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> text_index_shift
        ).astype(np.int64),
        minlength=num_texts,
    )


def _compute_features(texts: Texts) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text, with log-scaled sizes and arcsine square root transformed rates."""
    text_lengths = np.diff(texts.offsets)
    words, word_counts = split_words(texts)
    word_lengths = np.diff(Texts.of(words).offsets)
    text_indices = counts_to_group_ids(word_counts)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    repeats_previous_word = (word_ids[1:] == word_ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    byte_class_counts = [
        group_sums(byte_isin(texts.data, byte_class), text_lengths, np.int32)
        for byte_class in _BYTE_CLASSES.values()
    ]
    word_feature_counts = [
        group_sums(texts.data == ord("."), text_lengths, np.int32),
        group_sums((word_lengths > 1) & (word_lengths < 5), word_counts, np.int32),
        np.bincount(
            text_indices[1:][repeats_previous_word], minlength=len(word_counts)
        ),
        _count_repeated_trigrams(word_ids, text_indices, len(word_counts)),
    ]
    byte_rates = (byte_class_counts + _ADDED_BYTES * _BASELINE_BYTE_RATES) / (
        text_lengths + _ADDED_BYTES
    )
    # Clip to 1: a text can have more full stops than words, and arcsine is undefined above 1.
    word_rates = np.minimum(
        (word_feature_counts + _ADDED_WORDS * _BASELINE_WORD_RATES)
        / (word_counts + _ADDED_WORDS),
        1,
    )
    size_features = [
        word_counts,
        (text_lengths + _ADDED_BYTES) / (word_counts + _ADDED_WORDS),
    ]
    return np.vstack(
        [
            np.log1p(size_features),
            np.arcsin(np.sqrt(np.vstack([byte_rates, word_rates]))),
        ]
    ).T


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def extract_text_features(text: Column) -> Column:
    """Return the feature vector of a whole text, in `FEATURE_NAMES` order. The text must not be null."""

    def compute_batch_features(texts: pa.Array) -> pa.Array:
        features = np.empty((len(texts), len(FEATURE_NAMES)))
        for chunk in slice_by_size(np.diff(Texts.of(texts).offsets), 1 << 19):
            features[chunk] = _compute_features(Texts.of(texts[chunk]))
        return list_array(features.ravel(), np.full(len(texts), len(FEATURE_NAMES)))

    return arrow_udf(compute_batch_features, "array<double>")(text)


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` vector per row of `select_document_texts`. A null text is treated as empty."""
    return select_document_texts(documents).select(
        "doc_id", extract_text_features(col("text")).alias("statistics")
    )


class Gaussian(NamedTuple):
    """A class's mean, the inverse Cholesky factor of its covariance, and log(prior / determinant of the factor)."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @staticmethod
    def of(mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian, precomputing the Cholesky decomposition used for scoring."""
        cholesky_factor = np.linalg.cholesky(covariance)
        return Gaussian(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Return log(prior * density) up to a constant: `log_weight` minus half the squared Mahalanobis distance."""
        return (
            self.log_weight
            - np.square((rows - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted Gaussians for bad and good documents. A class is None if it had no training examples."""

    bad: Gaussian | None
    good: Gaussian | None

    def score(self, features: Column) -> Column:
        """Return the probability of good quality: always 1 if `bad` is None, otherwise always 0 if `good` is None."""
        if self.bad is None or self.good is None:
            return lit(float(self.bad is None))

        def compute_posterior(batch: pa.Array) -> pa.Array:
            feature_matrix = _to_feature_matrix(batch)
            log_odds = self.good.log_density(feature_matrix) - self.bad.log_density(
                feature_matrix
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds.round(6))))

        return arrow_udf(compute_posterior, "double")(features)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-label partial sums of the outer products of (1, features), as one fixed-point row per matrix cell."""
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
        )
        design_matrix = np.rint(design_matrix * _FIXED_POINT_SCALE).astype(np.int64)
        labels = batch["label"].to_numpy()
        for label in (0, 1):
            for chunk in np.array_split(
                design_matrix[labels == label], len(design_matrix) // _ROWS_PER_SUM + 1
            ):
                cells = {
                    "cell": np.arange(_NUM_TERMS**2) + label * _NUM_TERMS**2,
                    "value": (chunk.T @ chunk).ravel(),
                }
                yield pa.record_batch(cells)


def _moments(examples: DataFrame) -> np.ndarray:
    partial_moments = examples.mapInArrow(
        _compute_partial_moments, "cell long, value long"
    )
    moments = np.zeros((2, _NUM_TERMS, _NUM_TERMS))
    for cell, total in (
        partial_moments.groupBy("cell")
        .agg(F.sum(col("value").cast("decimal(28,0)")))
        .collect()
    ):
        moments.flat[cell] = int(total) / _FIXED_POINT_SCALE**2
    return moments


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.25,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all `extract_document_features` rows whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Each class covariance is shrunk towards the mean of the two by `pooling`, then towards that mean's diagonal by
    `shrinkage`, so it stays invertible even with very few examples. Conflicting labels resolve to the lower value.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    # Force a sort-merge join: labels grow with the corpus but compress so well that Spark would broadcast millions of rows.
    moments = _moments(
        features.select("doc_id", "statistics").join(
            valid_labels.hint("merge"), "doc_id"
        )
    )
    counts = moments[:, 0, 0]
    normalised_moments = moments / np.maximum(counts, 1)[:, None, None]
    means = normalised_moments[:, 0, 1:]
    covariances = normalised_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    pooled_covariance = covariances.mean(axis=0)
    covariances = (1 - pooling) * covariances + pooling * pooled_covariance
    covariances = (1 - shrinkage) * covariances + np.diag(
        shrinkage * pooled_covariance.diagonal() + _MIN_VARIANCE
    )
    return QualityModel(
        *(
            (
                Gaussian.of(means[k], covariances[k], counts[k] / counts.sum())
                if counts[k]
                else None
            )
            for k in (0, 1)
        )
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least `threshold`, preserving all columns."""
    return deduplicate_by_id(documents).filter(
        model.score(extract_text_features(to_valid_utf8("text"))) >= threshold
    )
