"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each language is modeled as a distribution over hashed byte n-grams. A document is a sequence of short segments,
each drawn from one language, and expectation-maximization (EM) estimates the mixture weights. Languages are then
considered in descending order of weight and selected if they improve the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from cratewise.llm.blocks import (
    Texts,
    group_sums,
    list_array,
    counts_to_offsets,
    concat_ranges,
    split_batches,
)
from cratewise.llm.corpus import select_document_texts, deduplicate_by_id, to_valid_utf8

UNDETERMINED = "und"

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# One odd multiplier for each n-gram length from 1 to 4.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
# Each byte appears in 1 + 2 + 3 + 4 highly correlated n-grams, so log-likelihoods are scaled down by this factor.
_OVERLAP = 10
_SEGMENT_BYTES = 32
_EM_STEPS = 10
_MAX_LANGUAGES_IN_MEMORY = 32
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_MIXTURES_SCHEMA = "doc_id long, lang_pred string, score double, mixture array<struct<lang string, share double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with one row of n-gram log-probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def _extract_features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashed n-gram ending at each byte, per n-gram length, and each text's byte length (never 0).

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    padded = Texts.of(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    data = np.frombuffer(padded.data.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8)
    is_extra_space = np.concatenate(
        [[False], (data[1:] == ord(" ")) & (data[:-1] == ord(" "))]
    )
    is_extra_space[padded.offsets[:-1]] = False
    offsets = padded.offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), padded.offsets
    )
    data = data[~is_extra_space]
    ngrams = np.zeros(len(data), np.uint32)
    features = []
    for multiplier in _HASH_MULTIPLIERS:
        ngrams = np.roll(ngrams, 1) << 8
        ngrams[offsets[:-1]] = 0
        ngrams |= data
        features.append(((ngrams * multiplier) >> (32 - _FEATURE_BITS)).astype(np.intp))
    return features, np.diff(offsets)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))

    def flush_counts(max_buffered: int) -> Iterator[pa.RecordBatch]:
        while len(counts) > max_buffered:
            language, feature_counts = counts.popitem()
            feature_ids = np.flatnonzero(feature_counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(feature_ids), language),
                    "feature": feature_ids,
                    "count": feature_counts[feature_ids],
                }
            )

    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["language"], language))], 1 << 18
            ):
                for features in _extract_features(chunk["text"])[0]:
                    np.add.at(counts[language], features, 1)
            yield from flush_counts(_MAX_LANGUAGES_IN_MEMORY)
    yield from flush_counts(0)


def fit_language_model(
    documents: DataFrame, smoothing: float = 0.01, max_languages: int = 256
) -> LanguageModel:
    """Fit n-gram distributions on documents with a non-null `lang`, after applying `deduplicate_by_id`.

    Each distribution is interpolated with the all-language average by `smoothing`, so unseen n-grams favor no
    language. The model uses 1 MB per language. Raises `ValueError` if there are more than `max_languages`.
    """
    labeled_df = deduplicate_by_id(documents.select("doc_id", "text", "lang")).filter(
        col("lang").isNotNull()
    )
    language_rows = (
        labeled_df.select("lang").distinct().orderBy("lang").take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    languages = [row["lang"] for row in language_rows]
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    indexed_df = labeled_df.select(
        language_index.alias("language"), to_valid_utf8("text").alias("text")
    )
    partial_counts = indexed_df.mapInArrow(
        _count_features, "language long, feature long, count long"
    )
    language, feature, count = (
        partial_counts.groupBy("language", "feature").sum("count").toArrow().columns
    )
    frequencies = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    frequencies[language.to_numpy(), feature.to_numpy()] = count.to_numpy()
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    background = (frequencies.sum(axis=0) + 1 / _NUM_FEATURES) / (len(languages) + 1)
    return LanguageModel(
        languages, np.log((1 - smoothing) * frequencies + smoothing * background)
    )


def _segment_log_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by language and segment, relative to each segment's maximum, and segments per text."""
    features, sizes = _extract_features(texts)
    segment_counts = np.maximum(sizes // _SEGMENT_BYTES, 1)
    starts = (
        np.repeat(counts_to_offsets(sizes)[:-1], segment_counts)
        + concat_ranges(0, segment_counts) * _SEGMENT_BYTES
    )
    log_likelihoods = [
        np.add.reduceat(sum(map(log_probs.take, features)), starts)
        for log_probs in model.log_probabilities
    ]
    log_likelihoods = np.array(log_likelihoods, np.float64) / _OVERLAP
    return log_likelihoods - log_likelihoods.max(axis=0), segment_counts


def _estimate_proportions(
    likelihoods: np.ndarray, segment_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's mixture weights over its allowed languages, and its log-likelihood."""
    weights = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = np.repeat(weights, segment_counts, axis=1) * likelihoods
        weights = group_sums(joint / joint.sum(axis=0), segment_counts) / segment_counts
    return weights, group_sums(
        np.log((np.repeat(weights, segment_counts, axis=1) * likelihoods).sum(axis=0)),
        segment_counts,
    )


def _select_languages(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages by penalized likelihood and return their mixture weights.

    The mixture of all languages is an upper bound, so the search stops early for a text within one penalty of it.
    """
    likelihoods = np.exp(log_likelihoods)
    text_indices = np.arange(len(segment_counts))
    full_weights, upper_bound = _estimate_proportions(
        likelihoods,
        segment_counts,
        np.ones((len(log_likelihoods), len(segment_counts))),
    )
    min_gain = penalty + np.log(segment_counts) / 2
    top_language, *candidates = np.argsort(-full_weights, axis=0, kind="stable")
    weights = np.zeros_like(full_weights)
    best_scores = group_sums(log_likelihoods, segment_counts)[
        top_language, text_indices
    ]
    weights[top_language, text_indices] = 1
    for candidate in candidates:
        if not (is_active := upper_bound - best_scores > min_gain).any():
            break
        allowed = weights > 0
        allowed[candidate, text_indices] = True
        active_likelihoods = likelihoods[:, np.repeat(is_active, segment_counts)]
        new_weights, new_scores = _estimate_proportions(
            active_likelihoods, segment_counts[is_active], allowed[:, is_active]
        )
        improved = new_scores - best_scores[is_active] > min_gain[is_active]
        (
            weights[:, text_indices[is_active][improved]],
            best_scores[text_indices[is_active][improved]],
        ) = (new_weights[:, improved], new_scores[improved])
    return weights


def _compute_confidence(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the probability of each text's primary language relative to the unselected languages."""
    totals = group_sums(log_likelihoods, segment_counts)
    primary_totals = np.take_along_axis(totals, weights.argmax(axis=0)[None], axis=0)
    return 1 / (
        1
        + (np.exp(np.minimum(totals - primary_totals, 50)) * (weights == 0)).sum(axis=0)
    )


def _predict_batches(
    model: LanguageModel, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in split_batches(batches, 1 << 18):
        log_likelihoods, segment_counts = _segment_log_likelihoods(model, batch["text"])
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        weights = (
            _select_languages(log_likelihoods, segment_counts, penalty) * has_letter
        )
        text_indices, language_indices = np.nonzero(weights.T)
        components = pa.StructArray.from_arrays(
            [
                labels.take(language_indices),
                weights[language_indices, text_indices].round(6),
            ],
            ["lang", "share"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(
                    np.where(has_letter, weights.argmax(axis=0), len(model.languages))
                ),
                "score": (
                    weights.max(axis=0)
                    * _compute_confidence(log_likelihoods, segment_counts, weights)
                ).round(6),
                "mixture": list_array(
                    components, np.bincount(text_indices, minlength=len(batch))
                ),
            }
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `mixture` (the selected languages and their shares) per document.

    `lang_pred` is the language with the largest share, with ties broken by model order. `score` is that share,
    discounted when a language outside the mixture fits nearly as well. Each additional language must improve the
    log-likelihood by more than `penalty` plus half the log of the segment count. Texts that are null or contain no
    letters are labeled `und`, with score 0 and an empty mixture, as are all texts if the model has no languages.
    Documents are normalized by `select_document_texts`.
    """
    if not model.languages:
        empty_mixture = array().cast("array<struct<lang string, share double>>")
        default_columns = {
            "lang_pred": lit(UNDETERMINED),
            "score": lit(0.0),
            "mixture": empty_mixture,
        }
        return (
            select_document_texts(documents)
            .select("doc_id")
            .withColumns(default_columns)
        )
    texts_df = select_document_texts(documents).withColumn(
        "has_letter", col("text").rlike(r"\p{L}")
    )
    return texts_df.mapInArrow(
        partial(_predict_batches, model, penalty), _MIXTURES_SCHEMA
    )
