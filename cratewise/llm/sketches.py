"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017).

A sketch has t bins. In each of the first t passes, every element of a set is hashed to one bin with a
random value; in pass t + j, every element goes to bin j, so no bin can stay empty. Each bin keeps the minimum
value from the earliest pass that reached it, and a sketch is complete once all its bins are filled. This takes
O(n + t log t) updates, compared with n * t for classic MinHash. The probability that two sets match in a bin equals
their Jaccard similarity, and the number of matching bins satisfies Chernoff bounds even for very small sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from cratewise.llm.blocks import (
    Texts,
    distinct,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    splitmix64,
    split_words,
)

_VALUE_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint64).max
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_COLUMNS_PER_CHUNK = 8192

MAX_BINS = 1 << (62 - _VALUE_BITS)


def _build_shingles(
    word_ids: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of `shingle_size` consecutive non-zero word ids and the row count per text. Short texts are zero-padded."""
    offsets = counts_to_offsets(word_counts + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, word_ids.dtype)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_ids
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return (
        sliding_window_view(padded, shingle_size)[
            concat_ranges(offsets[:-1], shingle_counts)
        ],
        shingle_counts,
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Combine the hashes along the last axis into a single hash per row."""
    return splitmix64(
        rows @ (splitmix64(np.arange(1, rows.shape[-1] + 1, dtype=np.uint64)) | 1)
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words, word_counts = split_words(Texts.of(texts))
    words = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    shingles, shingle_counts = _build_shingles(
        word_hashes[words.indices.to_numpy()], word_counts, shingle_size
    )
    return [
        distinct(shingle_hashes)
        for shingle_hashes in np.split(
            _hash_rows(shingles), np.cumsum(shingle_counts)[:-1]
        )
    ]


def compute_minhash(hash_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Return one sketch of `num_bins` values for each set of hashes.

    Incomplete sketches are processed in increasingly large batches of passes. Batching does not affect the result,
    because a later pass never overwrites a value from an earlier one.
    """
    sizes = np.fromiter(map(len, hash_sets), np.int64)
    elements = np.concatenate(hash_sets)
    offsets = counts_to_offsets(sizes)[:-1]
    sketches = np.full((len(hash_sets), num_bins), _EMPTY_BIN)
    pending, passes_done = np.flatnonzero(sizes), 0
    while len(pending):
        passes = np.arange(
            passes_done,
            min(
                passes_done + passes_done // 3 + 1,
                num_bins if passes_done < num_bins else 2 * num_bins,
            ),
            dtype=np.uint64,
        )[:, None]
        hashes = splitmix64(
            elements[concat_ranges(offsets[pending], sizes[pending])]
            + passes * _HASH_MULTIPLIER
        )
        bin_indices = (
            ((hashes & 0xFFFFFF) * num_bins) >> 24
            if passes_done < num_bins
            else np.broadcast_to(passes - num_bins, hashes.shape)
        )
        flat_indices = bin_indices.view(np.int64) + np.repeat(
            pending * num_bins, sizes[pending]
        )
        values = (passes << _VALUE_BITS) | (hashes >> (64 - _VALUE_BITS))
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        pending = pending[sketches[pending].max(axis=1) == _EMPTY_BIN]
        passes_done = passes_done + len(passes)
    return sketches


def compute_band_keys(
    hash_sets: list[np.ndarray], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one signed 64-bit LSH key per set and band, each hashed from `rows_per_band` sketch values."""
    return _hash_rows(
        compute_minhash(hash_sets, num_bands * rows_per_band).reshape(
            len(hash_sets), num_bands, rows_per_band
        )
    ).view(np.int64)


def count_shared_shingles(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return the exact pairwise shingle intersection sizes for a small batch of texts, with set sizes on the diagonal.

    Shingles are compared by their words rather than by hash, so there are no collisions.
    """
    words, word_counts = split_words(Texts.of(texts))
    shingles, shingle_counts = _build_shingles(
        words.dictionary_encode().indices.to_numpy() + 1, word_counts, shingle_size
    )
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(shingle_size * shingles.itemsize),
        len(shingles),
        [None, pa.py_buffer(shingles)],
    )
    shingle_codes = (
        shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    shingle_ids, text_indices = np.divmod(
        distinct(shingle_codes * len(texts) + counts_to_group_ids(shingle_counts)),
        len(texts),
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    column_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_indices = text_indices[is_shared[shingle_ids]]
    intersection_sizes = np.zeros((len(texts), len(texts)), np.int64)
    for chunk_start in range(0, is_shared.sum(), _COLUMNS_PER_CHUNK):
        chunk = slice(
            *np.searchsorted(
                column_indices, [chunk_start, chunk_start + _COLUMNS_PER_CHUNK]
            )
        )
        incidence_matrix = np.zeros(
            (len(texts), column_indices[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence_matrix[text_indices[chunk], column_indices[chunk] - chunk_start] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes
