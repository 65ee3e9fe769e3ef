"""Flat NumPy views of Arrow text batches, for vectorized processing of many documents at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"


class Texts(NamedTuple):
    """Concatenated UTF-8 bytes of a batch of texts; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return Texts(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, and the word count of each text."""

    words: pa.Array
    counts: np.ndarray


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is at most `limit`."""
    group_ids = counts_to_offsets(sizes)[:-1] // limit
    bounds = [*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `target_bytes` of `text`, to bound task memory."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(Texts.of(batch["text"]).offsets), target_bytes
        ):
            yield batch[row_slice]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each consecutive group along the last axis. Empty groups sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(counts)), dtype)
    non_empty = counts > 0
    sums[..., non_empty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty], axis=-1, dtype=dtype
    )
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit unsigned integers with the SplitMix64 finalizer, a well-mixed bijection."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element `i` is `data[i:i + 8]` read as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def byte_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `members`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the byte ranges between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def split_words(texts: Texts, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize texts into maximal runs of non-separator bytes, lowercasing ASCII letters."""
    in_word = ~byte_isin(texts.data, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(
        texts.data.tobytes().translate(bytes(range(256)).lower(), separators), np.uint8
    )
    words = binary_array(word_bytes, counts_to_offsets(ends - starts + 1))
    return TokenizedTexts(words, np.diff(np.searchsorted(starts, texts.offsets)))
