"""A sparse suffix array that finds every repeated window, and the sorted runs used to shuffle it.

Every window of `length` bytes has an *anchor* (its minimizer): the position of its n-gram with the smallest hash.
The anchor depends only on the window's bytes, so equal windows have it at the same offset. Only suffixes that start
at an anchor are sorted, about one in sixteen. A suffix's key is truncated at the end of the last window with that
anchor. The bytes of those windows that precede the anchor are appended as a tie-breaker, followed by their count
plus one. Equal keys therefore represent equal text segments, and every window belongs to exactly one key.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from cratewise.llm import string_runs
from cratewise.llm.blocks import (
    Texts,
    sliding_uint64_view,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    splitmix64,
    slice_by_size,
)
from cratewise.llm.string_runs import FrontCodedRun, as_byte_matrix, as_strings

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_BITS = 17
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_COMPRESSION_LEVEL = 3
_NUMERIC_DTYPES = ("<u2", "<u2", "<u4", "<i8", "<u4")


class Spans(NamedTuple):
    """Byte ranges within documents; `end` is exclusive."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @staticmethod
    def united(parts: Iterable["Spans"]) -> "Spans":
        """Merge overlapping and adjacent spans, and return them sorted by document and start offset."""
        doc_id, start, end = map(
            np.concatenate, zip(np.zeros((3, 0), np.int64), *parts)
        )
        unique_doc_ids, doc_index = np.unique(doc_id, return_inverse=True)
        start_keys = np.sort((doc_index << 32) | start)
        end_keys = np.sort((doc_index << 32) | end)
        gaps = np.flatnonzero(start_keys[1:] > end_keys[:-1])
        start_keys = np.concatenate([start_keys[:1], start_keys[gaps + 1]])
        end_keys = np.concatenate([end_keys[gaps], end_keys[-1:]])
        return Spans(
            unique_doc_ids[start_keys >> 32],
            start_keys & 0xFFFFFFFF,
            end_keys & 0xFFFFFFFF,
        )


class Suffixes(NamedTuple):
    """Suffix keys, each with its document id and the byte offset of its first window."""

    keys: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray


def _hash_ngrams(
    uint64_view: np.ndarray, ngram_length: int, positions: slice
) -> np.ndarray:
    """Hash the `ngram_length` bytes at each position. Only the upper bits are well mixed."""
    hashes = np.uint64(0)
    for offset in [*range(0, ngram_length - 8, 8), ngram_length - 8]:
        hashes = (
            (hashes >> 29) ^ hashes ^ uint64_view[offset:][positions]
        ) * _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class AnchorConfig:
    """Anchor selection settings. `crowded` lists the hashes of hot anchors, whose windows each get their own key."""

    length: int
    gram: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def __post_init__(self) -> None:
        if not 8 <= self.gram <= self.length < self.gram + 255:
            raise ValueError(
                "an anchor needs at least 8 bytes, and a window must be 0 to 254 bytes longer"
            )

    @property
    def width(self) -> int:
        """The maximum key length in bytes."""
        return 2 * self.length - self.gram + 1

    def suffixes(self, doc_ids: np.ndarray, texts: Texts) -> Iterator[Suffixes]:
        """Yield the keys that cover every window of the texts, in batches of bounded size."""
        for chunk_start in range(
            0, len(texts.data) - self.length + 1, _WINDOW_BATCH_SIZE
        ):
            chunk = texts.data[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + self.length - 1
            ]
            num_windows = len(chunk) - self.length + 1
            chunk = np.concatenate([chunk, np.zeros(self.width, np.uint8)])
            boundaries = (
                np.concatenate([texts.offsets, texts.offsets - self.length + 1])
                - chunk_start
            )
            starts, counts, anchors = self._stretches(
                chunk,
                num_windows,
                boundaries[(boundaries >= 0) & (boundaries < num_windows)],
            )
            text_index = (
                np.searchsorted(texts.offsets, chunk_start + starts, "right") - 1
            )
            in_bounds = (
                chunk_start + starts + self.length <= texts.offsets[text_index + 1]
            )
            starts = starts[in_bounds]
            counts = counts[in_bounds]
            anchors = anchors[in_bounds]
            text_index = text_index[in_bounds]
            yield Suffixes(
                self._keys(chunk, starts, counts, anchors),
                doc_ids[text_index],
                chunk_start + starts - texts.offsets[text_index],
            )

    def anchor_hashes(self, keys: np.ndarray) -> np.ndarray:
        """Return the hash of each key's anchor n-gram, in the format used by `crowded`."""
        return self._prefix_hashes(keys, self.gram) >> _POSITION_BITS

    def buckets(self, keys: np.ndarray, num_buckets: int) -> np.ndarray:
        """Bucket keys so that equal windows are co-located: by anchor hash, or by window hash for hot anchors."""
        hashes = self.anchor_hashes(keys)
        is_hot = self._is_crowded(hashes)
        hashes[is_hot] = self._prefix_hashes(keys[is_hot], self.length)
        return (splitmix64(hashes) % num_buckets).astype(np.int64)

    def _is_crowded(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.crowded, hashes) < np.searchsorted(
            self.crowded, hashes, "right"
        )

    def _prefix_hashes(self, keys: np.ndarray, prefix_length: int) -> np.ndarray:
        if not len(keys):
            return np.zeros(0, np.uint64)
        return _hash_ngrams(
            sliding_uint64_view(keys.view(np.uint8)),
            prefix_length,
            slice(None, None, self.width),
        )

    def _stretches(
        self, chunk: np.ndarray, num_windows: int, boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group consecutive windows by anchor. Return each segment's start, window count and anchor position."""
        ngrams_per_window = self.length - self.gram + 1
        num_ngrams = num_windows + ngrams_per_window - 1
        minimizers = _hash_ngrams(
            sliding_uint64_view(chunk), self.gram, slice(num_ngrams)
        )
        minimizers = (minimizers & ~np.uint64(_POSITION_MASK)) | np.arange(
            num_ngrams, dtype=np.uint64
        )
        covered = 1
        while step := min(covered, ngrams_per_window - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        is_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        is_start[boundaries] = True
        starts = np.flatnonzero(is_start)
        if (is_hot := self._is_crowded(minimizers[starts] >> _POSITION_BITS)).any():
            starts = np.flatnonzero(
                is_start | np.repeat(is_hot, np.diff(starts, append=num_windows))
            )
        return (
            starts,
            np.diff(starts, append=num_windows),
            (minimizers[starts] & _POSITION_MASK).astype(np.int64),
        )

    def _keys(
        self,
        chunk: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        anchors: np.ndarray,
    ) -> np.ndarray:
        anchor_offsets = anchors - starts
        segment_lengths = counts + self.length - 1
        matrix = sliding_window_view(chunk, self.width)[anchors]
        if len(matrix):
            key_bytes = matrix.ravel()
            ends = np.arange(len(starts)) * self.width + segment_lengths
            copy_width = self.width - self.length
            sliding_window_view(key_bytes, copy_width, writeable=True)[
                ends - anchor_offsets
            ] = sliding_window_view(chunk, copy_width)[starts]
            key_bytes[ends] = anchor_offsets + 1
            matrix *= string_runs.prefix_mask(segment_lengths + 1, self.width).view(
                np.uint8
            )
        return as_strings(matrix)


class Run(NamedTuple):
    """Distinct keys in ascending order, with their LCP array in `shared`.

    Each key has the smallest `doc_id` seen to contain it, and `counts` offsets into that document in `starts`.
    """

    keys: np.ndarray
    shared: np.ndarray
    counts: np.ndarray
    doc_id: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray, lcp: np.ndarray | None = None) -> "Run":
        """Return a run of the given rows, which must be in key order."""
        keys, counts = self.keys[rows], self.counts[rows]
        starts = self.starts[
            concat_ranges(counts_to_offsets(self.counts)[rows], counts)
        ]
        lcp = string_runs.compute_lcp_array(keys) if lcp is None else lcp
        return Run(keys, lcp, counts, self.doc_id[rows], starts)

    def spans(
        self, rows: np.ndarray, offsets: np.ndarray | int, lengths: np.ndarray
    ) -> Spans:
        """Return a span of `lengths` bytes for every occurrence of the given rows, starting `offsets` bytes into it."""
        counts = self.counts[rows]
        start = self.starts[concat_ranges(counts_to_offsets(self.counts)[rows], counts)]
        start = start + np.repeat(np.broadcast_to(offsets, len(rows)), counts)
        return Spans(
            np.repeat(self.doc_id[rows], counts),
            start,
            start + np.repeat(lengths, counts),
        )

    def encode(self) -> list[bytes]:
        """Front-code the run and serialize it as compressed columns. Numeric columns are split into byte planes."""
        front_coded = string_runs.front_encode(self.keys, self.shared)
        numeric_columns = (
            front_coded.shared,
            front_coded.lengths,
            self.counts,
            self.doc_id,
            self.starts,
        )
        compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        return [
            compressor.compress(front_coded.tails),
            *(
                _compress_byte_planes(compressor, *column)
                for column in zip(numeric_columns, _NUMERIC_DTYPES)
            ),
        ]


def _compress_byte_planes(
    compressor: zstandard.ZstdCompressor, values: np.ndarray, kind: str
) -> bytes:
    """Compress each byte plane as a separate block so that it gets its own entropy code."""
    planes = values.astype(kind).view(np.uint8).reshape(len(values), -1).T
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def _decode_byte_planes(planes: bytes, kind: str) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(np.dtype(kind).itemsize, -1)
        .T.ravel()
        .view(kind)
        .astype(np.int64)
    )


def _decode_run(columns: Sequence[bytes], width: int) -> Run:
    tails, *numeric_columns = map(zstandard.ZstdDecompressor().decompress, columns)
    lcp, lengths, counts, doc_id, starts = map(
        _decode_byte_planes, numeric_columns, _NUMERIC_DTYPES
    )
    keys = string_runs.front_decode(
        FrontCodedRun(lcp, lengths, np.frombuffer(tails, np.uint8)), width
    )
    return Run(keys, lcp, counts, doc_id, starts)


def _deduplicate_keys(run: Run) -> tuple[Run, Spans]:
    """Deduplicate a sorted run, keeping the smallest document id for each key.

    Also return the key's whole segment in every other document as a duplicate span.
    """
    is_new_key = run.shared < run.keys.itemsize
    group_starts = np.flatnonzero(is_new_key)
    min_doc_ids = np.minimum.reduceat(run.doc_id, group_starts)
    keep_mask = run.doc_id == min_doc_ids[np.cumsum(is_new_key) - 1]
    counts = np.add.reduceat(run.counts * keep_mask, group_starts)
    starts = run.starts[np.repeat(keep_mask, run.counts)]
    duplicate_rows = np.flatnonzero(~keep_mask)
    duplicate_spans = run.spans(
        duplicate_rows, 0, np.strings.str_len(run.keys[duplicate_rows]) - 1
    )
    return (
        Run(
            run.keys[group_starts],
            run.shared[group_starts],
            counts,
            min_doc_ids,
            starts,
        ),
        duplicate_spans,
    )


def sort_suffixes(suffixes: Suffixes) -> tuple[Run, Spans]:
    """Sort and deduplicate suffixes. Return the run and the duplicate spans found from equal keys."""
    order = np.argsort(suffixes.keys)
    keys = suffixes.keys[order]
    counts = np.ones(len(keys), np.int64)
    return _deduplicate_keys(
        Run(
            keys,
            string_runs.compute_lcp_array(keys),
            counts,
            suffixes.doc_id[order],
            suffixes.start[order],
        )
    )


def merge_encoded_runs(
    encoded_runs: Iterable[Sequence[bytes]], width: int
) -> tuple[Run, Spans]:
    """Decode, merge and deduplicate runs. Return the merged run and the duplicate spans found across runs."""
    runs = [_decode_run(columns, width) for columns in encoded_runs]
    run_sizes = np.array([len(run.keys) for run in runs])
    merged = Run(*map(np.concatenate, zip(*runs)))
    runs.clear()
    merged = merged.take(*string_runs.merge_runs(merged.keys, merged.shared, run_sizes))
    return _deduplicate_keys(merged)


def find_partial_repeats(run: Run, config: AnchorConfig) -> Iterator[Spans]:
    """Yield the spans of duplicate windows in keys that only partially match.

    The run must contain all keys for its anchors. A window can repeat only if it ends within the prefix that its
    key shares with a neighbour, so the LCP array leaves few candidates: those at the edges of repeated passages.
    """
    max_lcp = np.maximum(run.shared, np.append(run.shared[1:], 0))
    candidate_rows = np.flatnonzero(max_lcp >= config.gram)
    group_offsets = np.append(
        np.flatnonzero(run.shared[candidate_rows] < config.gram), len(candidate_rows)
    )
    for group_slice in slice_by_size(np.diff(group_offsets), _WINDOW_BATCH_SIZE // 4):
        rows = candidate_rows[
            group_offsets[group_slice.start] : group_offsets[group_slice.stop]
        ]
        key_bytes = as_byte_matrix(run.keys[rows])
        segment_lengths = np.strings.str_len(run.keys[rows]) - 1
        anchor_offsets = (
            key_bytes[np.arange(len(rows)), segment_lengths].astype(np.int64) - 1
        )
        segments = np.take_along_axis(
            key_bytes,
            (np.arange(config.width) - anchor_offsets[:, None])
            % segment_lengths[:, None],
            1,
        )
        counts = np.maximum(
            np.minimum(max_lcp[rows] + anchor_offsets, segment_lengths)
            - config.length
            + 1,
            0,
        )
        key_indices = counts_to_group_ids(counts)
        window_offsets = concat_ranges(0, counts)
        windows = sliding_window_view(segments.ravel(), config.length)[
            key_indices * config.width + window_offsets
        ]
        _, window_ids = np.unique(as_strings(windows), return_inverse=True)
        doc_ids = run.doc_id[rows[key_indices]]
        min_doc_ids = np.full(len(window_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[window_ids]
        yield Spans.united(
            [
                run.spans(
                    rows[key_indices[is_duplicate]],
                    window_offsets[is_duplicate],
                    np.full(is_duplicate.sum(), config.length),
                )
            ]
        )
