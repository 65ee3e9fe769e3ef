"""Sorted runs of byte strings with longest common prefix (LCP) arrays: front coding and loser-tree merging.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020). Strings are NumPy
`S` arrays, so shorter strings are treated as zero-padded. In a run's LCP array, entry `i` is the length of the
common prefix of strings `i` and `i - 1`: 0 for the first string, and the full width for a duplicate.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cratewise.llm.blocks import (
    sliding_uint64_view,
    counts_to_offsets,
    counts_to_group_ids,
)

_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1
_EXHAUSTED = 0
_STRINGS_PER_TREE = 96
_SAMPLES_PER_TREE = 8


class FrontCodedRun(NamedTuple):
    """A front-coded sorted run: `shared` is the LCP array, and `tails` holds the bytes after each common prefix."""

    shared: np.ndarray
    lengths: np.ndarray
    tails: np.ndarray


def as_byte_matrix(strings: np.ndarray) -> np.ndarray:
    """View a string array as a byte matrix with one row per string."""
    return strings.view(np.uint8).reshape(len(strings), strings.itemsize)


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """View a byte matrix as a string array with one string per row."""
    return matrix.view(f"S{matrix.shape[1]}").ravel()


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask that selects the first `lengths[i]` columns of row `i`."""
    return np.tri(width + 1, width, -1, dtype=bool).take(lengths, axis=0)


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[:, 0] | (first_mismatch > 0), first_mismatch, left.shape[1]
    )


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the LCP array of a sorted run."""
    matrix = as_byte_matrix(strings)
    lcp = np.zeros(len(strings), np.int64)
    lcp[1:] = _common_prefix_lengths(matrix[:-1], matrix[1:])
    return lcp


def front_encode(strings: np.ndarray, lcp: np.ndarray) -> FrontCodedRun:
    """Front-code a sorted run by removing the prefix that each string shares with its predecessor."""
    lengths = np.strings.str_len(strings)
    is_tail = prefix_mask(lengths, strings.itemsize) > prefix_mask(
        lcp, strings.itemsize
    )
    return FrontCodedRun(lcp, lengths, as_byte_matrix(strings).ravel()[is_tail.ravel()])


def front_decode(run: FrontCodedRun, width: int) -> np.ndarray:
    """Decode a front-coded run, or several concatenated runs, into strings."""
    matrix = np.zeros((len(run.shared), width), np.uint8)
    matrix.ravel()[
        (prefix_mask(run.lengths, width) > prefix_mask(run.shared, width)).ravel()
    ] = run.tails
    target_rows = np.flatnonzero(run.shared)
    for column in range(int(run.shared.max(initial=0))):
        target_rows = target_rows[run.shared[target_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(run.shared[target_rows - 1] <= column, target_rows - 1, 0)
        )
        matrix[target_rows, column] = matrix[source_rows, column]
    return as_strings(matrix)


def _pack_merge_keys(lcp: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
    """Pack each string's LCP with the previous winner and its row index into one key. A longer LCP sorts first."""
    return ((lcp + 1) << _ROW_BITS) | rows


class _LcpComparator:
    """Vectorized string comparator for loser trees that skips prefixes already known to match."""

    def __init__(self, strings: np.ndarray):
        self._width = strings.itemsize
        self._bytes = np.concatenate(
            [strings.view(np.uint8), np.zeros(self._width + 8, np.uint8)]
        )
        self._eights = sliding_uint64_view(self._bytes)
        self._rests = sliding_window_view(self._bytes, self._width)

    def play(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare merge keys pairwise. Return the winners, and the losers with their LCP relative to the winner.

        The string with the longer LCP with the previous winner is the smaller, so only ties need a byte comparison.
        """
        winners = np.maximum(left, right)
        losers = np.minimum(left, right)
        ties = np.flatnonzero(((left ^ right) <= _ROW_MASK) & (losers != _EXHAUSTED))
        if len(ties):
            first, second = winners[ties], losers[ties]
            lcp = (first >> _ROW_BITS) - 1
            extra_lcp, swap = self._compare(
                (first & _ROW_MASK) * self._width + lcp,
                (second & _ROW_MASK) * self._width + lcp,
            )
            winners[ties] = np.where(swap, second, first)
            losers[ties] = _pack_merge_keys(
                np.minimum(lcp + extra_lcp, self._width),
                np.where(swap, first, second) & _ROW_MASK,
            )
        return winners, losers

    def _compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match length at each pair of byte offsets, and whether the next byte is greater on the left."""
        diff_bits = self._eights[left] ^ self._eights[right]
        match_lengths = (np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3).astype(
            np.int64
        )
        long_matches = np.flatnonzero(diff_bits == 0)
        if len(long_matches):
            match_lengths[long_matches] = _common_prefix_lengths(
                self._rests[left[long_matches]], self._rests[right[long_matches]]
            )
        return (
            match_lengths,
            self._bytes[left + match_lengths] > self._bytes[right + match_lengths],
        )


def _partition_runs(
    strings: np.ndarray, run_offsets: np.ndarray, num_leaves: int
) -> np.ndarray:
    """Range-partition all runs on the same splitters. Partition `t` of run `r` is `bounds[r, t]:bounds[r, t + 1]`."""
    sample = np.sort(strings[:: _STRINGS_PER_TREE // _SAMPLES_PER_TREE], kind="stable")
    splitters = sample[_SAMPLES_PER_TREE::_SAMPLES_PER_TREE]
    bounds = np.zeros((num_leaves, len(splitters) + 2), np.int64)
    for run_index, (start, end) in enumerate(zip(run_offsets, run_offsets[1:])):
        bounds[run_index] = np.concatenate(
            [[start], start + np.searchsorted(strings[start:end], splitters), [end]]
        )
    return bounds


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, run_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated sorted runs. Return the row indices in merged order and the merged LCP array.

    The key space is split into small partitions, each with its own loser tree. All trees advance in lockstep, so
    one NumPy operation performs a comparison in every tree. Each node stores its loser and that loser's LCP with
    the winner.
    """
    if len(run_sizes) < 2 or not len(strings):
        return np.arange(len(strings)), lcp
    depth = (len(run_sizes) - 1).bit_length()
    bounds = _partition_runs(strings, counts_to_offsets(run_sizes), 1 << depth)
    partition_sizes = np.diff(bounds).sum(axis=0)
    largest_first = np.argsort(-partition_sizes, kind="stable")[
        : np.count_nonzero(partition_sizes)
    ]
    starts = bounds[:, largest_first]
    ends = bounds[:, largest_first + 1]
    output_offsets = counts_to_offsets(partition_sizes)[largest_first]
    partition_sizes = partition_sizes[largest_first]
    num_trees = len(largest_first)

    successors = np.append(
        _pack_merge_keys(lcp.astype(np.int64), np.arange(len(strings)))[1:], _EXHAUSTED
    )
    successors[ends[starts < ends] - 1] = _EXHAUSTED
    row_to_leaf = counts_to_group_ids(run_sizes) + (1 << depth)

    comparator = _LcpComparator(strings)
    nodes = np.empty(num_trees << depth, np.int64)
    winners = np.where(starts < ends, _pack_merge_keys(0, starts), _EXHAUSTED)
    for level in reversed(range(depth)):
        pairs = winners.reshape(-1, 2, num_trees)
        winners, nodes[num_trees << level : num_trees << (level + 1)] = comparator.play(
            pairs[:, 0].ravel(), pairs[:, 1].ravel()
        )

    merged = np.empty(len(strings), np.int64)
    for step, num_active in enumerate(
        np.searchsorted(-partition_sizes, -np.arange(partition_sizes[0]))
    ):
        tree_ids = np.arange(num_active)
        rows = winners[:num_active] & _ROW_MASK
        merged[output_offsets[:num_active] + step] = winners[:num_active]
        winners = successors[rows]
        leaves = row_to_leaf[rows]
        for height in range(1, depth + 1):
            node_indices = (leaves >> height) * num_trees + tree_ids
            winners, nodes[node_indices] = comparator.play(winners, nodes[node_indices])

    order = merged & _ROW_MASK
    lcp = (merged >> _ROW_BITS) - 1
    boundary_rows = output_offsets[output_offsets > 0]
    lcp[boundary_rows] = _common_prefix_lengths(
        as_byte_matrix(strings[order[boundary_rows - 1]]),
        as_byte_matrix(strings[order[boundary_rows]]),
    )
    return order, lcp
