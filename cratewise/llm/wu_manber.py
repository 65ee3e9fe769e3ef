"""Multi-pattern search over sequences of integers (Wu and Manber, 1994)."""

from dataclasses import dataclass

import numpy as np

from cratewise.llm.blocks import concat_ranges

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_BLOCK_LENGTH = 3
_STRIPE_LENGTH = 128


def _hash_blocks(
    symbols: np.ndarray, starts: np.ndarray, length: int, hash_bits: int
) -> np.ndarray:
    """Return a `hash_bits`-bit hash of the `length` symbols at each start position."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset]) * _HASH_MULTIPLIER
    return (hashes >> (64 - hash_bits)).view(np.int64)


@dataclass(frozen=True)
class PatternSet:
    """Search tables for equal-length patterns. Pattern `i` is the `length` unsigned `symbols` at `starts[i]`.

    `shifts` maps the hash of the search window's last block to the distance the window can advance without missing
    a match. A zero shift triggers a lookup of the patterns with that suffix hash: `keys` holds each pattern's suffix
    hash packed with its prefix hash, in sorted order, and `numbers` holds the corresponding pattern indices.
    """

    symbols: np.ndarray
    starts: np.ndarray
    length: int
    block: int
    bits: int
    shifts: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray

    @staticmethod
    def of(symbols: np.ndarray, starts: np.ndarray, length: int) -> "PatternSet":
        """Build the search tables. The shift table has several slots per block so that most shifts are maximal."""
        block_length = min(_MAX_BLOCK_LENGTH, (length + 1) // 2)
        hash_bits = min(max((16 * len(starts)).bit_length(), 12), 24)
        shifts = np.full(1 << hash_bits, min(length - block_length + 1, 255), np.uint8)
        for offset in range(length - block_length + 1):
            shifts[_hash_blocks(symbols, starts + offset, block_length, hash_bits)] = (
                min(length - block_length - offset, 255)
            )
        keys = PatternSet._bucket_keys(symbols, starts, length, block_length, hash_bits)
        pattern_ids = np.argsort(keys)
        return PatternSet(
            symbols,
            starts,
            length,
            block_length,
            hash_bits,
            shifts,
            keys[pattern_ids],
            pattern_ids,
        )

    @staticmethod
    def _bucket_keys(
        symbols: np.ndarray,
        starts: np.ndarray,
        length: int,
        block_length: int,
        hash_bits: int,
    ) -> np.ndarray:
        suffix_hashes = _hash_blocks(
            symbols, starts + length - block_length, block_length, hash_bits
        )
        return (suffix_hashes << 32) | _hash_blocks(
            symbols, starts, length - block_length, 32
        )

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate positions, where the shift is zero. All stripes of the text are scanned in lockstep."""
        positions = np.arange(0, len(text) - self.length + 1, _STRIPE_LENGTH)
        stripe_ends = np.minimum(
            positions + _STRIPE_LENGTH, len(text) - self.length + 1
        )
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[
                _hash_blocks(
                    text, positions + (self.length - self.block), self.block, self.bits
                )
            ]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, stripe_ends = (
                positions[positions < stripe_ends],
                stripe_ends[positions < stripe_ends],
            )
        return np.concatenate(candidates)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlaps. Each match is verified in full."""
        positions = self.stops(text)
        keys = self._bucket_keys(text, positions, self.length, self.block, self.bits)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        positions = np.repeat(positions, bucket_sizes)
        pattern_ids = self.numbers[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            is_match = (
                text[positions + offset]
                == self.symbols[self.starts[pattern_ids] + offset]
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return positions, pattern_ids
