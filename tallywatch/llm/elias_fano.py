"""Elias-Fano encoding of non-decreasing integers, with vectorized random access and successor search.

The low bits of each value are bit-packed. The high bits are unary-encoded: value ``i`` sets bit
``i + (value >> width)``. This takes about ``2 + log2(largest / count)`` bits per value (Vigna,
"Quasi-succinct indices", WSDM 2013), and two rank directories add two more.
"""

from typing import NamedTuple

import numpy as np

from tallywatch.llm.words import counts_to_offsets

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << np.uint64(7)

# For each byte value, the positions of its set bits, least significant first.
_SELECT_IN_BYTE_TABLE = np.argsort(
    ~np.arange(256)[:, np.newaxis] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence. Every field is an array, so it can be memory-mapped."""

    low_width: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, sorted array of non-negative integers."""
        width = min(56, max(0, (int(values[-1]) // len(values)).bit_length() - 1))
        low_bits = np.unpackbits(
            values.astype("<i8")[:, np.newaxis].view(np.uint8), 1, width, "little"
        )
        lows = np.append(
            np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)
        )

        bit_positions = (values >> width) + np.arange(len(values))
        high_bits = np.zeros(((bit_positions[-1] + 1) // 64 + 1) * 64, np.uint8)
        high_bits[bit_positions] = 1
        highs = np.packbits(high_bits, bitorder="little").view("<u8")
        ones_before = counts_to_offsets(np.bitwise_count(highs))
        zeros_before = 64 * np.arange(len(ones_before)) - ones_before
        return cls(
            np.array([width]),
            lows,
            highs,
            ones_before.astype(np.uint32),
            zeros_before.astype(np.uint32),
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions."""
        return (self._select(positions, ones=True) - positions) << self.low_width[
            0
        ] | self._lows_at(positions)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the position of the first value >= the target and whether it is an exact match."""
        width = int(self.low_width[0])
        last_zero_rank = int(self.zeros_before[-1]) - 1
        high = targets >> width
        low = targets & (1 << width) - 1
        # Values with the same high bits lie between two zeros. Binary search that range on the low bits.
        start_rank = np.clip(high - 1, 0, last_zero_rank)
        end_rank = np.minimum(high, last_zero_rank)
        lower_bounds = np.where(
            high > 0, self._select(start_rank, ones=False) - start_rank, 0
        )
        end = self._select(end_rank, ones=False) - end_rank
        is_match = np.zeros(len(targets), np.bool_)
        active = np.flatnonzero(lower_bounds < end)
        left = lower_bounds[active]
        right = end[active]
        low = low[active]
        while len(active):
            middle = (left + right) >> 1
            diff = self._lows_at(middle) - low
            is_match[active[diff == 0]] = True
            left = np.where(diff < 0, middle + 1, left)
            right = np.where(diff < 0, right, middle)
            lower_bounds[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            low = low[remaining]
        return lower_bounds, is_match

    def _lows_at(self, positions: np.ndarray) -> np.ndarray:
        width = int(self.low_width[0])
        bit_offsets = positions * width
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1-bit (or 0-bit, if ``ones`` is false) with each zero-based rank."""
        rank_directory = self.ones_before if ones else self.zeros_before
        ranks = ranks.astype(np.uint32)
        word_indices = np.searchsorted(rank_directory, ranks, side="right") - 1
        words = self.highs[word_indices] if ones else ~self.highs[word_indices]
        local_ranks = (ranks - rank_directory[word_indices]).astype(np.uint64)

        # Broadword select: one subtraction compares the rank with the cumulative popcounts of all eight bytes.
        cumulative_counts = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        skipped_bytes = (
            (local_ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - cumulative_counts
        ) & _BYTE_MSB_MASK
        shifts = np.bitwise_count(skipped_bytes).astype(np.uint64) << 3
        local_ranks -= cumulative_counts << 8 >> shifts & 0xFF
        bit_in_byte = _SELECT_IN_BYTE_TABLE[
            ((words >> shifts & 0xFF) << 3 | local_ranks).view(np.int64)
        ]
        return (word_indices << 6) + shifts.view(np.int64) + bit_in_byte
