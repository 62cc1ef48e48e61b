"""Vectorized word tokenization and hashing, with words represented as UTF-8 byte ranges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# UTF-8 continuation bytes. Counting all other bytes gives the number of code points.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_membership_mask(data: bytes, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(byte_values)] = 1
    return np.frombuffer(data.translate(lookup_table.tobytes()), np.bool_)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def count_flags_per_range(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def window_coverage_mask(starts: np.ndarray, size: int, num_words: int) -> np.ndarray:
    """Return a mask of the words covered by windows of ``size`` words at ``starts``, which must be distinct."""
    deltas = np.zeros(num_words + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + size] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


class Words:
    """An array of texts split into words on separator bytes. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words from ``offsets[t]`` up to
    ``offsets[t + 1]``, and its bytes follow a padding space at ``text_offsets[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        padded = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        data, self.text_offsets = flatten_to_bytes(padded)
        self.data = data + b" " * 8
        self.gaps = byte_membership_mask(self.data, separators)
        boundaries = np.flatnonzero(self.gaps[1:] != self.gaps[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def chunks(
        self, word_indices: np.ndarray | slice, byte_offset: int = 0
    ) -> np.ndarray:
        """Read up to eight bytes of each selected word, starting at ``byte_offset``, as little-endian integers."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts = self.starts[word_indices] + byte_offset
        return (
            uint64_view[starts]
            & LOW_BYTE_MASKS[np.minimum(self.ends[word_indices] - starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.chunks(slice(None)) + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[long_words] = mix64(
                hashes[long_words] + self.chunks(long_words, byte_offset)
            )
            long_words = long_words[lengths[long_words] > byte_offset + 8]
        for word_idx in long_words.tolist():
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each range of word indices, joined by single spaces."""
        keep_mask = ~self.gaps
        keep_mask[self.ends] = True
        joined = np.frombuffer(self.data, np.uint8)[keep_mask]
        byte_offsets = counts_to_offsets(self.ends - self.starts + 1)
        joined[byte_offsets[1:] - 1] = ord(" ")
        return map(
            joined.tobytes().__getitem__,
            map(slice, byte_offsets[starts].data, (byte_offsets[ends] - 1).data),
        )


def window_start_indices(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of every window of ``size`` words that fits within a single text."""
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(size, len(text_ends) + size) <= text_ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` words by repeatedly doubling the span covered."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span += step
    return hashes
