"""Vectorized word splitting and hashing, operating directly on Arrow buffers."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    combined = first * _GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += second
    return combined


def rolling_reduce(values: np.ndarray, window_size: int, combine=chain) -> np.ndarray:
    """Reduce each sliding window of `window_size` values, in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. The words of text `i` are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of `window_size` words within a single text."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(np.arange(len(text_ends)) + window_size <= text_ends)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, padded with eight trailing spaces. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            np.concatenate([data, np.full(8, ord(" "), np.uint8)]), offsets - offsets[0]
        )

    def lower_ascii(self) -> Self:
        return type(self)(
            self.data + in_range(self.data, "A", "Z") * np.uint8(32), self.offsets
        )

    def words(self, word_mask: np.ndarray | None = None) -> WordBatch:
        """Split into words: runs of bytes in `word_mask` (by default, all but ASCII whitespace)."""
        starts, ends, offsets = self.word_bounds(word_mask)
        return WordBatch(self.hash(starts, ends), starts, ends, offsets)

    def word_bounds(
        self, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the same `starts`, `ends` and `offsets` as `words`, without the cost of hashing."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.view(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            remaining = lengths[pending] - offset
            next_block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + next_block)
            pending = pending[remaining > 8]
        content = self.data.data
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(content[start:end])
            for start, end in zip(starts[pending].tolist(), ends[pending].tolist())
        ]
        return hashes
