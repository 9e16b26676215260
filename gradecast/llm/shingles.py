"""Word shingle sets, their bitmap signatures, and Jaccard comparison of the sets within a tile."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gradecast.llm.support.tasks import run_starts, get_slice_bounds
from gradecast.llm.support.words import TextBatch, mix64, rolling_reduce

_LENGTH_BITS = 6


def iter_shingle_sets(
    column: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit codes.

    A non-empty text with fewer than `width` words is treated as a single shingle.
    """
    for slice_start, slice_end in get_slice_bounds(column):
        words = TextBatch.of(column[slice_start:slice_end]).lower_ascii().words()
        cumulative_bytes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        codes = _encode_shingles(words.hashes, cumulative_bytes, width)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start >= width:
                text_codes = np.sort(codes[start : end - width + 1])
                yield text_codes[run_starts(text_codes)]
            elif end > start:
                yield _encode_shingles(
                    words.hashes[start:end],
                    cumulative_bytes[start : end + 1],
                    end - start,
                )
            else:
                yield codes[:0]


def _encode_shingles(
    hashes: np.ndarray, cumulative_bytes: np.ndarray, width: int
) -> np.ndarray:
    """Hash shingles, encoding length in the top bits so longer, more selective ones sort first."""
    max_length = (1 << _LENGTH_BITS) - 1
    inverted_length = max_length - np.minimum(
        cumulative_bytes[width:] - cumulative_bytes[:-width], max_length
    )
    top_bits = inverted_length.view(np.uint64) << (64 - _LENGTH_BITS)
    return top_bits | (mix64(rolling_reduce(hashes, width)) >> _LENGTH_BITS)


def bitmap(codes: np.ndarray) -> bytes:
    """Build an XOR bitmap of two to four bits per shingle, where each hash toggles one bit."""
    num_bits = max(64, 2 << len(codes).bit_length())
    return np.packbits(
        np.bincount(codes.view(np.int64) % num_bits, minlength=num_bits) & 1
    ).tobytes()


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


class Tile:
    """Signatures for a block of similarly sized sets. Sets sharing a label are already connected.

    Each bit that differs between two bitmaps implies at least one shingle in the symmetric
    difference, which gives an upper bound on the overlap (Sandes et al., "Bitmap Filter", 2020).
    `overlap_limits` provides an additional upper bound on each set's overlaps.
    """

    def __init__(
        self,
        threshold: Fraction,
        labels: np.ndarray,
        sizes: np.ndarray,
        overlap_limits: np.ndarray,
        bitmaps: np.ndarray,
    ):
        self._threshold = threshold
        self._sizes = sizes
        self._limits = overlap_limits
        self._labels = labels.copy()
        unique_labels, counts = np.unique(labels, return_counts=True)
        self._in_largest = labels == unique_labels[counts.argmax()]
        width = min(map(len, bitmaps)) // 8
        chunked_bitmaps = (
            np.frombuffer(bits, np.uint64).reshape(-1, width) for bits in bitmaps
        )
        self._bitmaps = np.array(
            [np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps]
        )

    def contenders(self) -> np.ndarray:
        """Return a mask of the sets that could gain a new edge, given the overlap bounds."""
        is_candidate = np.zeros(len(self._sizes), bool)
        for row, candidates in self._candidates():
            is_candidate[row] = is_candidate[candidates] = True
        return is_candidate

    def links(self, shingle_sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield edges, verified by exact Jaccard similarity, that span this tile's components."""
        for row, candidates in self._candidates():
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._enough(
                    intersection_size(shingle_sets[row], shingle_sets[candidate]),
                    row,
                    candidate,
                ):
                    yield row, candidate
                    self._labels[self._labels == self._labels[row]] = self._labels[
                        candidate
                    ]
                    candidates = candidates[
                        self._labels[candidates] != self._labels[candidate]
                    ]

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set outside the largest component with its candidates among visited sets."""
        visited = self._in_largest.copy()
        for row in np.flatnonzero(~visited):
            candidates = np.flatnonzero(visited & (self._labels != self._labels[row]))
            visited[row] = True
            overlap_limits = np.minimum(self._limits[candidates], self._limits[row])
            candidates = candidates[self._enough(overlap_limits, row, candidates)]
            popcounts = np.bitwise_count(self._bitmaps[candidates] ^ self._bitmaps[row])
            hamming_distances = popcounts.sum(axis=1, dtype=np.int64)
            max_overlap = (
                self._sizes[candidates] + self._sizes[row] - hamming_distances
            ) // 2
            if (may_match := self._enough(max_overlap, row, candidates)).any():
                yield row, candidates[may_match][hamming_distances[may_match].argsort()]

    def _enough(self, overlap, row, candidates):
        union_size = self._sizes[candidates] + self._sizes[row] - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
