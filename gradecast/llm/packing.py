"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Let N(h) be the number of open windows (bins) at fill level h. Each document is assigned to the
level that minimises the sum of N(h)**2, which keeps gaps of every size available for later
documents (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). The algorithm is
online, so each partition packs its documents as it reads them and no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)

from gradecast.llm.support.documents import select_id_and_text
from gradecast.llm.support.encoding import MAX_CACHED_PIECES, Encoder
from gradecast.llm.support.tasks import CachedBroadcast, rebatch_by_text_size
from gradecast.llm.support.words import TextBatch

OPEN_TOKENS = 1 << 24
_TOKENS_PER_BATCH = 1 << 20
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SCHEMA = (
    "n_tokens long, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset `start` in a document of length `doc_tokens`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), remainder


class SequencePacker:
    """Online bin packer that indexes one partition's open windows by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.level_counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = {}

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimises the sum of squares.

        Ties go to the highest level. Level 0 means a new window. Empty and full windows are
        excluded from the sum.
        """
        source_counts = self.level_counts[:-size]
        target_counts = self.level_counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any windows that become full."""
        while len(piece.ids) > self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.level_counts[level] -= 1
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows.setdefault(level, []).append(window)
            self.level_counts[level] += 1

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With `top_up`, split the emptiest windows to fill the fullest."""
        windows = [
            window for level in sorted(self._windows) for window in self._windows[level]
        ]
        self._windows, self.level_counts[:] = {}, 0
        source_index = 0
        while source_index < len(windows):
            window = windows.pop()
            free_space = self.capacity - sum(len(piece.ids) for piece in window)
            while top_up and free_space and source_index < len(windows):
                head, remainder = windows[source_index].pop().cut(free_space)
                window.append(head)
                free_space -= len(head.ids)
                if len(remainder.ids):
                    windows[source_index].append(remainder)
                elif not windows[source_index]:
                    source_index += 1
            yield window


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    top_up: bool = True,
    cached_pieces: int = MAX_CACHED_PIECES,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    Each document is encoded as its token ids followed by `end_id`. A document longer than
    `capacity` is split into full sequences, and its remainder is bin-packed. Open windows are
    flushed at the end of a partition, or when their total capacity reaches `OPEN_TOKENS`. With
    `top_up`, their tokens are redistributed so that at most one needs padding. Otherwise they are
    all padded, and a document that fits in one sequence is never split.

    `token_ids` holds little-endian unsigned 32-bit ids, padded to `capacity` unless `n_tokens` is a
    power of two. Sequence ids are unique but not consecutive. Output is deterministic for a given
    partitioning, including across task retries. `cached_pieces` is the size of each worker's
    pre-token cache; it trades memory for speed and does not affect the results.

    A null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are packed as
    separate documents. Empty input returns no sequences.
    """
    encoder = CachedBroadcast(documents.sparkSession, Encoder(tokenizer, cached_pieces))

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = SequencePacker(capacity)
        # A batch has fewer pre-tokens than bytes, so the cache can hold several batches.
        for batch in rebatch_by_text_size(batches, cached_pieces):
            token_ids, offsets = encoder.value.encode(
                TextBatch.of(batch["text"]), end_id
            )
            for doc_id, doc_token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                yield from packer.add(
                    Piece(doc_id, len(doc_token_ids), 0, doc_token_ids)
                )
            if packer.level_counts.sum() * capacity >= OPEN_TOKENS:
                yield from packer.close(top_up)
        yield from packer.close(top_up)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_type = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
        schema = pa.schema(
            {"n_tokens": "int64", "token_ids": "binary", "pieces": pa.list_(piece_type)}
        )
        for window_batch in batched(
            generate_windows(batches), max(_TOKENS_PER_BATCH // capacity, 1)
        ):
            rows = [
                _build_sequence(window, capacity, pad_id) for window in window_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        select_id_and_text(documents)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SCHEMA)
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ids and their checksum."""
    token_ids = substring("token_ids", 4 * col("offset") + 1, 4 * col("length"))
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("token_ids"),
    )


def _build_sequence(window: list[Piece], capacity: int, pad_id: int) -> dict:
    token_ids = np.full(capacity, pad_id, "<u4")
    pieces = []
    n_tokens = 0
    for piece in window:
        token_ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    length = n_tokens if n_tokens.bit_count() == 1 else capacity
    return {
        "n_tokens": n_tokens,
        "token_ids": token_ids[:length].tobytes(),
        "pieces": pieces,
    }
