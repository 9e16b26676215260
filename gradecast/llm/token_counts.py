"""Count tokens map-side using a two-tier lookup.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses fall
back to a worker-local cache, and only cache misses reach the tokenizer. Pre-tokens are identified
by 64-bit hashes and are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradecast.llm.support.documents import select_id_and_text
from gradecast.llm.support.encoding import Encoder
from gradecast.llm.support.lookup import MISSING, HashTable
from gradecast.llm.support.tasks import (
    CachedBroadcast,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from gradecast.llm.support.words import TextBatch

_SAMPLE_TASKS = 4
_PIECE_STATS_DTYPE = np.dtype(
    [("hash", np.uint64), ("n_tokens", np.int8), ("uses", np.int64)]
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 17,
    sample_size: int = 5_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row.

    The broadcast table holds at most `table_size` pre-tokens, at 18 bytes each. They are selected
    from about `sample_size` documents; the selection affects only performance, never the counts.

    Null or empty texts have zero bytes and tokens, and long texts are never truncated. Null ids and
    duplicate rows are preserved, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    documents = select_id_and_text(documents)
    encoder = CachedBroadcast(spark, Encoder(tokenizer_path))
    frequent_pieces = CachedBroadcast(
        spark, _build_frequent_piece_table(documents, encoder, table_size, sample_size)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = TextBatch.of(batch["text"])
            starts, ends, piece_offsets = encoder.value.pieces(texts)
            hashes = texts.hash(starts, ends)
            counts = frequent_pieces.value.get(hashes).astype(np.int64)
            misses = np.flatnonzero(counts == MISSING)
            _, counts[misses] = encoder.value.look_up(
                texts, starts[misses], ends[misses], hashes[misses]
            )
            yield from pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(texts.offsets),
                    "n_tokens": np.diff(lengths_to_offsets(counts)[piece_offsets]),
                }
            ).to_batches()

    return documents.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _build_frequent_piece_table(
    documents: DataFrame, encoder: CachedBroadcast, table_size: int, sample_size: int
) -> HashTable:
    """Build a token count lookup by merging each sample partition's top `table_size` pre-tokens."""

    def find_top_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_pieces = np.empty(0, _PIECE_STATS_DTYPE)
        for batch in rebatch_by_text_size(batches):
            batch_stats = _count_repeated_pieces(
                TextBatch.of(batch["text"]), encoder.value
            )
            top_pieces = _select_most_frequent(
                np.concatenate([top_pieces, batch_stats]), table_size
            )
        yield pa.record_batch({"tallies": [top_pieces.tobytes()]})

    fraction = min(sample_size / max(documents.count(), 1), 1.0)
    sample_df = (
        documents.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    )
    partition_stats = sample_df.mapInArrow(find_top_pieces, "tallies binary").collect()
    top_pieces = _select_most_frequent(
        np.frombuffer(
            b"".join(row.tallies for row in partition_stats), _PIECE_STATS_DTYPE
        ),
        table_size,
    )
    table = HashTable(table_size, np.int8)
    table.add(top_pieces["hash"].copy(), top_pieces["n_tokens"])
    return table


def _count_repeated_pieces(texts: TextBatch, encoder: Encoder) -> np.ndarray:
    starts, ends, _ = encoder.pieces(texts)
    hashes, first_idx, freqs = np.unique(
        texts.hash(starts, ends), return_index=True, return_counts=True
    )
    hashes = hashes[freqs > 1]
    first_idx = first_idx[freqs > 1]
    freqs = freqs[freqs > 1]
    _, token_counts = encoder.look_up(texts, starts[first_idx], ends[first_idx], hashes)
    return np.rec.fromarrays([hashes, token_counts, freqs], _PIECE_STATS_DTYPE)[
        token_counts <= np.iinfo(np.int8).max
    ]


def _select_most_frequent(piece_stats: np.ndarray, limit: int) -> np.ndarray:
    _, first_idx, inverse = np.unique(
        piece_stats["hash"], return_index=True, return_inverse=True
    )
    merged = piece_stats[first_idx]
    merged["uses"] = np.bincount(inverse, piece_stats["uses"])
    return merged[np.argsort(-merged["uses"], kind="stable")[:limit]]
