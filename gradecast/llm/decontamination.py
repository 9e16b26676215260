"""Detect benchmark contamination in training documents, including edited copies of test items.

Uses seed-and-extend: all word n-grams of the benchmark are joined to the corpus map-side, and each
candidate passage is aligned with its item using Smith-Waterman. Text is tokenised into lowercase
alphanumeric words, so case, punctuation and line breaks are ignored.

Every n-gram is used as a seed, regardless of frequency. Leaked copies inflate the frequency of
their own n-grams, so selecting rare seeds would hurt recall most for the most widely leaked items.
Any passage that shares an n-gram with an item is therefore a candidate, and a document's result is
independent of the rest of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from gradecast.llm.support.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_id_and_text,
    select_key_and_text,
)
from gradecast.llm.support.lookup import MISSING, build_hash_index
from gradecast.llm.support.tasks import (
    CachedBroadcast,
    lengths_to_offsets,
    run_starts,
    expand_ranges,
    rebatch_by_text_size,
)
from gradecast.llm.support.words import TextBatch, WordBatch, in_range, rolling_reduce
from gradecast.llm.support.workspace import workspace
from gradecast.operators.frames import union_all
from gradecast.operators.joins import broadcast_if_few
from gradecast.operators.ordering import with_running_total
from gradecast.storage import checkpoint

MATCH, MISMATCH, GAP = 2, -1, -1
_MATCH_COLUMNS = ("item_id", "points", "item_words", "first_word", "end_word")


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and search settings for contamination detection.

    An alignment scores `MATCH` points per matching word. It counts as contamination if it reaches
    either `min_score` times the item's maximum points or the points for `sure_words` words, subject
    to a minimum of the points for `min_words` words. A passage is a candidate if it shares
    `seed_words` consecutive words with the item. The benchmark is broadcast in blocks of
    `block_bytes`, with one corpus scan per block.
    """

    min_score: float = 0.5
    sure_words: int = 13
    min_words: int = 6
    seed_words: int = 3
    block_bytes: int = 4 << 20

    def points_needed(self, item_words: int) -> float:
        return MATCH * max(
            self.min_words, min(self.sure_words, self.min_score * item_words)
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per passage that matches an item in `benchmark` (`item_id`, `text`).

    The output contains `doc_id`, `text_hash`, `item_id`, the alignment's `points`, `score` (the
    fraction of the item's maximum points), and the passage's word range from `first_word`
    (inclusive) to `end_word` (exclusive).

    Null, empty and very short texts in either input never match, and long texts are not truncated.
    Null ids are preserved. Benchmark items are deduplicated; duplicate documents produce duplicate
    rows. The result is empty if either input is empty.
    """
    spark = documents.sparkSession
    valid_text = make_valid_utf8("text").alias("text")
    corpus = select_key_and_text(documents).select(*DOCUMENT_KEY, valid_text)
    items = benchmark.select(col("item_id").cast("long"), valid_text).dropna(
        subset="text"
    )
    with workspace(spark) as checkpoint_fn:
        items = checkpoint_fn(
            items.distinct().withColumn("number", monotonically_increasing_id())
        )
        items = checkpoint_fn(
            with_running_total(items, [], ["number"], octet_length("text") + 16)
        )
        block_id = floor(col("total_before") / config.block_bytes)
        blocks = [
            items.filter(block_id == i).select("item_id", "text")
            for i in range((items.agg(F.max(block_id)).first()[0] or 0) + 1)
        ]
        matches = union_all(
            checkpoint_fn(_match_benchmark_block(corpus, block.toArrow(), config))
            for block in blocks
        )
        score = col("points") / (MATCH * col("item_words"))
        return checkpoint(matches.withColumn("score", score).drop("item_words"))


def flag_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match, if any, for each input row.

    The best match is reported as `item_id`, `score`, `first_word` and `end_word`. Ties are broken
    by lowest item id, then earliest passage. See `find_contamination` for edge cases.
    """
    sort_key = struct(
        (-col("score")).alias("shortfall"), "item_id", "first_word", "end_word"
    )
    match_summary = (
        find_contamination(documents, benchmark, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min(sort_key).alias("best"),
        )
    )
    return join_on_document_key(
        select_id_and_text(documents), broadcast_if_few(checkpoint(match_summary))
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull(-col("best.shortfall")).alias("score"),
        "best.first_word",
        "best.end_word",
    )


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents matched by `find_contamination`, preserving all input columns."""
    contaminated_keys = find_contamination(documents, benchmark, config).select(
        *DOCUMENT_KEY
    )
    return join_on_document_key(
        documents,
        broadcast_if_few(checkpoint(contaminated_keys.distinct())),
        "left_anti",
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in `passage`.

    Each cell packs its score into the high 32 bits and its alignment's start into the low 32 bits,
    so no traceback is needed. Gaps along a row are computed with a running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << 32)
    row, best_cell, best_end = initial_row, 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(row + (GAP << 32), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] >> 32 > best_cell >> 32:
            best_cell, best_end = int(row[end]), end
    return best_cell >> 32, best_cell & 0xFFFFFFFF, best_end


def alignment_score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return a cheap upper bound on the `smith_waterman` score, ignoring gaps and mismatches.

    This reduces to the longest common subsequence, with each row stored as one bit per item word
    (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
    """
    word_masks = {}
    for position, word in enumerate(item.tolist()):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    for word_mask in filter(None, map(word_masks.get, passage.tolist())):
        matched = row & word_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return MATCH * (len(item) - row.bit_count())


class _SeedIndex:
    """Inverted index from the n-grams in a benchmark block to their items and word positions."""

    def __init__(self, items: WordBatch, config: ContaminationConfig):
        self.search = config
        self.words = items.hashes
        self.offsets = items.offsets
        positions = items.window_starts(config.seed_words)
        word_to_item = items.text_numbers()
        ngrams = rolling_reduce(items.hashes, config.seed_words)[positions]
        positions = positions[np.argsort(ngrams)]
        seeds, counts = np.unique(ngrams, return_counts=True)
        self.seeds = build_hash_index(seeds)
        self.use_offsets = lengths_to_offsets(counts)
        self.items = word_to_item[positions]
        self.places = positions - items.offsets[self.items]

    def leaks(self, words: WordBatch) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item index, points, item length, start word, end word) per match."""
        positions = words.window_starts(self.search.seed_words)
        seeds = self.seeds.get(
            rolling_reduce(words.hashes, self.search.seed_words)[positions]
        )
        positions = positions[seeds != MISSING]
        seeds = seeds[seeds != MISSING]
        hit_offsets = np.searchsorted(positions, words.offsets)
        for text_idx in np.flatnonzero(np.diff(hit_offsets)).tolist():
            hits = slice(hit_offsets[text_idx], hit_offsets[text_idx + 1])
            document = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            for item_idx, start, end in self._passages(
                positions[hits] - words.offsets[text_idx], seeds[hits]
            ):
                item = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
                passage = document[start:end]
                min_points = self.search.points_needed(len(item))
                if alignment_score_upper_bound(item, passage) < min_points:
                    continue
                points, match_start, match_end = smith_waterman(item, passage)
                if points >= min_points:
                    yield text_idx, item_idx, points, len(
                        item
                    ), start + match_start, start + match_end

    def _passages(
        self, positions: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return candidate passages as (item index, start, end).

        The span implied by each seed hit is padded by the item's length on both sides, and
        overlapping spans for the same item are merged.
        """
        counts = self.use_offsets[seeds + 1] - self.use_offsets[seeds]
        postings = expand_ranges(self.use_offsets[seeds], counts)
        items = self.items[postings]
        item_starts = np.repeat(positions, counts) - self.places[postings]
        order = np.lexsort((item_starts, items))
        items = items[order]
        item_starts = item_starts[order]
        lengths = self.offsets[items + 1] - self.offsets[items]
        starts = np.maximum(item_starts - lengths, 0)
        ends = item_starts + 2 * lengths
        is_new_span = run_starts(items) | (starts > np.roll(ends, 1))
        return zip(
            items[is_new_span].tolist(),
            starts[is_new_span].tolist(),
            ends[np.roll(is_new_span, -1)].tolist(),
        )


def _match_benchmark_block(
    corpus: DataFrame, items: pa.Table, config: ContaminationConfig
) -> DataFrame:
    index = _SeedIndex(_extract_normalised_words(items["text"]), config)
    broadcast_index = CachedBroadcast(corpus.sparkSession, (index, items["item_id"]))

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_index, item_ids = broadcast_index.value
        for batch in rebatch_by_text_size(batches):
            if matches := list(
                seed_index.leaks(_extract_normalised_words(batch["text"]))
            ):
                text_indices, item_indices, *match_fields = map(pa.array, zip(*matches))
                columns = [
                    *batch.select(DOCUMENT_KEY).take(text_indices).columns,
                    item_ids.take(item_indices),
                    *match_fields,
                ]
                yield from pa.table(
                    columns, [*DOCUMENT_KEY, *_MATCH_COLUMNS]
                ).to_batches()

    return corpus.mapInArrow(
        find_matches,
        ", ".join(f"{name} long" for name in (*DOCUMENT_KEY, *_MATCH_COLUMNS)),
    )


def _extract_normalised_words(column: pa.ChunkedArray) -> WordBatch:
    texts = TextBatch.of(pc.utf8_lower(column))
    data = texts.data
    is_word_byte = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    # Treat these UTF-8 sequences as separators: Latin-1 symbols (two bytes, lead byte C2) and
    # dashes, curly quotes and other symbols (three bytes, lead byte E2).
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)
        ] = False
    return texts.words(is_word_byte)
