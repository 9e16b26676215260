"""Fingerprint-based prefilter that finds ranges of word windows that may repeat in a corpus.

Fingerprints are deduplicated map-side within each batch, so only one of each is shuffled by key.
This limits skew: however common a passage is, no task receives more than one copy of it per input
batch.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gradecast.llm.support.parcels import (
    PACKED_BUCKET_SCHEMA,
    get_bucket_count,
    pack_by_bucket,
    unpack_records,
)
from gradecast.llm.support.tasks import run_starts, rebatch_by_text_size
from gradecast.llm.support.words import (
    TextBatch,
    WordBatch,
    chain,
    mix64,
    rolling_reduce,
)

SLICE_BYTES = 4 << 20
SECTION_WORDS = 4_096

_RANGE = [("start", np.int32), ("end", np.int32)]
_MARK = np.dtype([("key", np.uint64), ("doc", np.int64), *_RANGE])
_CLAIM = np.dtype(
    [("doc", np.int64), ("section", np.int64), ("witness", bool), *_RANGE]
)
_MARKS, _CLAIMS = 0, 1

FingerprintFn = Callable[[WordBatch, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def every_window(
    words: WordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one fingerprint per window, with the range of window positions it covers."""
    positions = words.window_starts(width)
    return (
        mix64(rolling_reduce(words.hashes, width)[positions]),
        positions,
        positions + 1,
    )


def anchors(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse fingerprints, anchoring each window on its minimum-hash half-width n-gram.

    Identical windows select the same anchor, and adjacent windows usually do (Schleimer et al.,
    "Winnowing", 2003). A window whose anchor is unique cannot be a duplicate.
    """
    half_width = (width + 1) // 2
    positions = words.window_starts(width)
    ngram_hashes = mix64(rolling_reduce(words.hashes, half_width))
    indexed_hashes = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    anchor_idx = (
        rolling_reduce(indexed_hashes, width - half_width + 1, np.minimum)[positions]
        & 0xFFFFFFFF
    )
    is_start = run_starts(anchor_idx)
    return (
        mix64(ngram_hashes[anchor_idx[is_start]]),
        positions[is_start],
        positions[np.roll(is_start, -1)] + 1,
    )


def find_repeated_ranges(
    texts: DataFrame,
    fingerprint_fn: FingerprintFn,
    width: int,
    expected_fingerprints: int,
) -> DataFrame:
    """Find the windows in `texts` (`doc`, `text`) whose fingerprint occurs more than once.

    Each row covers the windows of `doc` at positions [`start`, `end`). A `section` identifies a
    bounded chunk of one document. Windows with the same fingerprint are assigned to one or more
    sections, and in each section two of them are flagged as `witness` (reference copies).
    `expected_fingerprints` is an estimate used to choose the bucket count.
    """
    num_buckets = get_bucket_count(texts.sparkSession, expected_fingerprints)

    def bucket_by_document(ranges: np.ndarray) -> pa.RecordBatch:
        return pack_by_bucket(
            ranges, mix64(ranges["doc"].view(np.uint64)), num_buckets, _CLAIMS
        )

    def dedup_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            words = TextBatch.of(batch["text"]).words()
            keys, starts, ends = fingerprint_fn(words, width)
            text_idx = words.text_numbers()[starts]
            doc_ids = batch["doc"].to_numpy()[text_idx]
            doc_offsets = words.offsets[text_idx]
            fingerprints = _build_records(
                _MARK, keys, doc_ids, starts - doc_offsets, ends - doc_offsets
            )
            distinct_fingerprints, ranges = _resolve_duplicate_fingerprints(
                fingerprints
            )
            yield pack_by_bucket(
                distinct_fingerprints, distinct_fingerprints["key"], num_buckets, _MARKS
            )
            yield bucket_by_document(_merged(ranges))

    def resolve_bucket_duplicates(packed: pa.Table) -> pa.Table:
        fingerprints = unpack_records(
            packed.filter(pc.field("tag") == _MARKS)["parcel"], _MARK
        )
        new_ranges = pa.table(
            bucket_by_document(_resolve_duplicate_fingerprints(fingerprints)[1])
        )
        return pa.concat_tables([new_ranges, packed.filter(pc.field("tag") == _CLAIMS)])

    def merge_ranges(packed: pa.Table) -> pa.Table:
        ranges = _merged(unpack_records(packed["parcel"], _CLAIM))
        return pa.table({name: ranges[name].copy() for name in _CLAIM.names})

    return (
        texts.select("doc", "text")
        .mapInArrow(dedup_within_batches, PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(resolve_bucket_duplicates, PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            merge_ranges, "doc long, section long, witness boolean, start int, end int"
        )
    )


def _resolve_duplicate_fingerprints(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first record per fingerprint, and a range for every non-unique occurrence."""
    fingerprints = fingerprints.take(np.argsort(fingerprints["key"]))
    is_start = run_starts(fingerprints["key"])
    duplicate_idx = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
    duplicates = fingerprints.take(duplicate_idx)
    group_starts = np.flatnonzero(is_start[duplicate_idx])
    group_sizes = np.diff(group_starts, append=len(duplicates))
    is_witness = np.zeros(len(duplicates), bool)

    def flag_next_witnesses() -> np.ndarray:
        is_earliest = ~is_witness
        for values in (
            duplicates["doc"],
            duplicates["start"],
            np.arange(len(duplicates)),
        ):
            masked = np.where(is_earliest, values, np.iinfo(values.dtype).max)
            is_earliest &= masked == np.minimum.reduceat(masked, group_starts).repeat(
                group_sizes
            )
        is_witness[is_earliest] = True
        return is_earliest

    first_records = duplicates.compress(flag_next_witnesses())
    flag_next_witnesses()
    fingerprints.put(duplicate_idx[group_starts], first_records)
    chunk_idx = (first_records["start"] // SECTION_WORDS).astype(np.uint64)
    section = (
        mix64(chain(first_records["doc"].view(np.uint64), chunk_idx))
        .view(np.int64)
        .repeat(group_sizes)
    )
    ranges = _build_records(
        _CLAIM,
        duplicates["doc"],
        section,
        is_witness,
        duplicates["start"],
        duplicates["end"],
    )
    return fingerprints.compress(is_start), ranges


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges with the same `doc`, `section` and `witness`."""
    group_keys = ("doc", "section", "witness")
    # One sort key is several times faster than four. Hash collisions only cause fewer merges.
    hashes = mix64(
        reduce(chain, (ranges[name].astype(np.uint64) for name in group_keys))
    )
    ranges = ranges.take(np.argsort((hashes >> 1) + ranges["start"].astype(np.uint64)))
    group_offset = np.cumsum(run_starts(*(ranges[name] for name in group_keys))) << 32
    max_end = np.maximum.accumulate(group_offset + ranges["end"])
    is_start = run_starts(group_offset) | (
        group_offset + ranges["start"] > np.roll(max_end, 1)
    )
    merged = ranges.compress(is_start)
    merged["end"] = (max_end - group_offset)[np.roll(is_start, -1)]
    return merged


def _build_records(record_type: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), record_type)
    for name, column in zip(record_type.names, columns):
        records[name] = column
    return records
