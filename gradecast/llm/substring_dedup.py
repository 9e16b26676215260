"""Exact substring deduplication: remove long word spans that occur more than once in a corpus.

The reference text is split into shards of bounded size, each indexed by a suffix automaton. Text is
streamed through the automata to compute matching statistics, and maximal spans that meet the length
threshold are removed. The automata compare actual words, and only their matches cause removal.

Using the whole corpus as the reference would require matching every document against every shard.
Instead, fingerprints first filter out text that cannot repeat, select two copies of the rest as the
reference, and route each passage to its shard. Identical texts are processed once, as a single text
that the automata count twice.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gradecast.llm.recurrence import (
    SECTION_WORDS,
    anchors,
    every_window,
    find_repeated_ranges,
)
from gradecast.llm.suffix_automaton import SuffixAutomaton
from gradecast.llm.support.documents import (
    broadcast_if_small,
    select_id_and_text,
    count_text_bytes,
)
from gradecast.llm.support.tasks import (
    CachedBroadcast,
    run_bounds,
    rebatch_by_text_size,
)
from gradecast.llm.support.words import TextBatch
from gradecast.llm.support.workspace import CheckpointFn, workspace
from gradecast.operators.joins import broadcast_if_few, skew_join
from gradecast.storage import checkpoint

SHARD_WORDS = 200_000
BROADCAST_WORDS = 1_500_000
BROADCAST_TEXT_BYTES = 16 << 20
TASK_WORDS = 2_000_000

_BYTES_PER_WORD = 4
_KEY = ("text_hash", "second_hash")
_SPAN_COLUMNS = (*_KEY, "start", "end")
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)


def remove_repeated_spans(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, `spans` and the remaining `text` for each input row.

    A word is removed if it is part of `min_words` consecutive words that also occur at any other
    position in the input, including in the same document. All occurrences are removed, including
    the first. Words are split on ASCII whitespace and compared without normalization. `spans` lists
    the removed word ranges (`start`, `end`). The remaining text keeps its original spacing.

    Null text is treated as empty, and long texts are not truncated. Ids do not affect matching and
    may be null or duplicated; duplicate rows count as repeats. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    documents = select_id_and_text(documents)
    with workspace(documents.sparkSession) as checkpoint_fn:
        texts = checkpoint_fn(
            _with_hash_key(documents.groupBy("text").agg(count("*").alias("copies")))
        )
        passages = _passages(
            _find_candidate_passages(texts, min_words, checkpoint_fn),
            min_words,
            checkpoint_fn,
        )
        spans = checkpoint(
            _match(passages, min_words, checkpoint_fn)
            .groupBy(*_KEY)
            .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        )
    spans = broadcast_if_small(spans, "spans")
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string"
    )
    documents_with_spans = skew_join(_with_hash_key(documents), spans, _KEY, "left")
    return documents_with_spans.drop(*_KEY).mapInArrow(_remove_spans, schema)


def _with_hash_key(texts: DataFrame) -> DataFrame:
    """Add a 128-bit join key made of two 64-bit hashes of the text."""
    return texts.withColumns({name: xxhash64(lit(name), "text") for name in _KEY})


def _find_candidate_passages(
    texts: DataFrame, min_words: int, store: CheckpointFn
) -> DataFrame:
    """Trim each distinct text to the range from its first to last window with a repeated anchor.

    Texts with multiple `copies` are kept in full. This step keys texts by a single hash, which is
    safe because a collision only widens the extracted passage.
    """
    expected_fingerprints = (
        count_text_bytes(texts) // _BYTES_PER_WORD * 4 // (min_words + 3)
    )
    bounding_range = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    bounding_ranges = store(
        find_repeated_ranges(
            texts.withColumn("doc", col("text_hash")),
            anchors,
            min_words,
            expected_fingerprints,
        )
        .groupBy(col("doc").alias("text_hash"))
        .agg(array(bounding_range).alias("ranges"))
    )
    full_range = array(struct(lit(0).alias("start"), octet_length("text").alias("end")))
    duplicate_texts = texts.filter("copies > 1 AND text IS NOT NULL").withColumn(
        "ranges", full_range
    )
    unique_texts = texts.filter("copies = 1").join(
        broadcast_if_few(bounding_ranges), "text_hash"
    )
    candidate_texts = unique_texts.unionByName(duplicate_texts)
    candidates = _extract_passages(
        candidate_texts.withColumn("origin", lit(0).cast("long")), min_words
    )
    return store(
        candidates.drop("range").withColumn("doc", monotonically_increasing_id())
    )


def _passages(candidates: DataFrame, min_words: int, store: CheckpointFn) -> DataFrame:
    """Return the passages to match, each with its `section`. `witness` rows form the reference.

    A text with multiple copies is included in full as its own reference.
    """
    expected_fingerprints = candidates.agg(zeroifnull(F.sum("n_words"))).first()[0]
    section_starts = sequence(
        lit(0), col("n_words").cast("int") - min_words, lit(SECTION_WORDS)
    )
    section_columns = {
        "end": col("start") + SECTION_WORDS,
        "section": xxhash64("doc", "start"),
        "witness": lit(True),
    }
    duplicate_sections = candidates.filter("copies > 1").select(
        "doc", explode(section_starts).alias("start")
    )
    ranges = (
        store(
            find_repeated_ranges(
                candidates, every_window, min_words, expected_fingerprints
            )
        )
        .unionByName(duplicate_sections.withColumns(section_columns))
        .groupBy("doc")
        .agg(collect_list(struct("start", "end", "section", "witness")).alias("ranges"))
    )
    passages = _extract_passages(candidates.join(ranges, "doc"), min_words)
    passage_id = monotonically_increasing_id().alias("number")
    return store(
        passages.select("*", "range.section", "range.witness", passage_id).drop("range")
    )


def _extract_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Explode `ranges` into rows with each range's text and document word offset (`origin`)."""

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            text_batch = TextBatch.of(batch["text"])
            starts, ends, offsets = text_batch.word_bounds()
            range_lists = batch["ranges"].combine_chunks()
            ranges, row_idx = range_lists.flatten(), np.repeat(
                np.arange(len(batch)), range_lists.value_lengths()
            )
            start, end = (ranges.field(name).to_numpy() for name in ("start", "end"))
            n_words = np.minimum(end + min_words - 1, np.diff(offsets)[row_idx]) - start
            is_valid = n_words >= min_words
            ranges, row_idx, start, n_words = (
                ranges.filter(is_valid),
                row_idx[is_valid],
                start[is_valid],
                n_words[is_valid],
            )
            first_word, content = offsets[row_idx] + start, text_batch.data.tobytes()
            excerpts = [
                content[a:b]
                for a, b in zip(starts[first_word], ends[first_word + n_words - 1])
            ]
            yield from pa.table(
                {
                    **{name: batch[name].take(row_idx) for name in (*_KEY, "copies")},
                    "origin": batch["origin"].to_numpy()[row_idx] + start,
                    "n_words": n_words,
                    "range": ranges,
                    "text": excerpts,
                }
            ).to_batches()

    range_type = texts.schema["ranges"].dataType.elementType.simpleString()
    schema = (
        "text_hash long, second_hash long, copies long, origin long, n_words long, "
        f"range {range_type}, text binary"
    )
    nullable_ranges = col("ranges").cast(f"array<{range_type}>")
    return texts.select(*_KEY, "copies", "origin", "text", nullable_ranges).mapInArrow(
        slice_texts, schema
    )


def _match(passages: DataFrame, min_words: int, store: CheckpointFn) -> DataFrame:
    """Match each passage against its shard's automaton and return the repeated spans.

    The automata are broadcast if the measured reference size is within the limits. Otherwise,
    passages are shuffled by shard and each automaton is built in the task that uses it. Shards with
    too many passages for one task are salted, with the reference replicated to every salt value.
    """
    reference = passages.filter("witness")
    sizes = reference.agg(F.sum("n_words"), F.sum(octet_length("text"))).first()
    total_words, total_bytes = (value or 0 for value in sizes)
    shard = pmod("section", lit(max(math.ceil(total_words / SHARD_WORDS), 1)))
    passages = passages.withColumn("shard", shard)
    if total_words <= BROADCAST_WORDS and total_bytes <= BROADCAST_TEXT_BYTES:
        return _match_by_broadcast(passages, min_words)

    def build_and_match(group: pa.Table) -> pa.Table:
        return _stream(
            _build_automaton(group.filter(group["witness"])), group, min_words
        )

    replica_counts = passages.groupBy("shard").agg(
        ceil(F.sum("n_words") / TASK_WORDS).alias("replicas")
    )
    all_replicas = sequence(lit(0), col("replicas") - 1)
    assigned_replica = array(pmod(xxhash64("number"), "replicas"))
    replica = explode(when(col("witness"), all_replicas).otherwise(assigned_replica))
    return (
        passages.join(broadcast_if_few(store(replica_counts)), "shard")
        .withColumn("replica", replica)
        .groupBy("shard", "replica")
        .applyInArrow(build_and_match, _SPAN_SCHEMA)
    )


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_serialized_automaton(group: pa.Table) -> pa.Table:
        serialized = cloudpickle.dumps(_build_automaton(group))
        return pa.table({"shard": group["shard"][:1], "automaton": [serialized]})

    reference = passages.filter("witness").groupBy("shard")
    automata_df = reference.applyInArrow(
        build_serialized_automaton, "shard long, automaton binary"
    )
    broadcast_automata = CachedBroadcast(
        passages.sparkSession, dict(automata_df.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard = automaton = None
        for batch in rebatch_by_text_size(batches):
            shards = batch["shard"].to_numpy()
            for start, end in run_bounds(shards):
                if loaded_shard != shards[start]:
                    loaded_shard, automaton = shards[start], None
                    automaton = cloudpickle.loads(
                        broadcast_automata.value[loaded_shard]
                    )
                yield from _stream(automaton, batch[start:end], min_words).to_batches()

    return passages.sortWithinPartitions("shard").mapInArrow(
        match_partition, _SPAN_SCHEMA
    )


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    text_counts = zip(reference["text"].to_pylist(), reference["copies"].to_pylist())
    return SuffixAutomaton(
        text.split() for text, copies in text_counts for _ in range(min(copies, 2))
    )


def _stream(automaton: SuffixAutomaton, passages: pa.Table, min_words: int) -> pa.Table:
    @cache
    def find_spans(text: bytes) -> list[tuple[int, int]]:
        return automaton.repeated_spans(text.split(), min_words)

    columns = (passages[name].to_pylist() for name in (*_KEY, "origin", "text"))
    spans = [
        dict(zip(_SPAN_COLUMNS, (*key, word_offset + start, word_offset + end)))
        for *key, word_offset, text in zip(*columns)
        for start, end in find_spans(text)
    ]
    return pa.Table.from_pylist(
        spans, pa.schema(dict.fromkeys(_SPAN_COLUMNS, pa.int64()))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for batch in rebatch_by_text_size(batches):
        texts = TextBatch.of(batch["text"])
        starts, _, offsets = texts.word_bounds()
        content, cleaned_texts = texts.data.tobytes(), []
        spans = [
            _merge_spans(raw_spans or []) for raw_spans in batch["spans"].to_pylist()
        ]
        for row, row_spans in enumerate(spans):
            boundaries = [texts.offsets[row]]
            for word_idx in (
                offsets[row] + bound for span in row_spans for bound in span
            ):
                boundaries.append(
                    starts[word_idx]
                    if word_idx < offsets[row + 1]
                    else texts.offsets[row + 1]
                )
            boundaries.append(texts.offsets[row + 1])
            cleaned_texts.append(
                b"".join(
                    content[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
                )
            )
        yield from pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": [
                    sum(end - start for start, end in row_spans) for row_spans in spans
                ],
                "spans": pa.array(spans, pa.list_(span_type)),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        ).to_batches()


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged
