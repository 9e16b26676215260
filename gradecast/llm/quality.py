"""Score documents by the fraction of their text that is in high-quality lines.

A linear-chain conditional random field (CRF) labels each line using its own features and those of
the adjacent lines. A document's score is the length-weighted mean of its lines' forward-backward
marginals. All features are derived from the text alone.

Labels are provided per document and distributed across lines in proportion to line length, so the
model can still classify a short, clean heading on a low-quality page as good.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from gradecast.llm.crf import LinearChainCRF, fit_crf
from gradecast.llm.support.documents import select_id_and_text
from gradecast.llm.support.tasks import (
    run_starts,
    get_slice_bounds,
    rebatch_by_text_size,
)
from gradecast.llm.support.words import TextBatch, chain, in_range, is_space, mix64

FEATURES = (
    "log_words",
    "few_words",
    "capitals",
    "digits",
    "symbols",
    "word_length",
    "short_words",
    "punctuated_words",
    "ends_a_sentence",
    "repeated_words",
    "repeated_pairs",
    "log_copies_in_document",
)

# Total log odds contributed by a document's label when every line agrees with it.
_LABEL_STRENGTH = 8.0


class LineFeatures(NamedTuple):
    """The text index, line number, size in bytes and features of each non-blank line in a batch."""

    texts: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 100_000,
    max_lines_per_document: int = 2_000,
    penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit the CRF on a bounded sample of the documents in `labels` (`doc_id`, `quality` 0 or 1).

    The sample is the `max_documents` ids with the lowest hashes, limited to as many complete
    documents as fit in `max_lines` lines. Documents with more than `max_lines_per_document` lines
    would dominate the sample, so they are excluded from training but still scored as usual.

    Labels with a null id or quality are ignored, and conflicting labels for an id are averaged.
    Duplicate rows count once. If there are no valid labels, every line scores 0.5.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample = (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            lines = extract_line_features(batch["text"])
            within_limit = (
                np.bincount(lines.texts)[lines.texts] <= max_lines_per_document
            )
            lines = LineFeatures(*(column[within_limit] for column in lines))
            columns = {
                name: batch[name].take(lines.texts) for name in ("document", "quality")
            }
            columns |= {"number": lines.numbers, "size": lines.sizes}
            yield from pa.table(
                columns | dict(zip(FEATURES, lines.features.T))
            ).to_batches()

    schema = "document long, quality double, number long, size long, "
    lines = (
        sample.select(xxhash64("doc_id", "text").alias("document"), "quality", "text")
        .mapInArrow(
            extract_features, schema + ", ".join(f"{name} double" for name in FEATURES)
        )
        .orderBy("document", "number")
        .limit(max_lines + 1)
        .toArrow()
        .to_pandas()
    )
    if len(lines) > max_lines:
        lines = lines[lines["document"] != lines["document"].iloc[-1]]
    line_weights = lines["size"] / lines.groupby("document")["size"].transform("sum")
    evidence = (_LABEL_STRENGTH * (2 * lines["quality"] - 1) * line_weights).to_numpy()
    offsets = _chain_offsets(lines["document"].to_numpy())
    features = _add_neighbour_features(lines[list(FEATURES)].to_numpy(), offsets)
    return fit_crf(features, offsets, evidence, penalty)


def quality_score(model: LinearChainCRF, text: Column | str = "text") -> Column:
    """Return the expected fraction of a text's bytes that are in good lines, from 0 to 1.

    Long texts are not truncated. A null, empty or blank text scores 0. The score depends only on
    the row's text, so ids, duplicate rows and other columns do not affect it.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for start, end in get_slice_bounds(texts):
            lines = extract_line_features(texts[start:end])
            weighted_sizes = lines.sizes * _predict_marginals(model, lines)
            good_bytes = np.bincount(lines.texts, weighted_sizes, end - start)
            total_bytes = np.bincount(lines.texts, lines.sizes, end - start)
            scores[start:end] = good_bytes / np.maximum(total_bytes, 1)
        return pa.array(scores)

    return score(text)


def score_lines(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return `doc_id`, zero-based `line_number` and `good` probability for each non-blank line."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            lines = extract_line_features(batch["text"])
            yield from pa.table(
                {
                    "doc_id": batch["doc_id"].take(lines.texts),
                    "line_number": lines.numbers,
                    "good": _predict_marginals(model, lines),
                }
            ).to_batches()

    return select_id_and_text(documents).mapInArrow(
        score_batches, "doc_id long, line_number long, good double"
    )


def extract_line_features(column: pa.Array | pa.ChunkedArray) -> LineFeatures:
    """Compute `FEATURES` per non-blank line. Ratios are smoothed to reduce noise on short lines."""
    texts = TextBatch.of(column)
    data, words = texts.data, texts.words()
    newlines = np.flatnonzero(data == ord("\n"))
    word_to_text = words.text_numbers()
    newlines_before = np.searchsorted(newlines, words.starts)
    is_line_start = run_starts(word_to_text, newlines_before)
    first_words = np.flatnonzero(is_line_start)
    word_to_line = np.cumsum(is_line_start) - 1
    n_words = np.bincount(word_to_line)
    last_words = first_words + n_words - 1
    line_to_text = word_to_text[first_words]
    starts = words.starts[first_words]
    ends = words.ends[last_words]

    def compute_byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int32) / (ends - starts + 20)

    def compute_word_ratio(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_words, dtype=np.int64) / (n_words + 5)

    def compute_duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(word_to_line.view(np.uint64) << 32 | hashes >> 32)
        return compute_word_ratio(~run_starts(sorted_keys))

    is_upper = in_range(data, "A", "Z")
    is_digit = in_range(data, "0", "9")
    is_plain_text = (
        is_upper | is_digit | in_range(data, "a", "z") | is_space(data) | (data >= 0x80)
    )
    is_plain_text |= (data == ord(".")) | (data == ord(","))
    word_sizes = words.ends - words.starts
    last_bytes = data[words.ends - 1]
    prev_hashes = np.where(is_line_start, 0, np.roll(words.hashes, 1))
    line_keys = chain(mix64(line_to_text.view(np.uint64)), texts.hash(starts, ends))
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    features = {
        "log_words": np.log(n_words) / 3 - 1,
        "few_words": n_words <= 3,
        "capitals": 3 * compute_byte_ratio(is_upper),
        "digits": 3 * compute_byte_ratio(is_digit),
        "symbols": 5 * compute_byte_ratio(~is_plain_text),
        "word_length": compute_word_ratio(np.minimum(word_sizes, 30) - 5) / 3,
        "short_words": compute_word_ratio(word_sizes <= 3),
        "punctuated_words": 3 * compute_word_ratio(np.isin(last_bytes, list(b".,"))),
        "ends_a_sentence": np.isin(last_bytes[last_words], list(b".?")),
        "repeated_words": compute_duplicate_ratio(words.hashes),
        "repeated_pairs": 2 * compute_duplicate_ratio(chain(prev_hashes, words.hashes)),
        "log_copies_in_document": np.log(line_counts[inverse]) / 2,
    }
    line_numbers = (
        newlines_before[first_words]
        - np.searchsorted(newlines, texts.offsets)[line_to_text]
    )
    feature_matrix = np.column_stack([features[name] for name in FEATURES])
    return LineFeatures(line_to_text, line_numbers, ends - starts, feature_matrix)


def _predict_marginals(model: LinearChainCRF, lines: LineFeatures) -> np.ndarray:
    offsets = _chain_offsets(lines.texts)
    return model.marginals(_add_neighbour_features(lines.features, offsets), offsets)


def _chain_offsets(line_to_document: np.ndarray) -> np.ndarray:
    return np.append(
        np.flatnonzero(run_starts(line_to_document)), len(line_to_document)
    )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate a bias term with the features of the current, previous and next lines.

    At document boundaries, the line's own features replace those of the missing neighbour.
    """
    prev_indices = np.arange(len(features)) - 1
    next_indices = np.arange(len(features)) + 1
    prev_indices[offsets[:-1]] += 1
    next_indices[offsets[1:] - 1] -= 1
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
