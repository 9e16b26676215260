"""Score documents with an n-gram language model smoothed by deleted interpolation.

    P_k(word) = w * count(n-gram) / count(context) + (1 - w) * P_(k-1)(word)

P_0 is uniform over the vocabulary plus one unknown token. The weight w depends on the order k and
the context count bucket. It is fitted by expectation-maximisation on held-out documents, using
leave-one-document-out counts (Jelinek and Mercer, "Interpolated Estimation of Markov Source
Parameters from Sparse Data", 1980).

Counts are exact and unpruned, so they are never broadcast. Instead, the distinct n-grams in each
block of documents are shuffled as 64-bit hashes to buckets, which aggregate the counts and return
the totals to each block. An n-gram is therefore shuffled once per block, regardless of frequency.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from gradecast.llm.support.documents import select_id_and_text
from gradecast.llm.support.parcels import (
    PACKED_BUCKET_SCHEMA,
    get_bucket_count,
    pack_by_bucket,
    pack,
    unpack,
    unpack_records,
)
from gradecast.llm.support.tasks import lengths_to_offsets, rebatch_by_text_size
from gradecast.llm.support.words import TextBatch, chain, mix64
from gradecast.llm.support.workspace import workspace
from gradecast.operators.frames import union_all
from gradecast.storage import checkpoint

BLOCK_BYTES = 8 << 20
CONTEXT_BUCKETS = 128

_ONLY_SCORED, _COUNTED, _DELETED_IN_TURN = 0, 1, 2
_START, _END = mix64(np.array([1, 2], np.uint64))
_ESTIMATE = np.dtype([("bucket", np.uint8), ("share", np.float32)])
# The weights are fitted on likelihood ratios between e**-64 and e**64, binned in steps of 3%.
_BINS_PER_NAT = 32
_RATIO_BINS = 4_096


class ScoringResult(NamedTuple):
    """Document scores and fitted interpolation weights.

    `weights[k - 1, bucket]` is the weight for order k; see `context_bucket`.
    """

    scores: DataFrame
    weights: np.ndarray


class _CorpusStats(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Map context counts to log-scale buckets, two per doubling. Unseen contexts get bucket 0."""
    return np.frexp(np.square(counts, dtype=np.float64))[1]


def score_documents(
    documents: DataFrame, is_training: Column, order: int = 3, folds: int = 10
) -> ScoringResult:
    """Train on the rows where `is_training` is true, then score every row.

    Each text is tokenised into words, with A-Z lowercased, followed by one end token. Training
    texts whose CRC-32 is divisible by `folds` are used as held-out data for fitting the weights.

    The scores have one row per input row: `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens
    seen in training), `train_tokens`, and the text's log10 probability under an add-one unigram
    model (`base_score`) and under the interpolated model (`score`).

    A null or empty text contains only the end token, and long texts are not truncated. A null
    `is_training` is treated as false. Ids do not affect scores, and rows are not deduplicated.
    Without training rows, every token maps to the unknown token, so all scores are 0. Empty input
    returns no rows.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    is_held_out = crc32(coalesce("text", lit(""))) % folds == 0
    role = when(is_training, when(is_held_out, _DELETED_IN_TURN).otherwise(_COUNTED))
    with_roles = select_id_and_text(
        documents, role.otherwise(_ONLY_SCORED).alias("role")
    )
    with workspace(spark) as checkpoint_fn:
        blocks = checkpoint(_build_token_blocks(with_roles))
        train_flag = (col("role") != _ONLY_SCORED).cast("long")
        terms = (
            train_flag * array_size("lengths"),
            train_flag * col("n_tokens"),
            col("n_tokens"),
        )
        *train_totals, total_tokens = blocks.agg(
            *(zeroifnull(F.sum(term)) for term in terms)
        ).first()
        n_buckets = get_bucket_count(spark, total_tokens)
        ngram_counts = [
            checkpoint_fn(_count_ngrams(blocks, length, n_buckets))
            for length in range(1, order + 1)
        ]
        stats = _CorpusStats(
            *train_totals, ngram_counts[0].agg(zeroifnull(F.sum("distinct"))).first()[0]
        )
        ngram_counts = union_all(ngram_counts)
        weights = _fit_interpolation_weights(blocks, ngram_counts, stats, order)
        return ScoringResult(
            checkpoint(_score_blocks(blocks, ngram_counts, stats, weights)), weights
        )


@dataclass(frozen=True)
class _Block:
    """The concatenated tokens of a batch of documents."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, row_index: int = 0) -> "_Block":
        vocabulary = unpack(batch["vocabulary"][row_index].as_py(), np.uint64)
        token_ids = unpack(batch["tokens"][row_index].as_py(), np.uint32)
        return cls(vocabulary[token_ids], batch["lengths"][row_index].values.to_numpy())

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        ngrams = self.tokens
        for _ in range(length - 1):
            ngrams = chain(self.before(ngrams, _START), self.tokens)
        return ngrams

    def counts(self, block_counts: pa.Table, length: int) -> np.ndarray:
        """Look up each n-gram's training count. Packed counts are ordered by n-gram hash."""
        payloads = block_counts.filter(pc.field("length") == length).sort_by("bucket")[
            "parcel"
        ]
        return unpack_records(payloads, np.int64)[
            np.unique(self.grams(length), return_inverse=True)[1]
        ]

    def own_counts(self, length: int) -> np.ndarray:
        """Count the occurrences of each n-gram within its own document."""
        doc_hashes = np.repeat(
            mix64(np.arange(len(self.lengths), dtype=np.uint64)), self.lengths
        )
        keys = chain(self.grams(length), doc_hashes)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]


def _build_token_blocks(documents: DataFrame) -> DataFrame:
    """Tokenise documents into blocks by role, assigning token ids by frequency for compression."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            for role in batch["role"].unique().to_pylist():
                role_rows = batch.filter(pc.field("role") == role)
                words = TextBatch.of(role_rows["text"]).lower_ascii().words()
                tokens = np.insert(words.hashes, words.offsets[1:], _END)
                vocabulary, inverse, counts = np.unique(
                    tokens, return_inverse=True, return_counts=True
                )
                frequency_order = np.argsort(-counts, kind="stable")
                yield pa.record_batch(
                    {
                        "role": [role],
                        "n_tokens": [len(tokens)],
                        "doc_ids": pa.array(
                            [role_rows["doc_id"].to_pylist()], pa.list_(pa.int64())
                        ),
                        "lengths": [np.diff(words.offsets) + 1],
                        "vocabulary": [pack(vocabulary[frequency_order])],
                        "tokens": [
                            pack(np.argsort(frequency_order).astype(np.uint32)[inverse])
                        ],
                    }
                )

    schema = (
        "role long, n_tokens long, doc_ids array<long>, lengths array<long>, "
        "vocabulary binary, tokens binary"
    )
    # Encode the role in the block id so that n-gram counts can also be filtered by role.
    block_id = monotonically_increasing_id() * 3 + col("role")
    return documents.mapInArrow(build_blocks, schema).withColumn("block", block_id)


def _count_ngrams(blocks: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Return the training counts of each block's n-grams of the given length, split by bucket."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                ngrams, counts = np.unique(
                    _Block.of(batch, row_index).grams(length), return_counts=True
                )
                counts *= batch["role"][row_index].as_py() != _ONLY_SCORED
                yield pack_by_bucket(
                    np.rec.fromarrays([ngrams, counts]), ngrams, n_buckets, block_id
                )

    def aggregate_counts(bucket_rows: pa.Table) -> pa.Table:
        partials = [
            unpack(payload.as_py(), "u8, i8") for payload in bucket_rows["parcel"]
        ]
        ngrams, partial_counts = (
            np.concatenate([part[name] for part in partials]) for name in ("f0", "f1")
        )
        inverse = np.unique(ngrams, return_inverse=True)[1]
        totals = np.bincount(inverse, partial_counts).astype(np.int64)
        totals_by_block = np.split(
            totals[inverse], lengths_to_offsets([len(part) for part in partials])[1:-1]
        )
        return pa.table(
            {
                "block": bucket_rows["tag"],
                "bucket": bucket_rows["bucket"],
                "parcel": [pack(counts) for counts in totals_by_block],
                "distinct": [np.count_nonzero(totals)] + [0] * (len(partials) - 1),
            }
        )

    return (
        blocks.mapInArrow(emit_partial_counts, PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            aggregate_counts, "block long, bucket long, parcel binary, distinct long"
        )
        .withColumn("length", lit(length))
    )


def _cogroup_with_counts(
    blocks: DataFrame, ngram_counts: DataFrame, func: Callable, schema: str
) -> DataFrame:
    keyed_counts = ngram_counts.select(
        col("block").alias("asker"), "length", "bucket", "parcel"
    )
    return (
        blocks.groupBy("block")
        .cogroup(keyed_counts.groupBy("asker"))
        .applyInArrow(func, schema)
    )


def _fit_interpolation_weights(
    blocks: DataFrame, ngram_counts: DataFrame, stats: _CorpusStats, order: int
) -> np.ndarray:
    """Fit the interpolation weights one order at a time, holding the lower orders fixed."""

    def estimate_leave_one_out(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        block, payloads = _Block.of(block_row), []
        context_counts = stats.tokens - np.repeat(block.lengths, block.lengths)
        for length in range(1, order + 1):
            counts = block.counts(block_counts, length) - block.own_counts(length)
            columns = [
                context_bucket(context_counts),
                counts / np.maximum(context_counts, 1),
            ]
            payloads.append(pack(np.rec.fromarrays(columns, _ESTIMATE)))
            context_counts = block.before(counts, stats.documents - 1)
        return pa.table({"estimates": [payloads]})

    held_out = (
        df.filter(col("block") % 3 == _DELETED_IN_TURN) for df in (blocks, ngram_counts)
    )
    held_out_estimates = checkpoint(
        _cogroup_with_counts(
            *held_out, estimate_leave_one_out, "estimates array<binary>"
        )
    )
    weights = []
    for _ in range(order):
        weights.append(
            _expectation_maximisation(
                _build_ratio_histogram(held_out_estimates, weights, stats)
            )
        )
    return np.array(weights)


def _build_ratio_histogram(
    held_out_estimates: DataFrame, weights: list[np.ndarray], stats: _CorpusStats
) -> np.ndarray:
    """Count held-out tokens by context bucket and likelihood ratio bin.

    The ratio is the next order's estimate divided by the lower-order mixture. The histogram has a
    fixed size and is a sufficient statistic for the weights.
    """

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payloads in (
            row for batch in batches for row in batch["estimates"].to_pylist()
        ):
            *lower_orders, estimates = (
                unpack(payload, _ESTIMATE) for payload in payloads[: len(weights) + 1]
            )
            mixture = np.float64(1 / (stats.vocabulary + 1))
            for bucket_weights, lower_order in zip(weights, lower_orders):
                mixture = mixture + bucket_weights[lower_order["bucket"]] * (
                    lower_order["share"] - mixture
                )
            bin_offsets = np.rint(
                np.log(estimates["share"] / mixture + 1e-300) * _BINS_PER_NAT
            )
            bins = np.clip(bin_offsets + _RATIO_BINS // 2, 0, _RATIO_BINS - 1).astype(
                np.int64
            )
            counts = np.bincount(
                estimates["bucket"].astype(np.int64) * _RATIO_BINS + bins
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "tokens": counts[counts > 0]}
            )

    partial_counts = held_out_estimates.mapInArrow(count_bins, "cell long, tokens long")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens")).toArrow()
    )
    histogram = np.zeros((CONTEXT_BUCKETS, _RATIO_BINS))
    histogram.flat[cell_counts["cell"].to_numpy()] = cell_counts["tokens"].to_numpy()
    return histogram


def _expectation_maximisation(tokens: np.ndarray) -> np.ndarray:
    """Fit each bucket's weight by EM. Add-one smoothing keeps it strictly between 0 and 1.

    Buckets without held-out tokens are interpolated from their neighbours. Unseen contexts get a
    weight of 0.
    """
    active_buckets = 1 + np.flatnonzero(tokens[1:].any(axis=1))
    active_bins = np.flatnonzero(tokens.any(axis=0))
    tokens = tokens[np.ix_(active_buckets, active_bins)]
    ratios = np.exp((active_bins - _RATIO_BINS // 2) / _BINS_PER_NAT)
    weights = np.full(len(active_buckets), 0.5)
    prev_weights = 0.0
    while not np.allclose(weights, prev_weights, rtol=0, atol=1e-8):
        weighted_ratios = np.outer(weights, ratios)
        expected_counts = (
            tokens * weighted_ratios / (weighted_ratios + 1 - weights[:, None])
        ).sum(axis=1)
        weights, prev_weights = (expected_counts + 1) / (
            tokens.sum(axis=1) + 2
        ), weights
    buckets = np.arange(CONTEXT_BUCKETS)
    return (
        np.interp(buckets, active_buckets, weights) if len(active_buckets) else 0.5
    ) * (buckets > 0)


def _score_blocks(
    blocks: DataFrame, ngram_counts: DataFrame, stats: _CorpusStats, weights: np.ndarray
) -> DataFrame:
    def score_block(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = _Block.of(block_row)
        unigram_counts = block.counts(block_counts, 1)
        mixture = 1 / (stats.vocabulary + 1)
        context_counts = np.array([stats.tokens])
        for length, bucket_weights in enumerate(weights, 1):
            counts = (
                unigram_counts if length == 1 else block.counts(block_counts, length)
            )
            estimate = counts / np.maximum(context_counts, 1)
            mixture = mixture + bucket_weights[context_bucket(context_counts)] * (
                estimate - mixture
            )
            context_counts = block.before(counts, stats.documents)
        unigram_probs = (unigram_counts + 1) / (stats.tokens + stats.vocabulary + 1)
        return pa.table(
            {
                "doc_id": block_row["doc_ids"][0].values,
                "trained_on": np.full(
                    len(block.lengths), block_row["role"][0].as_py() != _ONLY_SCORED
                ),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    unigram_counts > 0, block.starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(block.lengths), stats.tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(np.log10(mixture), block.starts),
            }
        )

    schema = (
        "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return _cogroup_with_counts(blocks, ngram_counts, score_block, schema)
