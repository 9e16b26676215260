import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gradecast.llm import language_model
from gradecast.llm.language_model import score_documents
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    frame,
    lower_ascii,
    make_edge_case_rows,
    to_sorted_tuples,
    split_words,
)

FOLDS = 2


def events(text):
    """Return each token's (context, token) n-grams of orders 1 to 3. None is BOS and "" is EOS."""
    tokens = [None, None, *split_words(lower_ascii(text)), ""]
    return [
        [
            (tuple(tokens[i - context_length : i]), tokens[i])
            for context_length in range(3)
        ]
        for i in range(2, len(tokens))
    ]


def count_ngrams(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in events(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((context,) for context, _ in ngrams)


def compute_interpolated_probabilities(ngrams, get_count, vocab_size, weights):
    """Yield each order's weight bucket and the probability interpolated up to that order."""
    probability = 1 / (vocab_size + 1)
    for (context, token), bucket_weights in zip(ngrams, weights):
        bucket = (get_count((context,)) ** 2).bit_length()
        mle = get_count((context, token)) / max(get_count((context,)), 1)
        probability = (
            bucket_weights[bucket] * mle + (1 - bucket_weights[bucket]) * probability
        )
        yield bucket, probability


@pytest.fixture(scope="module")
def rows():
    """Return documents in which most words are determined by the previous two."""
    rng, texts = random.Random(0), []
    for _ in range(150):
        word_ids = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randint(5, 40)):
            word_ids.append(
                sum(word_ids[-2:]) % 12 if rng.random() < 0.8 else rng.randrange(200)
            )
        texts.append(" ".join(rng.choice("wW") + str(word_id) for word_id in word_ids))
    return make_edge_case_rows() + list(enumerate(texts, 100))


def is_training(doc_id):
    return doc_id is not None and doc_id % 7 != 0


@pytest.fixture(scope="module")
def scored(spark, rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "BLOCK_BYTES", 3_000)
        return score_documents(frame(spark, rows), col("doc_id") % 7 != 0, folds=FOLDS)


@pytest.fixture(scope="module")
def counts(rows):
    return count_ngrams(text for doc_id, text in rows if is_training(doc_id))


@pytest.fixture(scope="module")
def vocabulary(counts):
    return sum(len(key) == 2 and key[0] == () for key in counts)


def test_scores_match_brute_force(rows, scored, counts, vocabulary):
    expected, total = [], counts[((),)]
    for doc_id, text in rows:
        token_counts = [counts[ngrams[0]] for ngrams in events(text)]
        baseline = sum(
            math.log10((count + 1) / (total + vocabulary + 1)) for count in token_counts
        )
        interpolated = (
            [
                *compute_interpolated_probabilities(
                    ngrams, counts.__getitem__, vocabulary, scored.weights
                )
            ]
            for ngrams in events(text)
        )
        score = sum(math.log10(by_order[-1][1]) for by_order in interpolated)
        n_in_vocab = np.count_nonzero(token_counts)
        expected.append(
            (
                doc_id,
                is_training(doc_id),
                len(token_counts),
                n_in_vocab,
                total,
                baseline,
                score,
            )
        )
    assert_same_rows(scored.scores, expected)


def test_weights_maximise_held_out_likelihood(rows, scored, counts, vocabulary):
    held_out = [
        (events(text), count_ngrams([text]))
        for doc_id, text in rows
        if is_training(doc_id) and zlib.crc32((text or "").encode()) % FOLDS == 0
    ]

    def log_posteriors(order, delta):
        weights = scored.weights[:order].copy()
        weights[-1] += delta * weights[-1] * (1 - weights[-1])
        log_likelihoods = Counter()
        for doc_ngrams, doc_counts in held_out:
            for ngrams in doc_ngrams:
                *_, (bucket, probability) = compute_interpolated_probabilities(
                    ngrams,
                    lambda key: counts[key] - doc_counts[key],
                    vocabulary,
                    weights,
                )
                log_likelihoods[bucket] += math.log(probability)
        prior = weights[-1] * (1 - weights[-1])
        return np.array(
            [
                value + math.log(prior[bucket])
                for bucket, value in log_likelihoods.items()
                if bucket
            ]
        )

    assert not scored.weights[:, 0].any()
    for order in (1, 2, 3):
        assert all(
            (log_posteriors(order, 0) > log_posteriors(order, delta)).all()
            for delta in (-0.05, 0.05)
        )


def test_outperforms_unigram_baseline_on_unseen_documents(scored):
    unseen_df = scored.scores.filter("NOT trained_on AND doc_id BETWEEN 100 AND 999")
    score, baseline = unseen_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.85 * baseline


def test_handles_empty_training_set_and_empty_table(spark):
    untrained = score_documents(frame(spark, [(1, "two words")]), lit(False), order=2)
    assert to_sorted_tuples(untrained.scores) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(frame(spark, []), lit(True), order=1).scores.count() == 0
