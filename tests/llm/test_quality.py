from itertools import pairwise, product

import numpy as np
import pytest

from gradecast.llm.crf import forward_backward
from gradecast.llm.quality import fit_quality_model, score_lines, quality_score
from tests.llm.corpus import frame, make_edge_case_rows, generate_text, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def good(seed, lines=4):
    return "\n".join(
        generate_text(f"{seed} {line}", 18 + 9 * (line % 3)) for line in range(lines)
    )


def junk(seed, lines=4):
    """Generate low-quality text using one of three corruptions, selected by the seed."""
    text = good(seed, lines)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        "buy now " * 60,
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, junk(seed) if seed % 4 == 0 else good(seed)) for seed in range(100, 400)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed, _ in rows]
    labels += [(1, 1), (2, 0), (None, 1), (4, 1), (4, 0), (5, None), (999, 1)]
    rows += [*make_edge_case_rows(), (999, "one line of many\n" * 120_000)]
    return fit_quality_model(
        frame(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def scores(spark, model, texts):
    scores_df = frame(spark, list(enumerate(texts))).select(
        "doc_id", quality_score(model)
    )
    return [score for _, score in to_sorted_tuples(scores_df)]


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    offsets = [0, 1, 6, 8]
    emissions = 2 * rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    total_weight = 0.0
    marginals = np.zeros(8)
    pair_marginals = np.zeros((2, 2))
    for states in product([0, 1], repeat=8):
        transition_counts = np.zeros((2, 2))
        for start, end in pairwise(offsets):
            for transition in pairwise(states[start:end]):
                transition_counts[transition] += 1
        weight = np.exp(emissions @ states + (transition_counts * transitions).sum())
        total_weight += weight
        marginals += weight * np.array(states)
        pair_marginals += weight * transition_counts
    actual = forward_backward(emissions, transitions, np.array(offsets))
    assert actual.good == pytest.approx(marginals / total_weight)
    assert actual.transitions == pytest.approx(pair_marginals / total_weight)
    assert actual.log_partition == pytest.approx(np.log(total_weight))


def test_classifies_unseen_documents(spark, model):
    actual = scores(
        spark,
        model,
        [make_text(seed) for make_text in (good, junk) for seed in range(30)],
    )
    assert min(actual[:30]) > 0.9 and max(actual[30:]) < 0.1


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{good(0, lines=10)}\n\n{junk(0, lines=10)}"
    line_scores = to_sorted_tuples(
        score_lines(frame(spark, [(1, text)]), model), "line_number", "good"
    )
    byte_lengths = [
        len(text.split("\n")[line_number].encode()) for line_number, _ in line_scores
    ]
    assert [line_number for line_number, _ in line_scores] == [
        *range(10),
        *range(11, 21),
    ]
    assert line_scores[0][1] > 0.9 and line_scores[-1][1] < 0.1
    expected = np.average(
        [probability for _, probability in line_scores], weights=byte_lengths
    )
    assert scores(spark, model, [text]) == [pytest.approx(expected)]


def test_scores_edge_case_rows(spark, model):
    actual = scores(spark, model, [text for _, text in make_edge_case_rows()])
    assert (
        actual[:3] == [0, 0, 0]
        and actual[5] == pytest.approx(actual[6])
        and actual[11] > 0.9
    )
    assert all(0 <= score <= 1 for score in actual)


def test_score_is_one_half_without_training_rows(spark):
    labels = spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    for documents in ([], [(1, good(1, lines=4))]):
        model = fit_quality_model(frame(spark, documents), labels, max_lines=3)
        assert scores(spark, model, [good(2)]) == [0.5]
    assert scores(spark, model, []) == []
