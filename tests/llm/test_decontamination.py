import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradecast.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated_documents,
    flag_contaminated_documents,
    alignment_score_upper_bound,
    smith_waterman,
)
from tests.llm.corpus import frame, make_edge_case_rows, generate_text, to_sorted_tuples

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 40)) for item_id in range(6)
]
EDGE_CASE_ITEMS = [
    (None, generate_text("unnamed", 20)),
    (7, None),
    (8, ""),
    (9, "One"),
    BENCHMARK_ITEMS[0],
    (10, BENCHMARK_ITEMS[0][1]),
]


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, doc_id string"
    )


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            match_score = scores[i, j] + (2 if item_word == passage_word else -1)
            gap_score = max(scores[i, j + 1], scores[i + 1, j]) - 1
            scores[i + 1, j + 1] = max(0, match_score, gap_score)
    return scores.max()


@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


@given(*[st.lists(st.integers(0, 3), max_size=80)] * 2)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert alignment_score_upper_bound(
        np.array(item), np.array(passage)
    ) >= best_alignment_score(item, passage)


def perturb_text(text):
    """Edit every fourth word, cycling through substitution, deletion and a two-word insertion."""
    edits = {
        3: lambda word: "swapped",
        7: lambda word: "",
        11: lambda word: f"{word} so called",
    }
    return " ".join(edits.get(i % 12, str)(word) for i, word in enumerate(text.split()))


@pytest.fixture(scope="module")
def leaks():
    return [
        (
            20,
            f"{generate_text(20, 100)} {BENCHMARK_ITEMS[0][1]}\n{generate_text(21, 30)}",
        ),
        (21, "“" + BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n") + "”"),
        (
            22,
            f"{generate_text(22, 50)} {perturb_text(BENCHMARK_ITEMS[2][1])} {generate_text(23, 50)}",
        ),
        (
            23,
            f"{generate_text(24, 30_000)} {' '.join(BENCHMARK_ITEMS[3][1].split()[10:24])}",
        ),
        (None, generate_text("unnamed", 20)),
        *[
            (100 + seed // 2, f"{generate_text(seed // 2, 5)} {BENCHMARK_ITEMS[4][1]}")
            for seed in range(200)
        ],
    ]


@pytest.fixture(scope="module")
def clean():
    words = BENCHMARK_ITEMS[5][1].split()
    fragments = [words[:8], words[8:16], words[::-1]]
    return make_edge_case_rows() + list(enumerate(map(" ".join, fragments), 30))


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_flags_contaminated_documents_with_match_offsets(
    spark, leaks, clean, block_bytes
):
    documents_df = frame(spark, leaks + clean)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    rows = flag_contaminated_documents(
        documents_df, benchmark_df, ContaminationConfig(block_bytes=block_bytes)
    ).collect()
    expected = [(row[0], row in leaks) for row in leaks + clean]
    assert to_sorted_tuples([row[:2] for row in rows]) == to_sorted_tuples(expected)
    matches = {row.doc_id: row[2:] for row in rows if row.contaminated}
    assert matches[20] == (2, 0, 1.0, 100, 140)
    assert matches[21] == (1, 1, 1.0, 0, 40)
    assert matches[22][1] == 2 and 0.6 < matches[22][2] < 0.8
    assert matches[23] == (1, 3, 14 / 40, 30_000, 30_014)
    assert matches[None] == (1, None, 1.0, 0, 20)


def test_flags_partial_and_edited_copies_of_frequently_leaked_item(spark):
    item = BENCHMARK_ITEMS[0][1]
    words = item.split()
    excerpts = [words[start : start + 13] for start in range(len(words) - 12)]
    # Synthetic copies with every fifth word deliberately replaced.
    perturbed = [
        ["swapped" if i % 5 == offset else word for i, word in enumerate(words)]
        for offset in range(5)
    ]
    passages = (
        [item] * 50 + [" ".join(copy) for copy in excerpts + perturbed] + [""] * 67
    )
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {passage}")
        for doc_id, passage in enumerate(passages)
    ]
    flagged_df = flag_contaminated_documents(
        frame(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert to_sorted_tuples(flagged_df, "doc_id", "contaminated") == list(
        enumerate(map(bool, passages))
    )


def test_preserves_clean_rows_and_input_columns(spark, leaks, clean):
    documents_df = frame(spark, leaks + clean)
    clean_df = drop_contaminated_documents(
        documents_df, benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    assert clean_df.columns == documents_df.columns
    assert to_sorted_tuples(clean_df, "doc_id", "text") == to_sorted_tuples(clean)


def test_empty_tables(spark, leaks):
    assert (
        flag_contaminated_documents(
            frame(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated_documents(
        frame(spark, leaks), benchmark(spark, [])
    ).count() == len(leaks)
