import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradecast.llm import recurrence, substring_dedup
from gradecast.llm.substring_dedup import remove_repeated_spans
from gradecast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    replace_random_words,
    frame,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    split_words,
)


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_substring_dedup(rows, width):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_words(text), width)
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, width):
    actual = [
        (
            *row[:3],
            [pos for span in row.spans for pos in range(*span)],
            split_words(row.text),
        )
        for row in remove_repeated_spans(frame(spark, rows), width).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, width)
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=15))
def test_matching_statistics_match_brute_force(passages, text):
    counts = Counter(
        ngram
        for passage in passages
        for width in range(1, 13)
        for ngram in sliding_windows(passage, width)
    )
    expected = [
        max(
            (end - start for start in range(end) if counts[tuple(text[start:end])] > 1),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(text).tolist() == expected


@pytest.fixture(scope="module")
def rows():
    """Build near-duplicates, shared spans around the length threshold, and self-repeating texts."""
    texts = [
        replace_random_words(generate_text("crowd", 200), seed, seed % 5)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(seed, 20)} x{seed}\n{generate_text(seed % 7, 32 + seed % 7)}  y{seed}"
        for seed in range(10, 38)
    ]
    texts += [
        "ho " * 35,
        "ha " * 36,
        "tick tock " * 40,
        generate_text("self", 40) + "\t" + generate_text("self", 40),
    ]
    texts += [
        generate_text("case", 50),
        generate_text("case", 50).upper(),
        generate_text("book", 900),
        generate_text("book", 900),
    ]
    return make_edge_case_rows() + list(enumerate(texts, 100))


def test_broadcast_automata(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


def test_reference_exceeds_broadcast_threshold(spark, rows, monkeypatch):
    for name, value in {
        "BROADCAST_WORDS": 0,
        "SHARD_WORDS": 3_000,
        "TASK_WORDS": 1_500,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    monkeypatch.setattr(recurrence, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(recurrence, "SECTION_WORDS", 64)
    assert_matches_brute_force(spark, rows, 35)


def test_random_repeats_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 500)
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abc", k=doc_id))) for doc_id in range(60)]
    assert_matches_brute_force(spark, rows, 8)


def test_exact_duplicates_are_matched_once(spark, monkeypatch):
    original_match = substring_dedup._match
    passage_lengths = []

    def match_spy(passages, *args):
        passage_lengths.extend(row.n_words for row in passages.collect())
        return original_match(passages, *args)

    monkeypatch.setattr(substring_dedup, "_match", match_spy)
    assert_matches_brute_force(
        spark, [(doc_id, generate_text(doc_id % 3, 90)) for doc_id in range(60)], 35
    )
    assert passage_lengths == [90, 90, 90]


def test_multi_section_duplicate_quoted_in_another_document(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SECTION_WORDS", 16)
    long_text = generate_text("book", 99)
    quote = " ".join(["as", *split_words(long_text)[10:50], "says"])
    rows = [
        (1, long_text),
        (2, long_text),
        (3, quote),
        (4, None),
        (5, None),
        (6, "short"),
        (7, "short"),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a\tb one two\n\nc  d\n"), (2, "one  two")]
    deduplicated_df = remove_repeated_spans(frame(spark, rows), 2)
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, " a\tb c  d\n"),
        (2, ""),
    ]


def test_empty_table(spark):
    assert remove_repeated_spans(frame(spark, [])).count() == 0
