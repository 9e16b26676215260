import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradecast.llm import jaccard_join
from gradecast.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from gradecast.llm.shingles import Tile, bitmap, iter_shingle_sets
from tests.llm.corpus import (
    replace_random_words,
    frame,
    find_connected_components,
    lower_ascii,
    lowest_id,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    split_words,
)


def shingles(text, width):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_clusters(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]

    def is_similar(left, right):
        overlap = len(sets[left] & sets[right])
        return 0 < overlap >= threshold * (len(sets[left]) + len(sets[right]) - overlap)

    clusters = find_connected_components(len(rows), is_similar)
    return [
        (row[0], len(s), lowest_id(rows, cluster))
        for row, s, cluster in zip(rows, sets, clusters)
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def rows():
    """Return a corpus of near-duplicate documents.

    Includes clusters with members above and below the similarity threshold, a transitive chain,
    pairs exactly at the threshold and shared boilerplate.
    """
    texts = [
        replace_random_words(generate_text("crowd", 150), seed, seed % 6)
        for seed in range(90)
    ]
    for seed in range(25):
        texts += [
            replace_random_words(generate_text(seed, 40 + 9 * seed), n_edits, n_edits)
            for n_edits in (0, 1, 3, 5)
        ]
    texts += [
        make_numbered_words("chain", start, start + 100) for start in range(0, 140, 7)
    ]
    texts += [make_numbered_words("tie", 0, 103), make_numbered_words("tie", 0, 88)]
    texts += [make_numbered_words("miss", 0, 103), make_numbered_words("miss", 0, 87)]
    texts += [
        generate_text("footer", 50) + " " + generate_text(-seed - 100, 12)
        for seed in range(40)
    ]
    texts += [
        "one",
        " ONE\n",
        "one two",
        "two one",
        "été",
        "ÉTÉ",
        "ho " * 50,
        "ho " * 9,
        "",
        "",
    ]
    random.Random(0).shuffle(texts)
    return (
        make_edge_case_rows()
        + [(9, generate_text("no id", 60))]
        + list(enumerate(texts, 100))
    )


def test_components_match_brute_force(spark, rows):
    components_df = find_jaccard_components(frame(spark, rows), width=4, threshold=0.85)
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        brute_force_jaccard_clusters(rows, 4, Fraction(85, 100))
    )


def test_prefix_filtering_alone_matches_brute_force_with_small_blocks(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MIN_HASHES", 0)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    components_df = find_jaccard_components(frame(spark, rows))
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        brute_force_jaccard_clusters(rows, 5, Fraction(4, 5))
    )


def test_keeps_one_row_per_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    duplicates = [
        (200 - seed, replace_random_words(generate_text("crowd", 300), seed, seed % 3))
        for seed in range(50)
    ]
    documents_df = frame(
        spark,
        [
            *make_edge_case_rows(),
            *duplicates,
            (9, generate_text("no id", 60)),
            (10, ""),
        ],
    )
    deduped_df = drop_near_duplicates(documents_df)
    expected = {
        *make_edge_case_rows(),
        duplicates[-1],
        (9, generate_text("no id", 60)),
        (10, ""),
    }
    assert deduped_df.columns == documents_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == to_sorted_tuples(
        [*expected - {(None, generate_text("no id", 60))}]
    )


@given(*[st.sets(st.integers(0, 200), min_size=1)] * 2)
def test_bitmap_filter_has_no_false_negatives(left, right):
    texts = pa.array([" ".join(map(str, words)) for words in (left, left | right)])
    sets = list(iter_shingle_sets(texts, width=1))
    sizes = np.array([len(s) for s in sets])
    bitmaps = [bitmap(s) for s in sets]
    tile = Tile(
        Fraction(len(left), len(left | right)), np.arange(2), sizes, sizes, bitmaps
    )
    assert list(tile.links(sets)) == [(1, 0)]


def test_bitmap_filter_prunes_dissimilar_sets():
    sets = list(
        iter_shingle_sets(
            pa.array([generate_text(seed, 200) for seed in range(100)]), width=5
        )
    )
    sizes = np.array([len(s) for s in sets])
    bitmaps = [bitmap(s) for s in sets]
    assert (
        not Tile(Fraction(4, 5), np.arange(100), sizes, sizes, bitmaps)
        .contenders()
        .any()
    )


def test_empty_table(spark):
    assert find_jaccard_components(frame(spark, [])).count() == 0
