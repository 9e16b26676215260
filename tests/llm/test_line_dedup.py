import os
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from gradecast.llm import queries, suffix_array
from gradecast.llm.line_dedup import dedup_lines, remove_repeated_lines
from gradecast.llm.support.workspace import workspace
from tests.helpers import get_physical_plan
from tests.llm.corpus import frame, make_edge_case_rows, generate_text, to_sorted_tuples


def brute_force_line_dedup(rows, min_lines):
    seen, results = set(), {}
    for doc_id, text in to_sorted_tuples([*set(rows)]):
        lines = [] if text is None else text.split("\n")
        stripped = (
            (index, line.strip(" \t\r\x0b\x0c")) for index, line in enumerate(lines)
        )
        non_blank, removed = [line for line in stripped if line[1]], set()
        for start in range(len(non_blank) - min_lines + 1):
            indices, window = zip(*non_blank[start : start + min_lines])
            if window in seen:
                removed.update(indices)
            seen.add(window)
        for index, line in non_blank:
            if line in seen and len(line.encode()) >= 100:
                removed.add(index)
            seen.add(line)
        for (prev_index, _), (next_index, _) in pairwise(non_blank):
            if {prev_index, next_index} <= removed:
                removed.update(range(prev_index, next_index))
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            text and deduped_text,
        )
    return [results[row] for row in rows]


def test_suffix_array_and_lcp_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "PART_ROWS", 16)
    monkeypatch.setattr(suffix_array, "BROADCAST_ROWS", 200)
    rng = random.Random(0)
    alphabet = [-(2**62), 5, 6, 2**62]
    sequences = [rng.choices(alphabet, k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [
        [5] * 40,
        [5] * 32,
        [5] * 35 + [6],
        [5, 6] * 20,
        sequences[0],
        sequences[1][1:],
    ]
    rows, suffixes = [], {}
    for sequence in sequences:
        start = len(rows)
        for offset, symbol in enumerate(sequence):
            rows.append((start + offset, symbol, start, start + len(sequence)))
            suffixes[start + offset] = tuple(sequence[offset:])
    with workspace(spark) as materialize:
        symbols_df = materialize(
            spark.createDataFrame(rows, "place long, symbol long, start long, end long")
        )
        result = suffix_array.build_suffix_array(symbols_df, materialize)
        ranks = dict(result.suffixes.collect())
        entries = to_sorted_tuples(result.entries, "rank", "copies", "lcp")
        intervals = to_sorted_tuples(
            result.intervals(1, 4), "depth", "first_place", "copies"
        )
    sorted_suffixes = sorted(suffixes.values())
    distinct = sorted(set(suffixes.values()))
    rank_by_suffix = {
        suffix: entry[0] for suffix, entry in zip(distinct, entries, strict=True)
    }
    assert ranks == {
        position: rank_by_suffix[suffix] for position, suffix in suffixes.items()
    }
    assert [entry[1:] for entry in entries] == [
        (
            sorted_suffixes.count(suffix),
            len(os.path.commonprefix([prev_suffix, suffix])),
        )
        for prev_suffix, suffix in zip([(), *distinct], distinct)
    ]
    starts_by_prefix = defaultdict(list)
    for (position, suffix), depth in product(suffixes.items(), (1, 4)):
        if len(suffix) >= depth:
            starts_by_prefix[suffix[:depth]].append(position)
    assert intervals == sorted(
        (len(prefix), min(starts), len(starts))
        for prefix, starts in starts_by_prefix.items()
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    common_lines = [
        "alpha",
        " alpha\r",
        "beta",
        "gamma",
        "",
        "  ",
        "delta",
        "é" * 50,
        "e" * 99 + " ",
    ]
    rows = make_edge_case_rows() + [(50, "again\n" * 14)]
    for doc_id in range(100, 180):
        choices = rng.choices([*common_lines, None], k=rng.randint(1, 14))
        lines = [f"only {rng.random()}" if line is None else line for line in choices]
        rows.append((doc_id, "\n".join(lines)))
    deduped_df = dedup_lines(frame(spark, rows), min_lines)
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        brute_force_line_dedup(rows, min_lines)
    )
    assert not any(
        name in get_physical_plan(deduped_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    rows = [
        (3, "a\nb\n"),
        (1, "a\nb\nc"),
        (2, "x\nb\n\nc\na"),
        (4, None),
        (5, ""),
        (6, "a"),
    ]
    documents_df = frame(spark, rows)
    deduped_df = remove_repeated_lines(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, "a\nb\nc"),
        (2, "x\na"),
        *rows[3:],
    ]


def test_removes_duplicate_paragraph_but_keeps_shared_heading(spark):
    paragraph = generate_text("paragraph", 51)
    rows = [
        (1, f"Summary\none\n{paragraph}"),
        (2, f"Summary\ntwo\n{paragraph}\nthe end"),
    ]
    deduped_df = remove_repeated_lines(frame(spark, rows))
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, "Summary\ntwo\nthe end"),
    ]


def test_query_removes_isolated_short_duplicate_line(spark, tmp_path):
    rows = [(1, "a\nShare this\nb"), (2, "c\nShare this\nd")]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert to_sorted_tuples(deduped_df) == [(1, 3, 0, rows[0][1]), (2, 3, 1, "c\nd")]


def test_empty_table(spark):
    assert dedup_lines(frame(spark, [])).count() == 0
