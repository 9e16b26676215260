"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import combinations

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "node",
    "label",
    "score",
    "rank",
    "start",
    "n_tokens",
    "text_hash",
    "found_doc_id",
    "runs",
    "lines",
    "digest",
    "component_id",
    "origin",
    "tile",
    "Key",
    "spans",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words):
    """Generate `n_words` words in sentences, mixing a few stop words with many rare words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "tu",
        "ven",
        "sha",
        "dor",
        "il",
        "pa",
        "zu",
        "ne",
    ]
    words = []
    for position in range(n_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "a"]) if rng.random() < 0.3 else rare_word
        )
        words.append(word + "." if position % 9 == 8 else word)
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text) rows that cover edge cases.

    Includes nulls, empty, blank and very long texts, duplicate rows and IDs, and special
    characters.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c \n"),
        (None, generate_text("no id", 60)),
        (None, None),
        (4, generate_text("twice", 50) + "\n" + generate_text("twice, again", 8)),
        (4, generate_text("twice", 50) + "\n" + generate_text("twice, again", 8)),
        (5, generate_text("one id", 45)),
        (5, generate_text("two texts", 45)),
        (
            -6,
            "It's  two   wide  　 gaps,<|endoftext|> 3.14, ÉTÉ 日本語 🙂.\n\n\x00 end ",
        ),
        (2**63 - 1, "x" * 5_000),
        (7, "\n".join(generate_text(f"long {line}", 100) for line in range(400))),
        (8, "One"),
    ]


def frame(spark, rows, partitions=3):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def to_sorted_tuples(rows, *columns):
    """Return a list of tuples, or the selected DataFrame columns as tuples, sorted nulls first."""
    if not isinstance(rows, list):
        rows = [tuple(row) for row in rows.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_connected_components(n_nodes, has_edge):
    """Return each node's connected component in the graph defined by `has_edge(left, right)`."""
    components = [{node} for node in range(n_nodes)]
    for left, right in combinations(range(n_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return components


def lowest_id(rows, component):
    return min(
        (rows[node][0] for node in component if rows[node][0] is not None), default=None
    )
