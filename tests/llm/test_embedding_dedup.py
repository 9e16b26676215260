import random

import numpy as np
import pytest

from gradecast.llm import embedding_dedup
from gradecast.llm.embedding_dedup import HashFamily, find_embedding_duplicates
from gradecast.llm.support import components
from gradecast.llm.support.workspace import workspace
from tests.llm.corpus import find_connected_components, lowest_id, to_sorted_tuples

SCHEMA = (
    "vec_id long, embedding array<double>, label string, node string, copies string"
)


def frame(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra", "extra") for row in rows], SCHEMA
    )


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_duplicates_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, 16))[
        np.minimum(rng.integers(45, size=270), 29)
    ]
    vectors = centroids + 0.33 * rng.standard_normal(centroids.shape)
    vectors = np.concatenate([vectors, vectors[:10], vectors[:10], 3 * vectors[5:15]])
    rows = list(enumerate(vectors.tolist()))
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    min_ids = [
        lowest_id(rows, cluster)
        for cluster in find_connected_components(
            len(rows), lambda a, b: is_similar[a, b]
        )
    ]
    assert to_sorted_tuples(
        find_embedding_duplicates(frame(spark, rows), recall=1 - 1e-9)
    ) == [
        (vec_id, is_similar[vec_id].sum() - 1, min_id, min_id == vec_id)
        for vec_id, min_id in enumerate(min_ids)
    ]


@pytest.mark.parametrize("vectors", [100, 10**5, 10**8])
def test_lsh_recall_at_threshold_across_dataset_sizes(vectors):
    base, orthogonal = normalize_rows(
        np.random.default_rng(1).standard_normal((2, 4_000, 64))
    )
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    family = HashFamily.sized_for(vectors, threshold=0.9, recall=0.995)
    collisions = family.cells(base) == family.cells(
        0.9 * base + np.sqrt(0.19) * orthogonal
    )
    assert collisions.any(axis=1).mean() >= 0.985


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (None, None),
    ]
    assert to_sorted_tuples(find_embedding_duplicates(frame(spark, rows))) == [
        (None, 0, None, True),
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (30, 0, 30, True),
        (31, 0, 31, True),
    ]


def test_empty_table(spark):
    assert find_embedding_duplicates(frame(spark, [])).count() == 0


def test_contracts_graph_exceeding_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 20)
    rng = random.Random(0)
    edges = {(node, node + 1) for node in range(100)} | {
        (150, node) for node in range(120, 200)
    }
    edges |= {tuple(rng.sample(range(200, 300), 2)) for _ in range(50)}
    with workspace(spark) as materialize:
        labels_df = components.connected_components(
            spark.createDataFrame([*edges], "node long, other long"), materialize
        )
        labels = dict(labels_df.collect())
    clusters = find_connected_components(
        300, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert set(labels) == {node for node in range(300) if len(clusters[node]) > 1}
    for node, label in labels.items():
        assert (
            label
            in clusters[node]
            == {member for member in labels if labels[member] == label}
        )
