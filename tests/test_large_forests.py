"""Test that forests pack many nodes or points per shuffled row without changing predictions."""

import numpy as np
import pytest

from gradecast.models import bundles, forest
from gradecast.models.training import TrainingSet
from gradecast.operators.frames import create_summary_df
from tests.helpers import assert_same_rows, finished_stages, make_modelling_table


@pytest.fixture(scope="module")
def varied(spark):
    """Build a training set with 2,100 mostly distinct rows in the train split."""
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 6, size=(3_000, 6))
    grades = rng.integers(0, 21, size=3_000)
    return TrainingSet.of(make_modelling_table(spark, inputs, grades))


def max_shuffle_records(stages):
    return max(
        stage.get("internal.metrics.shuffle.write.recordsWritten", 0)
        for stage in stages
    )


def test_join_based_prediction_avoids_shuffling_one_row_per_node(
    spark, varied, monkeypatch, tmp_path
):
    fitted = forest.fit_forest(varied, trees=20)
    expected = fitted.predict(varied.rows, varied.scaling).collect()
    loaded = forest.Forest.load(spark, str(tmp_path), fitted.save(str(tmp_path)))
    monkeypatch.setattr(forest, "BROADCAST_NODES", 0)
    with finished_stages(spark) as stages:
        actual = loaded.predict(varied.rows, varied.scaling).collect()
    assert_same_rows(actual, expected, tolerance=0)
    assert 0 < max_shuffle_records(stages) < fitted.node_count / 10


def test_training_avoids_shuffling_one_row_per_point_and_tree(
    spark, varied, monkeypatch
):
    expected = forest.fit_forest(varied, trees=20).predict(varied.rows, varied.scaling)
    monkeypatch.setattr(forest, "TASK_POINTS", 700)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with finished_stages(spark) as stages:
        fitted = forest.fit_forest(varied, trees=20)
    assert fitted.top_levels > 1
    assert_same_rows(fitted.predict(varied.rows, varied.scaling), expected, tolerance=0)
    assert 0 < max_shuffle_records(stages) <= 2 * varied.train_count


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_constant_target_produces_single_leaf_trees(
    spark, monkeypatch, broadcast_nodes
):
    training = TrainingSet.of(
        make_modelling_table(spark, np.arange(120).reshape(20, 6), [11] * 20)
    )
    monkeypatch.setattr(forest, "BROADCAST_NODES", broadcast_nodes)
    fitted = forest.fit_forest(training, trees=3)
    assert fitted.node_count == 3
    actual = fitted.predict(training.rows, training.scaling).select("prediction")
    assert_same_rows(actual, [(11.0,)] * 20)


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_loads_forest_saved_with_one_row_per_node(
    spark, varied, monkeypatch, tmp_path, broadcast_nodes
):
    nodes = [
        (0, None, 1, 0, 2.5, 9.0),
        (0, 2, 2, -1, 0.0, 4.0),
        (0, 3, 3, 1, 0.5, 12.0),
        (0, 3, 6, -1, 0.0, 10.0),
        (0, 3, 7, -1, 0.0, 16.0),
        (1, 1, 1, -1, None, 8.0),
    ]
    create_summary_df(spark, nodes, forest._NODES).write.parquet(
        str(tmp_path / "nodes")
    )
    monkeypatch.setattr(forest, "BROADCAST_NODES", broadcast_nodes)
    loaded = forest.Forest.load(
        spark, str(tmp_path), {"node_count": 6, "top_levels": 1}
    )
    df = make_modelling_table(
        spark, [[2, 5, 0, 0, 0, 0], [3, 0, 0, 0, 0, 0], [3, 1, 0, 0, 0, 0]], [0] * 3
    )
    actual = loaded.predict(df, varied.scaling).select("learner_id", "prediction")
    assert_same_rows(actual, [(0, 6.0), (1, 9.0), (2, 12.0)])


@pytest.mark.parametrize(
    "value", [255, 256, -1, 32_768, 0.5, 0.1, 2**24 + 1, 1e300, np.nan]
)
def test_pack_unpack_round_trip_is_lossless(value):
    matrices = np.array([[[0, 7]], [[1, value]]], dtype=float)
    actual = bundles.unpack(map(bundles.pack, matrices), 2)
    assert np.array_equal(actual, np.vstack(matrices), equal_nan=True)
