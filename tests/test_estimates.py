"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit

from gradecast.models import evaluation
from gradecast.operators import sketches
from gradecast.operators.frames import create_summary_df
from gradecast.plans import activity, estimates, predictions
from gradecast.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, make_modelling_table, run_sql


def assert_near_rank(estimate, percentile, values):
    values = np.array(values)
    assert estimate in values
    assert 100 * np.mean(values < estimate) <= percentile + 0.5
    assert 100 * np.mean(values <= estimate) >= percentile - 0.5


def test_active_learners(spark, data_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{period}', date_trunc('{period}', event_day)::DATE AS start,
                   count(*), count(DISTINCT learner_id)
            FROM ({activity.DAILY_GAPS_SQL}) GROUP BY start"""
        for period in ("day", "week", "month")
    )
    actual = sorted(estimates.approx_active_learners(spark, data_dir).collect())
    for row, exact in zip(actual, sorted(run_sql(query, data_dir)[1]), strict=True):
        assert row[:3] == exact[:3]
        assert row.learner_estimate == pytest.approx(exact[3], rel=0.05, abs=2)


def test_gap_quantiles(spark, data_dir):
    query = f"""
        SELECT component, list(gap_seconds) FROM ({activity.EVENT_GAPS_SQL})
        JOIN activity_log USING (seq) WHERE component IS NOT NULL GROUP BY component
    """
    gaps = dict(run_sql(query, data_dir)[1])
    rows = estimates.approx_gap_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 6 * len(gaps)
    for row in rows:
        assert row.gap_count == len(gaps[row.component])
        assert_near_rank(row.gap_seconds, row.percent, gaps[row.component])


def test_feature_quantiles(spark, data_dir):
    features = activity.learner_features(spark, data_dir).toPandas()
    rows = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 112
    for row in rows:
        assert row.learner_count == len(features)
        assert_near_rank(row.feature_value, row.percent, features[row.feature])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    log = spark.range(1_000_000, numPartitions=40).selectExpr(
        """CASE WHEN id % 1000 < 300 THEN -1 WHEN id % 1000 < 310 THEN -2
                WHEN id % 1000 < 314 THEN -3 ELSE id END AS learner_id"""
    )
    rows = sketches.find_heavy_hitters(
        log.union(spark.range(50_000).selectExpr("NULL"))
    ).collect()
    actual = {row.learner_id: row.action_estimate for row in rows}
    assert actual == pytest.approx({-1: 300_000, -2: 10_000}, abs=1_000)
    assert {row.total_actions for row in rows} == {1_000_000}


@pytest.mark.parametrize("size", [50, 1_000, 50_000])
def test_bootstrap_intervals(spark, size):
    """The model always predicts 10, and one learner accounts for a third of the rows."""
    rng = np.random.default_rng(size)
    grades = np.rint(10 + 3 * rng.standard_t(5, size))
    grades[: size // 3] = 14
    table = make_modelling_table(spark, np.zeros((size, 6)), grades)
    table = table.withColumn("learner_id", greatest("learner_id", lit(size // 3)))
    model = create_summary_df(
        spark, [(1, "flat", 10.0, *[0.0, 1.0, 0.0] * 6)], SCHEMAS["saved_models"]
    )
    [actual] = evaluation.bootstrap_rmse(table, model).collect()
    squared_errors, counts = np.unique((grades - 10) ** 2, return_counts=True)
    replicates = np.sqrt(
        rng.multinomial(size, counts / size, 50_000) @ squared_errors / size
    )
    low, high = np.percentile(replicates, [2.5, 97.5])
    assert actual.rmse == pytest.approx(np.sqrt(squared_errors @ counts / size))
    assert (actual.rmse_low, actual.rmse_high) == pytest.approx(
        (low, high), abs=0.1 * (high - low)
    )


def test_bootstrap_interval_contains_rmse_for_each_saved_model(spark, awkward_tables):
    _, exact = run_sql(
        f"SELECT model_id, rmse FROM ({predictions.EVALUATE_SAVED_MODELS_SQL})",
        awkward_tables,
    )
    rows = predictions.bootstrap_model_error(spark, awkward_tables).collect()
    assert_same_rows([row[:2] for row in rows], exact)
    assert all(row.rmse_low <= row.rmse <= row.rmse_high for row in rows)
