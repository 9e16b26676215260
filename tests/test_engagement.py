"""Tests that time_by_resource groups by exact string keys without shuffling them per action."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gradecast.operators.engagement import time_by_resource
from gradecast.operators.frames import create_summary_df
from gradecast.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, finished_stages


def test_long_strings_are_not_shuffled_per_action(spark):
    def measure_shuffle_bytes(context_expr):
        log = spark.range(20_000, numPartitions=2).selectExpr(
            "id AS seq",
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS event_time",
            "id % 1999 AS learner_id",
            "'Core' AS component",
            f"{context_expr} AS context",
        )
        with finished_stages(spark) as stages:
            assert len(time_by_resource(log).collect()) == 200
        return sum(
            stage.get("internal.metrics.shuffle.write.bytesWritten", 0)
            for stage in stages
        )

    assert measure_shuffle_bytes(
        "sha2(string(id % 200), 512)"
    ) < 1.3 * measure_shuffle_bytes("string(id % 200)")


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_grouping_handles_nulls_empty_strings_and_duplicates(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 2)
    actions = [
        (1, 0, "a", None),
        (1, 1, None, "a"),
        (1, 3, None, None),
        (1, None, "untimed", "x"),
        (1, 6, "", ""),
        (1, 10, "a", ""),
        (1, 15, "a", None),
        (1, 15, "a", None),
        (None, 16, "nobody", "x"),
        (2, 16, "a", None),
        (2, 17, "A", None),
    ]
    rows = [
        (
            seq,
            None if minute is None else datetime(2024, 1, 1, 10, minute),
            learner_id,
            context,
            component,
            None,
        )
        for seq, (learner_id, minute, component, context) in enumerate(actions)
    ]
    log = create_summary_df(spark, rows, SCHEMAS["activity_log"])
    expected = [
        ("a", None, 4, 2, 120),
        (None, "a", 1, 1, 120),
        (None, None, 1, 1, 180),
        ("", "", 1, 1, 240),
        ("a", "", 1, 1, 0),
        ("A", None, 1, 1, 0),
    ]
    assert_same_rows(time_by_resource(log), expected)
    assert_same_rows(time_by_resource(log.limit(0)), [])
