"""Test that the feature streams store aggregates rather than raw actions."""

import pytest
from pyspark.sql.functions import count

from gradecast.operators.features import learner_features
from gradecast.operators.frames import create_summary_df
from gradecast.operators.gaps import summarise_days, merge_day_summaries
from gradecast.operators.grades import join_grades, clean_grades
from gradecast.sources.tables import SCHEMAS
from gradecast.sources.versioned import Table
from gradecast.streaming.activity import FeatureStream
from gradecast.streaming.grades import ModellingTableStream
from gradecast.streaming.job import read_parquet_stream
from gradecast.streaming.replay import replay
from tests.helpers import assert_same_rows, finished_stages, make_log, get_physical_plan


@pytest.fixture(scope="module")
def odd_log(spark):
    """Build a log skewed to one learner, with duplicates and null learners, times and labels."""
    learners = [7, 7, 7, 1, 7, None, 2]
    labels = ["Fichier déposé", "Cours consulté", "cours consulté", "", None]
    times = [
        f"2024-01-0{1 + i % 3 // 2} 10:{i // 6:02d}:{i % 60:02d}" for i in range(360)
    ]
    actions = [
        (learners[i % 7], time if i % 11 else None, labels[i % 5])
        for i, time in enumerate(times)
        for _ in range(2)
    ]
    return make_log(
        spark, [(3, None, "a"), (4, None, "a"), *actions, (3, times[0], None)]
    )


def count_input_records(stages):
    return sum(stage.get("internal.metrics.input.recordsRead", 0) for stage in stages)


def test_only_batch_aggregates_are_checkpointed(spark, tmp_path, monkeypatch):
    null_time_df = make_log(spark, [(1, None, "Cours consulté")] * 50)
    timestamped_df = make_log(
        spark, [(1, f"2024-01-01 10:{i:02d}:00", None) for i in range(50)], 51
    )
    grades_df = create_summary_df(spark, [(1, "12")], SCHEMAS["raw_grades"])
    original_checkpoint = type(timestamped_df).checkpoint
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(timestamped_df), "checkpoint", checkpoint_spy)
    job = ModellingTableStream(spark, str(tmp_path))
    actual = replay(
        job, [null_time_df, timestamped_df], [grades_df, grades_df.limit(0)]
    )
    assert max(df.count() for df in checkpointed_dfs) == 1
    features_df = learner_features(null_time_df.union(timestamped_df))
    assert_same_rows(actual, join_grades(features_df, clean_grades(grades_df)))


def test_batch_with_null_timestamps_preserves_mean_hour(spark, tmp_path):
    log = make_log(spark, [(1, "2024-01-01 10:00:00", "a"), (1, None, "b")])
    batches = [log.filter("seq = 1"), log.filter("seq = 2")]
    assert_same_rows(
        replay(FeatureStream(spark, str(tmp_path)), batches), learner_features(log)
    )


def test_resuming_from_features_without_totals_raises(spark, tmp_path):
    Table(spark, f"{tmp_path}/features").replace(spark.range(1).toDF("learner_id"))
    with pytest.raises(ValueError, match="no totals"):
        FeatureStream(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job_type", "passes"), [(FeatureStream, 1), (ModellingTableStream, 2)]
)
def test_time_and_count_aggregates_share_one_batch_scan(
    spark, odd_log, tmp_path, job_type, passes
):
    """The modelling stream needs a second scan to process the grades."""
    input_dfs = [odd_log, create_summary_df(spark, [(1, "12")], SCHEMAS["raw_grades"])][
        :passes
    ]
    streams = []
    for index, df in enumerate(input_dfs):
        df.coalesce(1).write.parquet(f"{tmp_path}/{index}")
        streams.append(read_parquet_stream(spark, f"{tmp_path}/{index}", df.schema))
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    with finished_stages(spark) as stages:
        job_type(spark, f"{tmp_path}/job").start(*streams).awaitTermination()
    assert passes <= count_input_records(stages) / odd_log.count() < passes + 0.5
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_skewed_day_is_partially_aggregated_with_one_shuffle(odd_log):
    log = odd_log.repartition(16).localCheckpoint()
    partials_df = summarise_days(log, tallies=[count("*").alias("actions")])
    assert get_physical_plan(partials_df).count("Exchange") == 1
    assert (
        partials_df.filter("learner_id = 7 AND event_day = DATE '2024-01-01'").count()
        > 1
    )
    assert (
        sum(row.actions for row in partials_df.collect())
        == log.dropna(subset="learner_id").count()
    )
    assert_same_rows(merge_day_summaries(partials_df), summarise_days(log))


def test_stream_matches_batch_with_nulls_and_duplicates(spark, odd_log, tmp_path):
    predicates = [
        "seq < 3",
        "seq BETWEEN 3 AND 301",
        "false",
        "seq BETWEEN 302 AND 500",
        "seq > 500",
    ]
    batches = [odd_log.filter(predicate).repartition(16) for predicate in predicates]
    actual = replay(FeatureStream(spark, str(tmp_path)), batches)
    assert_same_rows(actual, learner_features(odd_log))
    assert sorted(row.learner_id for row in actual.collect()) == [1, 2, 3, 7]


def test_resumed_feature_stream_reads_only_new_batch_in_one_scan(
    spark, odd_log, tmp_path
):
    def append_and_process(batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        job = FeatureStream(spark, f"{tmp_path}/job")
        with finished_stages(spark) as stages:
            job.start(
                read_parquet_stream(spark, f"{tmp_path}/inbox", batch_df.schema)
            ).awaitTermination()
        return job, count_input_records(stages) / batch_df.count()

    append_and_process(odd_log.filter("seq <= 300"))
    job, passes = append_and_process(odd_log.filter("seq > 300"))
    assert 1 <= passes < 1.5
    assert_same_rows(job.result(), learner_features(odd_log))
