"""Hot keys are split, plans have the intended shape, and working data stays on shared storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id, zeroifnull

from gradecast import storage
from gradecast.operators import joins, ordering
from gradecast.operators.grades import join_grades
from gradecast.operators.split import assign_splits
from gradecast.plans import activity, audits, predictions
from gradecast.plans.common import activity_log
from gradecast.streaming.replay import replay_archive
from tests.helpers import assert_same_rows, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def skewed(spark):
    """A third of the rows share a hot key, a third have a null key, and some values are null."""
    return spark.range(6_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'gu\"est é' WHEN 1 THEN string(id % 400) END AS key",
        "xxhash64(id) AS position",
        "if(id % 7 = 0, NULL, xxhash64(id, 1) % 1000) AS value",
    )


@pytest.fixture(params=[100_000, 2], ids=["few slices", "thousands of slices"])
def slice_size(request, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", request.param)


def make_reference_window(*keys):
    return Window.partitionBy(list(keys)).orderBy("position")


def test_lag_matches_reference_window(skewed, slice_size):
    assert_same_rows(
        ordering.with_lag(skewed, ["key"], ["position"], "value", "previous"),
        skewed.select("*", lag("value").over(make_reference_window("key"))),
    )


def test_running_max_matches_reference_window(skewed, slice_size):
    preceding_window = make_reference_window("key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_same_rows(
        ordering.with_running_max(skewed, ["key"], ["position"], "value", "highest"),
        skewed.select("*", F.max("value").over(preceding_window)),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_matches_reference_window(skewed, slice_size, keys):
    preceding_window = make_reference_window(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("value")
    assert_same_rows(
        ordering.with_running_total(skewed, keys, ["position"], col("value")),
        skewed.select(
            "*",
            zeroifnull(total.over(preceding_window)),
            total.over(Window.partitionBy(keys)),
        ),
    )


def test_hot_key_is_split_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 64})
    lagged_df = ordering.with_lag(skewed, ["key"], ["position"], "value", "previous")
    partition_ids = lagged_df.select(
        spark_partition_id().alias("task"), "previous"
    ).toPandas()["task"]
    assert partition_ids.value_counts().max() < 1_000


def test_grade_join_uses_aqe_skew_handling(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        }
    )
    learners_df = (
        spark.range(2_000).groupBy((col("id") % 1_000).alias("learner_id")).count()
    )
    grades_df = spark.range(30_000).selectExpr(
        "if(id < 1000, id, 0) AS learner_id", "id AS grade"
    )
    joined_df = join_grades(learners_df, grades_df)
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(
    spark, settings, monkeypatch, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    joined_df = joins.matching(
        spark.range(100), joins.broadcast_if_few(spark.range(10))
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_split_sizes_are_exact_regardless_of_partitioning(spark):
    df = spark.range(135).selectExpr(
        "greatest(id, 45) AS learner_id", "id % 2 AS grade"
    )
    splits_df = assign_splits(df.coalesce(1))
    assert_same_rows(splits_df, assign_splits(df.repartition(7)))
    expected_sizes = [(None, 41), (1, 19), (2, 19), (3, 19), (4, 19), (5, 18)]
    assert_same_rows(splits_df.groupBy("fold").count(), expected_sizes)


def test_features_use_one_column_pruned_scan_and_one_window(spark, small_tables):
    plan = get_physical_plan(activity.learner_features(spark, small_tables))
    assert (plan.count("FileScan"), plan.count("Window ["), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "context" not in plan


@pytest.fixture(scope="module")
def many_files(spark, awkward_tables, tmp_path_factory):
    """Write the edge-case log, whose shared account is a hot key, as 64 files."""
    data_dir = tmp_path_factory.mktemp("many files")
    log_df = activity_log(spark, awkward_tables).repartitionByRange(64, "seq")
    log_df.write.parquet(f"{data_dir}/activity_log.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement", "scans"),
    [
        (activity.learner_features, activity.LEARNER_FEATURES_SQL, 1),
        (activity.daily_time, activity.DAILY_TIME_SQL, 1),
        (activity.event_gaps, activity.EVENT_GAPS_SQL, 1),
        (audits.log_quality_by_day, audits.LOG_QUALITY_BY_DAY_SQL, 2),
    ],
    ids=["features", "daily time", "event gaps", "quality"],
)
def test_query_reads_few_records_beyond_expected_scans(
    spark, awkward_tables, many_files, settings, query, statement, scans
):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    event_log_dir = Path(spark.sparkContext.getConf().get("spark.eventLog.dir"))
    with next(event_log_dir.glob("local*")).open() as event_log:
        event_log.seek(0, 2)
        assert_same_rows(
            query(spark, many_files), run_sql(statement, awkward_tables)[1]
        )
        listener_bus.waitUntilEmpty()
        stages = [
            json.loads(line)
            for line in event_log
            if "SparkListenerStageCompleted" in line
        ]
    metrics = [
        metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
    ]
    records_read = sum(
        metric["Value"]
        for metric in metrics
        if metric["Name"].endswith("input.recordsRead")
    )
    assert scans < records_read / activity_log(spark, many_files).count() < scans + 0.15


def test_small_export_files_are_listed_and_read_in_few_tasks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "8m"})
    num_cores = max(spark.sparkContext.defaultParallelism, 8)
    # Synthetic export content.
    content = lit("heure,pseudo,evenement\n2024-01-31 09:30:00,a,x").alias("content")
    archive_df = spark.range(20 * num_cores).select(col("id").alias("file_id"), content)
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    event_log_dir = Path(spark.sparkContext.getConf().get("spark.eventLog.dir"))
    with next(event_log_dir.glob("local*")).open() as event_log:
        event_log.seek(0, 2)
        loaded_df = replay_archive([archive_df], str(tmp_path))
        listener_bus.waitUntilEmpty()
        stages = [
            json.loads(line)
            for line in event_log
            if "SparkListenerStageCompleted" in line
        ]
    assert (
        max(stage["Stage Info"]["Number of Tasks"] for stage in stages) <= 4 * num_cores
    )
    assert loaded_df.count() == 20 * num_cores


def test_label_filter_is_pushed_down_to_scan(spark, small_tables):
    plan = get_physical_plan(activity.assignment_submissions(spark, small_tables))
    assert "EqualTo(event_name," in plan


def test_course_rankings_apply_partial_limit_before_shuffle(spark, small_tables):
    assert "10, Partial" in get_physical_plan(
        predictions.at_risk_learners(spark, small_tables)
    )


def test_splits_are_stable_after_shuffle_file_and_cache_loss(spark):
    df = (
        spark.range(500)
        .selectExpr("id % 7 AS learner_id", "0L AS grade")
        .repartition(4)
    )
    splits_df = assign_splits(df)
    expected = splits_df.collect()
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    env.mapOutputTracker().removeOutputsOnHost(
        env.blockManager().blockManagerId().host()
    )
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(splits_df, expected)


def test_work_folder_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: "file:/old", setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.new_work_folder(session, "x").startswith(
        "hdfs:///shared/gradecast/x-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
