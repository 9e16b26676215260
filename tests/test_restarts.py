"""Jobs are idempotent and produce the same tables when restarted after a failed write."""

import itertools
import re

import pytest
from pyspark.errors import StreamingQueryException

from gradecast import storage
from gradecast.jobs import refresh
from gradecast.operators.features import learner_features
from gradecast.operators.frames import create_summary_df
from gradecast.operators.gaps import CLOCK_ORDER, daily_time
from gradecast.plans import activity, incremental, modelling, predictions, streams
from gradecast.plans.common import activity_log, load_current_model
from gradecast.sources import versioned
from gradecast.sources.learner_days import (
    learner_day_table,
    read_matching_days,
    with_month,
)
from gradecast.sources.tables import SCHEMAS, read_table
from gradecast.sources.versioned import Table
from gradecast.streaming.activity import (
    FeatureStream,
    HourlyActivityStream,
    SessionStream,
)
from gradecast.streaming.exports import LogExportStream
from gradecast.streaming.grades import LatestGradeStream, ModellingTableStream
from gradecast.streaming.job import read_parquet_stream
from gradecast.streaming.predictions import LearnerPredictionStream, RequestScoreStream
from gradecast.streaming.replay import split_by_hash, split_by_seq_range, replay
from tests.helpers import assert_same_rows, make_log, get_physical_plan, run_sql


@pytest.fixture
def fail_commit(monkeypatch):
    """Make the next commit to a path containing the given text fail after its data is written."""
    pending_failures = []
    original_create_text = storage.create_text

    def create_or_fail(spark, path, text):
        if pending_failures and pending_failures[0] in path:
            raise InterruptedError(pending_failures.pop())
        original_create_text(spark, path, text)

    monkeypatch.setattr(storage, "create_text", create_or_fail)
    return pending_failures.append


@pytest.fixture(scope="module")
def log(spark, awkward_tables):
    return activity_log(spark, awkward_tables)


@pytest.fixture(scope="module")
def delivery(spark, awkward_tables, log):
    return refresh.Delivery.of(
        1, read_table(spark, awkward_tables, "activity_log_delta"), log
    )


def make_key_value_df(spark, *rows):
    return create_summary_df(spark, rows, "id bigint, value string")


def test_upsert_replaces_rows_by_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_WIDTH", 2)
    table = Table(spark, str(tmp_path), key=["id"])
    expected = []
    batches = [
        [(1, "a"), (1, "a"), (2, "a"), (None, "a")],
        [(1, "b"), (3, "b")],
        [],
        [(None, "d")],
    ]
    for rows in [*batches, [(3, "e"), (3, "f")]]:
        table.upsert(make_key_value_df(spark, *rows))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(Table(spark, str(tmp_path)).read(), expected)
    assert [folder[-1] for folder in table.superseded_folders()] == ["5", "4", "3", "2"]


def test_uncommitted_and_duplicate_writes_are_ignored(spark, tmp_path, fail_commit):
    table = Table(spark, str(tmp_path)).append(
        make_key_value_df(spark, (1, "a")), batch=0
    )
    fail_commit("version=")
    with pytest.raises(InterruptedError):
        table.append(make_key_value_df(spark, (2, "b")), batch=1)
    assert_same_rows(table.read(), [(1, "a")])
    for _ in range(2):
        table.append(make_key_value_df(spark, (2, "b")), batch=1)
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_compaction_merges_upserts_without_rewriting_initial_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_WIDTH", 3)
    table = Table(spark, str(tmp_path), key=["id"]).replace(
        make_key_value_df(spark, (0, "a"), (-1, "gone"))
    )
    for batch_id in range(1, 10):
        deletes_df = make_key_value_df(spark, (-batch_id, None))
        table.upsert(
            make_key_value_df(spark, (batch_id % 4 + 1, str(batch_id))),
            batch_id,
            deletes_df,
        )
    assert_same_rows(table.read(), [(0, "a"), (1, "8"), (2, "9"), (3, "6"), (4, "7")])
    assert_same_rows(table.last_written(), [(2, "9")])
    version_dirs = sorted({path.split("/")[-2] for path in table.read().inputFiles()})
    assert version_dirs == ["version=0000000001", "version=0000000014"]


def test_deliveries_can_arrive_out_of_order_but_are_immutable(spark, tmp_path):
    times = ["10:00:00", "10:01:00", "10:04:30", "10:09:00"]
    batch_dfs = [
        make_log(spark, [(1, f"2024-01-01 {time}", None)], seq)
        for seq, time in enumerate(times)
    ]
    log_store = refresh.ActivityLogStore(spark, f"{tmp_path}/log")
    feature_store = refresh.FeatureStore(spark, f"{tmp_path}/features")
    log_store.create(batch_dfs[0])
    feature_store.create(batch_dfs[0])
    for delivery_number in (2, 1, 2):
        delivery = log_store.merge(delivery_number, batch_dfs[delivery_number])
        refreshed_df = feature_store.refresh(delivery)
    assert_same_rows(delivery.merged_log.select("seq"), [(0,), (1,), (2,)])
    assert_same_rows(
        refreshed_df.select("action_count", "total_seconds", "active_days"),
        [(3, 270, 1)],
    )
    for overwrite in (
        lambda: log_store.merge(1, batch_dfs[3]),
        lambda: log_store.create(batch_dfs[3]),
    ):
        with pytest.raises(ValueError, match="new number"):
            overwrite()


def test_each_backfill_writes_only_the_affected_day_partition(spark, tmp_path):
    days = [f"2024-01-{day:02d}" for day in range(1, 13)]
    log_df = make_log(spark, [(1, f"{day} 10:00:00", None) for day in days])
    late_df = make_log(
        spark, [(1, f"{day} 10:01:00", None) for day in days], first_seq=101
    )
    store = refresh.DailyTimeStore(spark, str(tmp_path))
    store.create(log_df)
    for delivery_number, day in enumerate(days, start=1):
        merged_df = log_df.union(late_df.filter(late_df.seq <= 100 + delivery_number))
        store.backfill(
            refresh.Delivery(
                delivery_number,
                late_df.filter(late_df.seq == 100 + delivery_number),
                merged_df,
            )
        )
        latest_version_dir = max(tmp_path.glob("days/version=*"))
        assert [partition.name for partition in latest_version_dir.glob("event*")] == [
            f"event_day={day}"
        ]
    assert [row.day_seconds for row in store.table.read().collect()] == [60] * 12


def test_reading_a_day_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    dates = ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02"]
    daily_df = daily_time(
        make_log(spark, [(1, f"{day} 10:00:00", None) for day in dates])
    )
    table = learner_day_table(spark, str(tmp_path)).replace(with_month(daily_df))
    [january_file] = tmp_path.glob("version=*/event_month=2024-01-01/*.parquet")
    # Corrupt the file so that the read fails unless the January partition is pruned.
    january_file.write_text("not Parquet")
    requested_df = daily_df.filter("event_day = DATE '2024-02-02'")
    actual_df = read_matching_days(table, requested_df)
    assert_same_rows(actual_df, requested_df)
    assert re.search(r"PushedFilters: \[[^\]]*event_day", get_physical_plan(actual_df))


def test_refresh_recovers_from_failure_without_reading_log_history(
    spark, tmp_path, fail_commit
):
    log_df = make_log(
        spark,
        [(1, "2024-01-01 10:00", "x"), (1, "2024-01-02 10:00", "x"), (2, None, "x")],
    )
    new_df = make_log(
        spark, [(1, "2024-01-02 10:02", "y"), (2, "2024-01-03 08:00", "x")], first_seq=9
    )
    store = refresh.FeatureStore(spark, str(tmp_path))
    store.create(log_df)
    fail_commit("days/")
    with pytest.raises(InterruptedError):
        store.refresh(refresh.Delivery(1, new_df, merged_log=None))
    with pytest.raises(RuntimeError, match="Delivery 1 stopped midway"):
        store.refresh(refresh.Delivery(2, new_df.limit(0), merged_log=None))
    refreshed_df = store.refresh(refresh.Delivery(1, new_df, merged_log=None))
    assert_same_rows(
        refreshed_df.drop("change_kind"), learner_features(log_df.union(new_df))
    )
    assert store.days.last_written().count() == 2


def test_delivery_merge_is_idempotent(spark, awkward_tables, log, delivery, tmp_path):
    store = refresh.ActivityLogStore(spark, str(tmp_path))
    delta_df = read_table(spark, awkward_tables, "activity_log_delta")
    for _ in range(2):
        store.create(log)
        assert_same_rows(store.merge(1, delta_df).new_rows, delivery.new_rows)
    assert_same_rows(store.merge(2, delta_df).merged_log, delivery.merged_log)


def test_feature_refresh_is_idempotent(spark, awkward_tables, log, delivery, tmp_path):
    store = refresh.FeatureStore(spark, str(tmp_path))
    store.create(log)
    store.refresh(delivery)
    _, expected = run_sql(incremental.UPSERT_LEARNER_FEATURES_SQL, awkward_tables)
    assert_same_rows(store.refresh(delivery), expected)


def test_backfill_recovers_and_rewrites_only_affected_partitions(
    spark, tmp_path, fail_commit
):
    events = itertools.product(
        [1, 2], ["2024-01-01", "2024-01-02"], ["10:00:00", "10:08:00"]
    )
    log_df = make_log(
        spark, [(learner_id, f"{day} {time}", None) for learner_id, day, time in events]
    )
    late_delivery = refresh.Delivery.of(
        1, make_log(spark, [(1, "2024-01-02 10:04:00", None)], 100), log_df
    )
    store = refresh.DailyTimeStore(spark, str(tmp_path))
    store.create(log_df)
    fail_commit("days/")
    with pytest.raises(InterruptedError):
        store.backfill(late_delivery)
    for _ in range(2):
        assert_same_rows(store.backfill(late_delivery).drop("event_day"), [(1, 0, 480)])
    assert_same_rows(
        store.table.read(), daily_time(late_delivery.merged_log, CLOCK_ORDER)
    )
    assert [
        partition.name for partition in tmp_path.glob("days/version=*3/event*")
    ] == ["event_day=2024-01-02"]


def test_rescoring_recovers_from_failure(
    spark, awkward_tables, log, delivery, tmp_path, fail_commit
):
    model = load_current_model(spark, awkward_tables)
    store, rebuilt_store = (
        refresh.PredictionStore(spark, f"{tmp_path}/{n}", model) for n in range(2)
    )
    store.create(log)
    fail_commit("predictions/")
    with pytest.raises(InterruptedError):
        store.rescore(delivery)
    _, expected = run_sql(incremental.RESCORE_CHANGED_LEARNERS_SQL, awkward_tables)
    assert_same_rows(store.rescore(delivery), expected)
    rebuilt_store.create(delivery.merged_log)
    assert_same_rows(store.table.read(), rebuilt_store.table.read())


def test_stale_and_duplicate_corrections_are_ignored(spark, tmp_path):
    batches = [
        [(5, 1, "15"), (6, 1, "absent")],
        [(4, 1, "14"), (5, 1, "15"), (3, 3, "9")],
    ]
    delivery_dfs = [
        create_summary_df(spark, rows, SCHEMAS["grade_updates"]) for rows in batches
    ]
    store = refresh.GradeStore(spark, f"{tmp_path}/stored")
    store.create(
        create_summary_df(
            spark, [(1, "1"), (1, "2"), (2, "3")] * 2, SCHEMAS["raw_grades"]
        )
    )
    for updates_df in delivery_dfs * 2:
        grades_df = store.correct(updates_df)
    assert_same_rows(grades_df, [(1, 15, 5), (2, 3, None), (2, 3, None), (3, 9, 3)])
    streamed_df = replay(LatestGradeStream(spark, f"{tmp_path}/streamed"), delivery_dfs)
    assert_same_rows(streamed_df, [(1, 5, 15, 2), (3, 3, 9, 1)])


@pytest.mark.parametrize(
    ("job_type", "sources", "failing_tables", "statement"),
    [
        (
            FeatureStream,
            ["activity_log"],
            ["daily_time", "features"],
            activity.LEARNER_FEATURES_SQL,
        ),
        (SessionStream, ["activity_log"], ["sessions"], activity.STUDY_SESSIONS_SQL),
        (
            HourlyActivityStream,
            ["activity_log"],
            ["visits"],
            streams.HOURLY_ACTIVITY_SQL,
        ),
        (
            LatestGradeStream,
            ["grade_updates"],
            ["latest_grades"],
            incremental.LATEST_GRADES_SQL,
        ),
        (
            RequestScoreStream,
            ["scoring_requests"],
            ["predictions"],
            predictions.SCORE_REQUESTS_SQL,
        ),
        (
            LearnerPredictionStream,
            ["activity_log"],
            ["predictions"],
            incremental.LEARNER_PREDICTIONS_SQL,
        ),
        (
            ModellingTableStream,
            ["activity_log", "raw_grades"],
            ["daily_time"],
            modelling.MODELLING_TABLE_SQL,
        ),
    ],
    ids=[
        "features",
        "sessions",
        "hours",
        "grades",
        "requests",
        "learners",
        "modelling table",
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark,
    awkward_tables,
    tmp_path,
    fail_commit,
    job_type,
    sources,
    failing_tables,
    statement,
):
    """The second batch fails at each of the given tables, and once more after all its writes."""
    failing_batch_ids = [1]

    class FlakyStream(job_type):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                raise InterruptedError(failing_batch_ids.pop())

    def run_stream():
        input_dfs = [
            read_parquet_stream(spark, f"{tmp_path}/{name}", SCHEMAS[name])
            for name in sources
        ]
        model_args = (
            [load_current_model(spark, awkward_tables)]
            if "predictions" in failing_tables
            else []
        )
        job = FlakyStream(spark, f"{tmp_path}/job", *model_args)
        job.start(*input_dfs).awaitTermination()
        return job.result()

    for batch_index in range(3):
        for name in sources:
            df = read_table(spark, awkward_tables, name)
            batch_dfs = (
                split_by_seq_range(df)
                if "seq" in df.columns
                else split_by_hash(df, df[-1])
            )
            batch_dfs[batch_index].write.mode("append").parquet(f"{tmp_path}/{name}")
        for table_name in [*failing_tables, "none"] if batch_index == 1 else []:
            fail_commit(f"job/{table_name}/")
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_stream()
        result_df = run_stream()
    assert_same_rows(result_df, run_sql(statement, awkward_tables)[1])


def test_streamed_features_match_sql_across_batches_and_compactions(
    spark, awkward_tables, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_WIDTH", 2)
    features_df = replay(
        FeatureStream(spark, str(tmp_path)), split_by_seq_range(log, deliveries=6)
    )
    assert_same_rows(
        features_df, run_sql(activity.LEARNER_FEATURES_SQL, awkward_tables)[1]
    )


def test_late_event_merges_two_streamed_sessions(spark, tmp_path):
    initial_df = make_log(
        spark, [(1, "2024-01-01 23:56:00", None), (1, "2024-01-02 00:04:00", None)]
    )
    late_df = make_log(
        spark, [(1, "2024-01-02 00:00:00", "Fichier déposé")], first_seq=3
    )
    sessions_df = replay(
        SessionStream(spark, str(tmp_path)), [initial_df, initial_df.limit(0), late_df]
    )
    assert_same_rows(
        sessions_df.drop("session_start", "session_end"), [(1, 480.0, 3, 1)]
    )


def test_late_event_rewrites_only_adjacent_sessions(spark, tmp_path):
    times = itertools.product(range(1, 6), range(10, 20))
    history_df = make_log(
        spark, [(1, f"2024-01-0{day} {hour}:00:00", None) for day, hour in times]
    )
    late_df = make_log(spark, [(1, "2024-01-03 11:58:00", None)], first_seq=100)
    job = SessionStream(spark, str(tmp_path))
    assert replay(job, [history_df, late_df]).count() == 50
    assert_same_rows(job.output.last_written().select("duration_seconds"), [(120.0,)])


def test_decreasing_seq_across_batches_raises(spark, tmp_path):
    log_df = make_log(
        spark, [(1, "2024-01-01 10:00:00", None), (1, "2024-01-01 10:01:00", None)]
    )
    with pytest.raises(StreamingQueryException, match="seq must rise"):
        replay(
            FeatureStream(spark, str(tmp_path)),
            [log_df.filter("seq = 2"), log_df.filter("seq = 1")],
        )


def test_export_stream_recovers_and_rejects_duplicate_file_ids(
    spark, tmp_path, fail_commit
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = LogExportStream(
        spark, f"{tmp_path}/job", str(landing_dir), time_pattern="dd/MM/yy HH:mm"
    )

    def write_and_ingest_exports(*names):
        # Synthetic export files.
        for name in names:
            (landing_dir / f"{name}.csv").write_text(
                f"heure,pseudo,evenement\n31/01/24 09:30,{name},x"
            )
        job.start(job.watch()).awaitTermination()

    write_and_ingest_exports("north_1", "south_1", "unnumbered")
    fail_commit("job/log/")
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        write_and_ingest_exports("east_1", "west [2]")
    write_and_ingest_exports()
    loaded_df = job.result().selectExpr("file_id", "learner_id", "hour(event_time)")
    assert_same_rows(loaded_df, [(1, "north_1", 9), (2, "west [2]", 9)])
    assert dict(
        job.loaded.rejected_files().select("file_name", "reason").collect()
    ) == {
        "south_1.csv": "repeated_file_id",
        "east_1.csv": "repeated_file_id",
        "unnumbered.csv": "no_file_id",
    }
