"""Streaming jobs that maintain tables derived from the activity log.

Gaps and sessions depend on row order, which streaming aggregations can't express, and a stateful
function would send all rows of a hot key (a shared account) to one task. Each batch is therefore
pre-aggregated into small summaries, which are merged with the stored ones. A batch reads only the
stored summaries of the days or learners it can affect.
"""

from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    flatten,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    raise_error,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from gradecast.functions import clock
from gradecast.functions.labels import PLATFORM_LABELS
from gradecast.operators.events import filter_with_learner
from gradecast.operators.features import action_agg_exprs, features_from_totals
from gradecast.operators.frames import repartition_by_day
from gradecast.operators.gaps import (
    LEARNER_DAY_KEY,
    extend_day_summaries,
    summarise_days,
    merge_day_summaries,
)
from gradecast.operators.joins import broadcast_if_few, build_start_day_filter
from gradecast.operators.sessions import (
    merge_session_intervals,
    build_session_fragments,
)
from gradecast.session import run_concurrently, setting
from gradecast.sources.learner_days import (
    learner_day_table,
    read_matching_days,
    with_month,
)
from gradecast.storage import checkpoint, kept_on_disk
from gradecast.streaming.job import StreamJob

_SORT_AGGREGATE_CONF_KEY = "spark.sql.execution.replaceHashWithSortAgg"


def get_batch_learners(batch_df: DataFrame) -> DataFrame:
    """Return the distinct learner ids in a batch, checkpointed as they filter several reads."""
    return broadcast_if_few(
        checkpoint(filter_with_learner(batch_df).select("learner_id").distinct())
    )


class LogStreamJob(StreamJob):
    """Base class for jobs that consume the activity log."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Drop long text columns early, as Spark can't prune columns across `foreachBatch`."""
        return stream.select("seq", "event_time", "learner_id", "event_name")


class DailyTimeStream(LogStreamJob):
    """Maintains time spent per learner and day.

    Each day stores its last row, to compute the gap to the next batch. Batches must arrive in
    ascending `seq` order. A batch with a row that precedes a stored row of the same learner and day
    fails the query and leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = learner_day_table(spark, f"{folder}/daily_time")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply_summaries(checkpoint(summarise_days(batch_df)), batch_id)

    def apply_summaries(self, summaries: DataFrame, batch_id: int) -> None:
        """Merge a batch's `summarise_days` output into the table. `summaries` is read twice."""
        stored = (
            read_matching_days(self.output, summaries)
            if self.output.exists()
            else summaries.limit(0)
        )
        error_message = format_string(
            "seq must rise, but fell for learner %s", "learner_id"
        )
        validated_seconds = when(col("in_order"), col("day_seconds")).otherwise(
            raise_error(error_message)
        )
        days = (
            extend_day_summaries(summaries, stored)
            .withColumn("day_seconds", validated_seconds)
            .drop("in_order")
        )
        self.output.upsert(with_month(days), batch_id)

    def result(self) -> DataFrame:
        return self.output.read().select(*LEARNER_DAY_KEY, "day_seconds")

    def gains(self) -> DataFrame:
        """Return the `seconds` and new `days` added by the latest batch, per learner."""
        seconds = F.sum(col("day_seconds") - zeroifnull("old_seconds")).alias("seconds")
        days = count_if(isnull("old_seconds")).alias("days")
        return self.output.last_written().groupBy("learner_id").agg(seconds, days)


class FeatureStream(LogStreamJob):
    """Maintains the sixteen features per learner, from running totals and daily times.

    Each row of `totals` stores a learner's distinct label hashes, bounded by the vocabulary size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = DailyTimeStream(spark, folder)
        self.totals = self.table("totals", "learner_id")
        self.output = self.table("features", "learner_id")
        if self.output.exists() and not self.totals.exists():
            raise ValueError(
                f"The features in {folder} have no totals; start in a new folder"
            )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries = self._summaries_of(batch_df)
        days = merge_day_summaries(summaries)
        partial_aggs = summaries.drop(*days.drop("learner_id").columns)
        # The gap computation leaves rows grouped by day; a hash aggregate would sort them again.
        with setting(
            batch_df.sparkSession, _SORT_AGGREGATE_CONF_KEY, "true"
        ), kept_on_disk(summaries):
            batch_totals = checkpoint(self._per_learner(partial_aggs))
            steps = [
                partial(broadcast_if_few, batch_totals.select("learner_id")),
                partial(self.days.apply_summaries, days, batch_id),
            ]
            learners, _ = run_concurrently(self.spark, steps)
        totals = batch_totals.join(self.days.gains(), "learner_id", "left").fillna(
            0, ["seconds", "days"]
        )
        if self.totals.exists():
            totals = self._continued(totals, self.totals.read(learners))
        totals = self.totals.upsert(totals, batch_id).last_written()
        totals = totals.withColumn(
            "distinct_events", array_size("labels").cast("bigint")
        )
        self.output.upsert(features_from_totals(totals), batch_id)

    @staticmethod
    def _summaries_of(batch_df: DataFrame) -> DataFrame:
        """Aggregate times and counts per learner-day in one pass. Labels are shuffled as hashes."""
        label_hash = when(isnotnull("event_name"), xxhash64("event_name"))
        counts = PLATFORM_LABELS.hashed().counts().values()
        agg_exprs = [
            *action_agg_exprs(),
            *counts,
            collect_set("event_name").alias("labels"),
        ]
        return summarise_days(
            batch_df.withColumn("event_name", label_hash), tallies=agg_exprs
        )

    @staticmethod
    def _per_learner(partial_aggs: DataFrame) -> DataFrame:
        def union_labels(name: str) -> Column:
            return array_distinct(flatten(collect_list(name)))

        metric_cols = partial_aggs.drop("learner_id").columns
        agg_funcs = {"earliest": F.min, "latest": F.max, "labels": union_labels}
        agg_exprs = (
            agg_funcs.get(name, F.sum)(name).alias(name) for name in metric_cols
        )
        return partial_aggs.groupBy("learner_id").agg(*agg_exprs)

    @staticmethod
    def _continued(batch_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
        metric_cols = batch_totals.drop("learner_id").columns
        old = col("old")
        merge_funcs = {"earliest": least, "latest": greatest, "labels": array_union}
        merged_cols = {
            name: coalesce(
                merge_funcs.get(name, add)(old[name], col(name)), old[name], name
            )
            for name in metric_cols
        }
        previous = stored_totals.select("learner_id", struct(*metric_cols).alias("old"))
        return (
            batch_totals.join(previous, "learner_id", "left")
            .withColumns(merged_cols)
            .drop("old")
        )


class SessionStream(LogStreamJob):
    """Maintains study sessions, partitioned by end date.

    A late-arriving action can extend a session or merge two. Only affected sessions are rewritten.
    """

    _KEY = ["learner_id", "session_start", "end_day"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self.table("sessions", *self._KEY, partition_by=["end_day"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        fragments = checkpoint(build_session_fragments(batch_df))
        if not self.output.exists():
            self.output.upsert(
                repartition_by_day(self._merged(fragments), "end_day"), batch_id
            )
            return
        lookback_start = F.min("session_start") - make_dt_interval(
            secs=lit(clock.IDLE_TIMEOUT_SECONDS)
        )
        [(first_day,)] = fragments.agg(unix_date(to_date(lookback_start))).collect()
        is_recent = col("end_day") >= date_from_unix_date(lit(first_day))
        stored = checkpoint(self.output.read(is_recent, get_batch_learners(fragments)))
        merged = checkpoint(
            self._merged(fragments.unionByName(stored.select(*fragments.columns)))
        )
        changed = merged.join(stored, [*self._KEY, "action_count"], "left_anti")
        superseded = stored.join(merged, self._KEY, "left_anti")
        updates = repartition_by_day(changed.select(*merged.columns), "end_day")
        self.output.upsert(updates, batch_id, removed=superseded)

    def result(self) -> DataFrame:
        return self.output.read().drop("end_day")

    @staticmethod
    def _merged(fragments: DataFrame) -> DataFrame:
        return merge_session_intervals(fragments).withColumn(
            "end_day", to_date("session_end")
        )


class HourlyActivityStream(StreamJob):
    """Counts actions and exact distinct learners per hour. `visits` stores seen learner-hours."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.visits = self.table("visits", "hour_start", "learner_id")
        self.output = self.table("hourly_activity", "hour_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter(col("event_time").isNotNull())
        hour = clock.hour_start(col("event_time")).alias("hour_start")
        return timestamped.select(hour, "learner_id", "event_name")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        visits = checkpoint(self._visits_in(batch_df))
        partial_counts = visits.drop("learner_id")
        if self.output.exists():
            partial_counts = partial_counts.unionByName(
                self.output.read(visits.select("hour_start").distinct())
            )
        agg_exprs = (
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name != "hour_start"
        )
        # Write counts first: if only the visits were committed, a retry would find no new learners.
        self.output.upsert(
            partial_counts.groupBy("hour_start").agg(*agg_exprs), batch_id
        )
        first_visits = visits.filter(col("learner_count") == 1)
        self.visits.append(first_visits.select(*self.visits.key), batch_id)

    def _visits_in(self, batch_df: DataFrame) -> DataFrame:
        """Count actions per hour and learner. `learner_count` is 1 for a learner new to that hour."""
        visits = batch_df.groupBy(*self.visits.key).agg(
            count("*").alias("action_count"),
            count_if(PLATFORM_LABELS.is_active()).alias("active_interactions"),
            count_if(PLATFORM_LABELS.is_passive()).alias("passive_interactions"),
        )
        is_new = col("learner_id").isNotNull()
        if self.visits.exists():
            seen = self.visits.read(build_start_day_filter(batch_df, "hour_start"))
            visits = visits.join(
                seen.withColumn("seen", lit(1)), list(self.visits.key), "left"
            )
            is_new &= col("seen").isNull()
        return visits.withColumn("learner_count", is_new.cast("int")).drop("seen")
