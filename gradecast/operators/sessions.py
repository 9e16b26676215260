"""Sessionisation: group each learner's events into study sessions using an idle timeout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from gradecast.functions import clock
from gradecast.functions.clock import IDLE_TIMEOUT_SECONDS
from gradecast.functions.labels import PLATFORM_LABELS, EventTaxonomy
from gradecast.operators.events import filter_with_learner_and_time


def study_sessions(
    log: DataFrame,
    timeout_seconds: int = IDLE_TIMEOUT_SECONDS,
    taxonomy: EventTaxonomy = PLATFORM_LABELS,
) -> DataFrame:
    """Return one row per session. A gap of `timeout_seconds` or more starts a new session."""
    return merge_session_intervals(
        build_session_fragments(log, timeout_seconds, taxonomy), timeout_seconds
    )


def build_session_fragments(
    log: DataFrame,
    timeout_seconds: int = IDLE_TIMEOUT_SECONDS,
    taxonomy: EventTaxonomy = PLATFORM_LABELS,
) -> DataFrame:
    """Pre-aggregate the log to one fragment per learner and time bucket of `timeout_seconds`.

    Gaps within a bucket are shorter than the timeout, so its events belong to one session. Events
    are combined before the shuffle, giving one row per learner and bucket regardless of volume.
    """
    time_bucket = floor(clock.to_epoch_seconds(col("event_time")) / timeout_seconds)
    grouped = filter_with_learner_and_time(log).groupBy(
        "learner_id", time_bucket.alias("interval")
    )
    return grouped.agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        count("*").alias("action_count"),
        count_if(taxonomy.is_active()).alias("active_interactions"),
    ).drop("interval")


def merge_session_intervals(
    intervals: DataFrame, timeout_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge a learner's fragments or sessions that overlap or are less than the timeout apart."""
    start = col("session_start")
    end = col("session_end")
    learner_window = Window.partitionBy("learner_id").orderBy(start)
    prev_max_end = F.max(end).over(
        learner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duration = clock.seconds_between(F.min(start), F.max(end)).cast("double")
    return (
        intervals.withColumn(
            "follows_pause",
            clock.seconds_between(prev_max_end, start) >= timeout_seconds,
        )
        .withColumn("session", count_if("follows_pause").over(learner_window))
        .groupBy("learner_id", "session")
        .agg(
            F.min(start).alias("session_start"),
            F.max(end).alias("session_end"),
            duration.alias("duration_seconds"),
            F.sum("action_count").alias("action_count"),
            F.sum("active_interactions").alias("active_interactions"),
        )
        .drop("session")
    )
