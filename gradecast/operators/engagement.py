"""Engagement metrics aggregated by resource, and by course and week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    xxhash64,
)

from gradecast.functions import clock
from gradecast.functions.clock import IDLE_TIMEOUT_SECONDS
from gradecast.functions.labels import PLATFORM_LABELS, EventTaxonomy
from gradecast.operators.events import filter_with_learner_and_time
from gradecast.operators.gaps import daily_gaps, with_previous_time
from gradecast.storage import checkpoint

_RESOURCE_COLUMNS = ("component", "context")


def time_by_resource(
    log_df: DataFrame, pause_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute the action count, learner count and dwell time per component and context.

    The time until a learner's next logged action that day is attributed to the earlier action.
    A surrogate key replaces the long resource strings in the shuffle, and the strings are joined
    back after aggregation.
    """
    actions_df = filter_with_learner_and_time(log_df)
    resources_df = checkpoint(actions_df.select(*_RESOURCE_COLUMNS).distinct())
    key = _collision_free_key(resources_df).alias("resource")
    reverse_seq_df = actions_df.select(
        "learner_id", "event_time", key, bitwise_not("seq").alias("countdown")
    )
    gap = clock.wrapped_seconds_between(col("event_time"), col("next_time"))
    totals_df = (
        with_previous_time(reverse_seq_df, ["countdown"])
        .withColumnRenamed("previous_time", "next_time")
        .withColumn("gap", gap)
        .groupBy("resource")
        .agg(
            count("*").alias("action_count"),
            count_distinct("learner_id").alias("learner_count"),
            F.sum(clock.active_gap_seconds(col("gap"), pause_seconds)).alias(
                "dwell_seconds"
            ),
        )
    )
    return (
        resources_df.select(*_RESOURCE_COLUMNS, key)
        .join(totals_df, "resource")
        .drop("resource")
    )


def _collision_free_key(resources_df: DataFrame) -> Column:
    """Return a hash key for the distinct resources, or a struct key if any hashes collide."""
    # xxhash64 skips nulls, so include a null flag to distinguish which column is missing.
    hash_key = xxhash64(*_RESOURCE_COLUMNS, isnull("component"))
    [(row_count, hash_count)] = resources_df.agg(
        count("*"), count_distinct(hash_key)
    ).collect()
    return hash_key if hash_count == row_count else struct(*_RESOURCE_COLUMNS)


def compute_weekly_engagement(
    log_df: DataFrame,
    roster_df: DataFrame,
    pause_seconds: int = IDLE_TIMEOUT_SECONDS,
    vocabulary: EventTaxonomy = PLATFORM_LABELS,
) -> DataFrame:
    """Compute enrolled and active learners, action counts and active time per course and week."""
    metrics = {
        "action_count": count("*"),
        "active_interactions": count_if(vocabulary.is_active()),
        "passive_interactions": count_if(vocabulary.is_passive()),
        "total_seconds": F.sum(
            clock.active_gap_seconds(col("gap_seconds"), pause_seconds)
        ),
    }
    learner_weeks_df = (
        daily_gaps(log_df)
        .groupBy("learner_id", clock.week_start(col("event_day")).alias("week_start"))
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    enrolment_df = roster_df.groupBy("course_id").agg(
        count("*").alias("enrolled_learners")
    )
    return (
        learner_weeks_df.join(roster_df, "learner_id")
        .groupBy("course_id", "week_start")
        .agg(
            count("*").alias("active_learners"),
            *(F.sum(name).alias(name) for name in metrics)
        )
        .join(enrolment_df, "course_id")
        .select(
            "course_id", "week_start", "enrolled_learners", "active_learners", *metrics
        )
    )
