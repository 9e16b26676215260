"""Classifying, filtering and counting logged actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, hour, to_date, when, zeroifnull

from gradecast.functions.labels import PLATFORM_LABELS, EventTaxonomy
from gradecast.operators.joins import skew_join


def filter_with_learner(log_df: DataFrame) -> DataFrame:
    """Return actions with a non-null `learner_id`."""
    return log_df.filter(col("learner_id").isNotNull())


def filter_with_learner_and_time(log_df: DataFrame) -> DataFrame:
    """Return actions with a non-null `learner_id` and `event_time`."""
    return filter_with_learner(log_df).filter(col("event_time").isNotNull())


def classify(
    log_df: DataFrame, vocabulary: EventTaxonomy = PLATFORM_LABELS
) -> DataFrame:
    """Add each action's date, its hour and its 0/1 active and passive flags."""
    return log_df.withColumns(
        {
            "event_day": to_date("event_time"),
            "event_hour": hour("event_time"),
            "is_active": when(vocabulary.is_active(), 1).otherwise(0),
            "is_passive": when(vocabulary.is_passive(), 1).otherwise(0),
        }
    )


def filter_by_label(log_df: DataFrame, label: str) -> DataFrame:
    """Return actions whose `event_name` exactly matches `label`."""
    return log_df.filter(col("event_name") == label)


def count_active_labels(
    log_df: DataFrame, vocabulary: EventTaxonomy = PLATFORM_LABELS
) -> DataFrame:
    """Return one row per learner, with a count column for each active label."""
    count_exprs = vocabulary.counts()
    return (
        filter_with_learner(log_df)
        .groupBy("learner_id")
        .agg(*(count_exprs[name] for name in vocabulary.active))
    )


def count_actions(log_df: DataFrame) -> DataFrame:
    """Count log rows per learner, including those with a null timestamp or label."""
    return (
        filter_with_learner(log_df)
        .groupBy("learner_id")
        .agg(count("*").alias("action_count"))
    )


def rank_by_activity(log_df: DataFrame) -> DataFrame:
    """Rank learners by descending action count. Ties share a rank.

    The window runs over distinct counts rather than learners. A log of N rows has fewer than
    sqrt(2N) distinct counts, or about 1.4 million for a trillion rows.
    """
    counts_df = count_actions(log_df)
    preceding_window = Window.orderBy(desc("action_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        counts_df.groupBy("action_count")
        .agg(count("*").alias("learners"))
        .select(
            "action_count",
            (1 + zeroifnull(F.sum("learners").over(preceding_window))).alias(
                "activity_rank"
            ),
        )
    )
    return skew_join(counts_df, ranks_df, ["action_count"]).orderBy(
        desc("action_count"), "learner_id"
    )
