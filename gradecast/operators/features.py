"""Per-learner behavioural features.

Features are aggregated in two stages. The log is first reduced to partial aggregates per learner
and label, which can be merged across batches. These are then reduced to one row per learner.
Neither stage collects a set or list, so aggregation state doesn't grow with a learner's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, log1p, to_date, zeroifnull

from gradecast.columns import FEATURES, MODEL_INPUTS
from gradecast.functions import clock
from gradecast.functions.clock import IDLE_TIMEOUT_SECONDS
from gradecast.functions.labels import PLATFORM_LABELS, EventTaxonomy
from gradecast.operators.events import filter_with_learner
from gradecast.operators.gaps import LOG_ORDER, with_daily_gaps


def learner_features(
    log_df: DataFrame,
    order: Sequence[str] = LOG_ORDER,
    pause_seconds: int = IDLE_TIMEOUT_SECONDS,
    vocabulary: EventTaxonomy = PLATFORM_LABELS,
) -> DataFrame:
    """Compute the sixteen features for each learner with at least one timestamped action.

    The log is shuffled once. `order` affects only the time on the platform, as in `daily_time`.
    """
    gaps_df = with_daily_gaps(log_df, order)
    is_first_of_day = col("event_time").isNotNull() & col("previous_time").isNull()
    partials_df = aggregate_actions(
        gaps_df,
        F.sum(clock.active_gap_seconds(col("gap_seconds"), pause_seconds)).alias(
            "seconds"
        ),
        count_if(is_first_of_day).alias("days"),
    )
    return features_from_partial_aggregates(partials_df, vocabulary)


def build_learner_inputs(
    log_df: DataFrame, vocabulary: EventTaxonomy = PLATFORM_LABELS
) -> DataFrame:
    """Compute only the six model inputs of `learner_features`, avoiding its expensive sort."""
    day = to_date("event_time")
    return (
        filter_with_learner(log_df)
        .groupBy("learner_id", clock.day_bucket(day))
        .agg(
            clock.count_distinct_days(day).alias("active_days"),
            *vocabulary.counts().values(),
        )
        .groupBy("learner_id")
        .agg(*(F.sum(name).alias(name) for name in MODEL_INPUTS))
        .filter(col("active_days") > 0)
    )


def aggregate_actions(log_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute order-independent aggregates, plus any `extra_aggs`, per learner and label."""
    return (
        filter_with_learner(log_df)
        .groupBy("learner_id", "event_name")
        .agg(*action_agg_exprs(), *extra_aggs)
    )


def action_agg_exprs() -> list[Column]:
    return [
        count("*").alias("actions"),
        count("event_time").alias("timed_actions"),
        F.sum(hour("event_time")).alias("hour_sum"),
        F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"),
    ]


def merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates from several log batches, including `seconds` and `days`."""
    return partials_df.groupBy("learner_id", "event_name").agg(*_merge_agg_exprs())


def features_from_partial_aggregates(
    partials_df: DataFrame, vocabulary: EventTaxonomy = PLATFORM_LABELS
) -> DataFrame:
    """Compute features from partial aggregates that include subtotals of `seconds` and `days`."""
    totals_df = partials_df.groupBy("learner_id").agg(
        *_merge_agg_exprs(),
        *vocabulary.counts(col("actions")).values(),
        count("event_name").alias("distinct_events"),
    )
    return features_from_totals(totals_df)


def features_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive features from per-learner totals.

    Expects the `action_agg_exprs` columns, label counts, `distinct_events`, `seconds` and `days`.
    """
    mean_gap = clock.mean_gap(col("earliest"), col("latest"), col("timed_actions"))
    derived_columns = {
        "action_count": col("actions"),
        "total_seconds": col("seconds"),
        "log_total_seconds": log1p("seconds"),
        "active_days": col("days"),
        "mean_hour": col("hour_sum") / col("timed_actions"),
        "active_ratio": col("active_interactions") / col("actions"),
        "passive_ratio": col("passive_interactions") / col("actions"),
        "mean_gap_seconds": zeroifnull(mean_gap),
    }
    active_df = totals_df.filter(col("days") > 0)
    return active_df.withColumns(derived_columns).select("learner_id", *FEATURES)


def unpivot_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the features to long format: the `keep` columns, `feature` and `value`."""
    doubles_df = df.select(*keep, *(col(name).cast("double") for name in FEATURES))
    return doubles_df.unpivot(list(keep), list(FEATURES), "feature", "value")


def _merge_agg_exprs() -> list[Column]:
    sum_columns = ("actions", "timed_actions", "hour_sum", "seconds", "days")
    return [
        *(F.sum(name).alias(name) for name in sum_columns),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    ]
