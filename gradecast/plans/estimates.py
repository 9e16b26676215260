"""Approximate queries that trade a small, bounded error for a much cheaper execution plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradecast.operators import sketches
from gradecast.operators.features import unpivot_features, learner_features
from gradecast.operators.gaps import event_gaps
from gradecast.plans.common import activity_log


def approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active learners per day, week and month."""
    return sketches.active_learners(activity_log(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gap before each event by component, to check the idle timeout."""
    gaps = event_gaps(activity_log(spark, data_dir)).filter(
        col("component").isNotNull()
    )
    quantiles = sketches.estimate_quantiles(
        gaps, "component", "gap_seconds", [10, 25, 50, 75, 90, 99]
    )
    return quantiles.withColumnRenamed("row_count", "gap_count")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles across learners, to detect outliers and choose ranges."""
    unpivoted = unpivot_features(learner_features(activity_log(spark, data_dir)))
    quantiles = sketches.estimate_quantiles(
        unpivoted, "feature", "value", [1, 5, 25, 50, 75, 95, 99]
    )
    return quantiles.withColumnsRenamed(
        {"row_count": "learner_count", "value": "feature_value"}
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared or automated accounts: those with about 1% or more of the events."""
    return sketches.find_heavy_hitters(activity_log(spark, data_dir))
