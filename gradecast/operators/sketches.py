"""Approximate aggregations using mergeable sketches, whose size doesn't grow with row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_date,
    trunc,
)

from gradecast.functions import clock
from gradecast.operators.events import filter_with_learner, filter_with_learner_and_time

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch of this size has a count error of at most 0.05% of the total rows.
_TRACKED_ACCOUNTS = 6_000
# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def active_learners(log: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct learner counts per day, week and month.

    Sketches are built once at daily granularity, then unioned into weekly and monthly rollups.
    """
    day = col("day")
    daily_sketches = (
        filter_with_learner_and_time(log)
        .groupBy(to_date("event_time").alias("day"))
        .agg(
            count("*").alias("actions"),
            hll_sketch_agg("learner_id", _HLL_PRECISION).alias("learners"),
        )
        .withColumns({"week": clock.week_start(day), "month": trunc(day, "month")})
    )
    periods = ["day", "week", "month"]
    return (
        daily_sketches.unpivot(
            ["actions", "learners"], periods, "period_kind", "period_start"
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("actions").alias("action_count"),
            hll_sketch_estimate(hll_union_agg("learners")).alias("learner_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles per key, uninterpolated, with an exact `row_count`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = df.groupBy(key_col).agg(
        count(value_col).alias("row_count"),
        percentile_approx(value_col, probabilities, _QUANTILE_ACCURACY).alias("values"),
    )
    percentile_pairs = explode(map_from_arrays(lit(list(percentiles)), "values"))
    exploded = quantiles.select(
        key_col, "row_count", percentile_pairs.alias("percent", value_col)
    )
    return exploded.select(key_col, "percent", "row_count", value_col)


def find_heavy_hitters(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Find learners who account for at least `share` of the events that have a learner ID.

    False positives are possible, but not at or below half of `share`. Runs in a single pass and
    shuffles only sketches. `share` must be well above the sketch's error bound.
    """
    if not 0.002 <= share <= 1:
        raise ValueError("share must lie between 0.002 and 1")
    cutoff = 0.75 * share
    partial_sketches = (
        filter_with_learner(log)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("actions"),
            expr(f"approx_top_k_accumulate(learner_id, {_TRACKED_ACCOUNTS})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so an empty log yields no rows; Spark can't combine zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("actions").alias("total_actions"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_ACCOUNTS})").alias("sketch"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {int(2 / cutoff)})"))
    return merged.select(
        top_k.alias("learner_id", "action_estimate"), "total_actions"
    ).filter(col("action_estimate") >= cutoff * col("total_actions"))
