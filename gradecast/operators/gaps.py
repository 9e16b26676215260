"""Time gaps between a learner's actions, and the time on the platform derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from gradecast.functions import clock
from gradecast.functions.clock import IDLE_TIMEOUT_SECONDS
from gradecast.operators.events import filter_with_learner, filter_with_learner_and_time
from gradecast.operators.ordering import with_lag

# Sort keys for log sequence order and event-time order.
LOG_ORDER = ("seq",)
CLOCK_ORDER = ("event_time", "seq")

LEARNER_DAY_KEY = ("learner_id", "event_day")


def with_previous_time(
    log_df: DataFrame,
    order: Sequence[str],
    only: DataFrame | None = None,
    keep_slice: bool = False,
) -> DataFrame:
    """Add `event_day`, and `previous_time` from the learner's previous row on that day.

    Rows are shuffled by learner rather than by learner and day, so the per-learner sums that
    usually follow are pre-aggregated before the next shuffle. `only` restricts the result to the
    given learners or learner-days.
    """
    dated_df = log_df.withColumn("event_day", to_date("event_time"))
    sort_keys = ["event_day", *order]
    lagged_df = with_lag(
        dated_df,
        ["learner_id"],
        sort_keys,
        "event_time",
        "previous_time",
        only,
        keep_slice,
    )
    is_same_day = to_date("previous_time") == col("event_day")
    return lagged_df.withColumn(
        "previous_time", when(is_same_day, col("previous_time"))
    )


def with_daily_gaps(
    log_df: DataFrame,
    order: Sequence[str] = LOG_ORDER,
    only: DataFrame | None = None,
    keep_slice: bool = False,
) -> DataFrame:
    """Add the `with_previous_time` columns and `gap_seconds`, the whole seconds since that time.

    In log order, a negative time difference wraps around to a long gap. The first row of a day and
    rows without a timestamp get a null `previous_time` and a gap of 0.
    """
    gap = clock.wrapped_seconds_between(col("previous_time"), col("event_time"))
    lagged_df = with_previous_time(log_df, order, only, keep_slice)
    return lagged_df.withColumn("gap_seconds", zeroifnull(gap))


def daily_gaps(
    log_df: DataFrame,
    order: Sequence[str] = LOG_ORDER,
    only: DataFrame | None = None,
    keep_slice: bool = False,
    keep_untimed: bool = False,
) -> DataFrame:
    """Apply `with_daily_gaps` to rows with a learner and, unless `keep_untimed`, a timestamp."""
    return with_daily_gaps(
        (
            filter_with_learner(log_df)
            if keep_untimed
            else filter_with_learner_and_time(log_df)
        ),
        order,
        only,
        keep_slice,
    )


def daily_time(
    log_df: DataFrame,
    order: Sequence[str] = LOG_ORDER,
    pause_seconds: int = IDLE_TIMEOUT_SECONDS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute active seconds per learner and day by summing gaps shorter than `pause_seconds`.

    With `CLOCK_ORDER`, no time is lost for rows that were logged late or in reverse order.
    """
    active_seconds = clock.active_gap_seconds(col("gap_seconds"), pause_seconds)
    by_learner_day = daily_gaps(log_df, order, only).groupBy(*LEARNER_DAY_KEY)
    return by_learner_day.agg(F.sum(active_seconds).alias("day_seconds"))


def summarise_days(
    log_df: DataFrame, only: DataFrame | None = None, tallies: Sequence[Column] = ()
) -> DataFrame:
    """Compute `daily_time` in log order, plus first and last row values for `extend_day_summaries`.

    `tallies` are extra aggregates computed in the same pass. If given, actions without a timestamp
    are grouped under a null day, and the wider summaries are aggregated per slice without another
    shuffle. A hot learner's day may then span several rows, which `merge_day_summaries` combines.
    """
    group_keys = ("learner_id", "_slice", "event_day") if tallies else LEARNER_DAY_KEY
    return (
        daily_gaps(
            log_df,
            LOG_ORDER,
            only,
            keep_slice=bool(tallies),
            keep_untimed=bool(tallies),
        )
        .groupBy(*group_keys)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("event_time", "seq").alias("first_time"),
            max_by("event_time", "seq").alias("last_time"),
            F.sum(clock.active_gap_seconds(col("gap_seconds"))).alias("day_seconds"),
            *tallies,
        )
        .drop("_slice")
    )


def merge_day_summaries(partials_df: DataFrame) -> DataFrame:
    """Merge partial `summarise_days` rows per learner and day, dropping `tallies` and null days."""
    return (
        filter_with_learner_and_time(
            partials_df.withColumnRenamed("first_time", "event_time")
        )
        .groupBy(*LEARNER_DAY_KEY)
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            min_by("event_time", "first_seq").alias("first_time"),
            max_by("last_time", "last_seq").alias("last_time"),
            F.sum("day_seconds").alias("day_seconds"),
        )
    )


def extend_day_summaries(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Merge new `summarise_days` output with stored summaries, without rescanning old log rows.

    Adds `old_seconds` (null for a new day) and `in_order`. If `in_order` is false, a new row
    precedes a stored one and only the `seq` range is valid.
    """
    old = col("old")
    old_df = stored_df.select(
        *LEARNER_DAY_KEY, struct(*new_df.columns[2:]).alias("old")
    )
    gap = clock.wrapped_seconds_between(old.last_time, col("first_time"))
    boundary_seconds = clock.active_gap_seconds(gap)
    updates = {
        "first_seq": least(old.first_seq, "first_seq"),
        "last_seq": greatest(old.last_seq, "last_seq"),
        "first_time": coalesce(old.first_time, "first_time"),
        "day_seconds": zeroifnull(old.day_seconds)
        + boundary_seconds
        + col("day_seconds"),
        "old_seconds": old.day_seconds,
        "in_order": old.isNull() | (old.last_seq < col("first_seq")),
    }
    return (
        new_df.join(old_df, list(LEARNER_DAY_KEY), "left")
        .withColumns(updates)
        .drop("old")
    )


def event_gaps(log_df: DataFrame, order: Sequence[str] = CLOCK_ORDER) -> DataFrame:
    """Add the exact `gap_seconds` between timestamped actions, dropping each learner's first."""
    lagged_df = with_lag(
        filter_with_learner_and_time(log_df),
        ["learner_id"],
        order,
        "event_time",
        "previous_time",
    )
    gap = clock.seconds_between(col("previous_time"), col("event_time")).cast("double")
    subsequent_df = lagged_df.filter(col("previous_time").isNotNull())
    return subsequent_df.select(*log_df.columns, gap.alias("gap_seconds"))


def compute_mean_gaps(log_df: DataFrame) -> DataFrame:
    """Compute each learner's mean gap between actions, or null with fewer than two timestamps."""
    timed_actions = count("event_time")
    mean_gap = clock.mean_gap(F.min("event_time"), F.max("event_time"), timed_actions)
    by_learner = filter_with_learner(log_df).groupBy("learner_id")
    return by_learner.agg(
        timed_actions.alias("timed_actions"), mean_gap.alias("mean_gap_seconds")
    )
