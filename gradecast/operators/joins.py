"""Join and filter helpers, including joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, shiftright, to_date

from gradecast.functions.clock import date_literal

BROADCAST_ROWS = 500_000


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Count a narrow, checkpointed DataFrame and add a broadcast hint if it is small enough.

    Spark has no size statistics for a checkpoint, and would shuffle the large side of the join
    before finding out that it can broadcast.
    """
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe equi-join whose hot keys adaptive query execution (AQE) can split.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated by the join key needs no shuffle, so a plain join sends all rows of a hot key to one
    task. Null-safe equality uses a different partitioning, which forces a shuffle on both sides.
    Spark still broadcasts a side that turns out to be small.
    """
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def matching(rows: DataFrame, only: DataFrame | Column | None) -> DataFrame:
    """Filter by `only`, if given: a predicate, or a DataFrame to semi-join on all its columns."""
    if only is None:
        return rows
    if isinstance(only, Column):
        return rows.filter(only)
    return skew_join(rows, only, only.columns, "left_semi")


def get_distinct_days(rows: DataFrame) -> list[Column]:
    """Collect the distinct `event_day` values as literals. Dates have low cardinality."""
    return [
        date_literal(row.event_day)
        for row in rows.select("event_day").distinct().collect()
    ]


def build_day_filter(rows: DataFrame) -> Column:
    """Build an `event_day` filter for the days in `rows`. Unlike a join, it allows pruning."""
    return col("event_day").isin(get_distinct_days(rows))


def build_start_day_filter(rows: DataFrame, column: str) -> Column:
    """Build a file-skipping predicate: `column` is on or after its earliest date in `rows`."""
    [(first_day,)] = rows.agg(to_date(F.min(column))).collect()
    return col(column) >= date_literal(first_day).cast("timestamp_ntz")


def build_range_filter(
    rows: DataFrame, column: str, first: str, last: str, max_ranges: int = 64
) -> Column:
    """Build a predicate on `column` that covers every [`first`, `last`] interval in `rows`.

    Intervals are merged into at most `max_ranges` ranges, so a scan can skip the files between a
    few outliers and the bulk of the data.
    """
    [(min_start, max_start)] = rows.agg(F.min(first), F.max(first)).collect()
    if min_start is None:
        return lit(False)
    bucket = shiftright(
        first, ((max_start - min_start) // (max_ranges - 1)).bit_length()
    )
    bounds = rows.groupBy(bucket).agg(F.min(first), F.max(last)).collect()
    predicates = (
        f"{column} >= {low} AND {column} <= {high}" for _, low, high in bounds
    )
    return expr(" OR ".join(predicates))
