"""Storage layout for learner-day summaries: partitioned by month and clustered by day.

Late-arriving rows make most batches span many days, so daily partitions would create many small
files on every write. With this layout, reads prune partitions by month and skip the unneeded days
within them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from gradecast.operators.gaps import LEARNER_DAY_KEY
from gradecast.operators.joins import get_distinct_days
from gradecast.sources.versioned import Table


def learner_day_table(spark: SparkSession, path: str) -> Table:
    """Return a table keyed by learner and day. Apply `with_month` to rows before writing them."""
    return Table(
        spark,
        path,
        LEARNER_DAY_KEY,
        partition_by=["event_month"],
        cluster_by=["event_day"],
    )


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("event_month", _truncate_to_month(col("event_day")))


def read_matching_days(table: Table, df: DataFrame) -> DataFrame:
    """Read the stored summaries for the days present in `df`."""
    days = get_distinct_days(df)
    partition_filter = col("event_month").isin(
        [_truncate_to_month(day) for day in days]
    )
    return table.read(partition_filter & col("event_day").isin(days)).drop(
        "event_month"
    )


def _truncate_to_month(day: Column) -> Column:
    return trunc(day, "month")
