"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of values such as coefficients or scores. NaN becomes null."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        field.name: pa.array([row[index] for row in rows], field.type, from_pandas=True)
        for index, field in enumerate(to_arrow_schema(struct_type))
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition across the whole cluster before a step that multiplies the row count.

    Spark sizes tasks by their input, so a large explode would otherwise run in only a few tasks.
    """
    return df.repartition(_get_parallelism(df.sparkSession))


def repartition_by_row_count(
    df: DataFrame, rows_per_task: int, expected_rows: int, *keys: str
) -> DataFrame:
    """Repartition by `keys`, targeting at most roughly `rows_per_task` rows per partition."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(-(-expected_rows // rows_per_task), cores), *keys)


def repartition_by_day(df: DataFrame, day_column: str = "event_day") -> DataFrame:
    """Range-partition for writing by day: each task gets few days, and large days span tasks."""
    return df.repartitionByRange(
        _get_parallelism(df.sparkSession), day_column, "learner_id"
    )


def _get_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
