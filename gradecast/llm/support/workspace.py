"""Checkpoint intermediate tables to shared storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradecast.session import setting
from gradecast.storage import staging_folder

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# With full texts in each row, the default Arrow batch size puts workers under memory pressure.
SMALL_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to Parquet and cleans up its shuffle files.

    The tables are deleted on exit, so any DataFrame used afterwards needs a separate checkpoint.
    Within the context, Arrow batches are kept small enough for rows that contain full texts.
    """
    with staging_folder(spark) as folder, setting(spark, *SMALL_ARROW_BATCH_CONF):

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint
