"""Common base for streaming jobs: folder layout, checkpointing and exactly-once writes.

No job sets a watermark, because late actions must never be dropped. Spark may replay a micro-batch
after a failure. Every table write carries the batch id, so tables that have already committed the
batch skip it and the others apply it.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradecast.sources.versioned import Table
from gradecast.storage import checkpoint

# By default the file source ignores files modified more than a week before the newest one.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
BATCH_BYTES = 8 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Return a stream of the Parquet files moved into `inbox`, including those in subfolders.

    A backlog is processed `batch_bytes` at a time, oldest files first, which limits reprocessing
    after a failure. With None, a batch includes all available files.
    """
    rate_limit = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **MAX_FILE_AGE_OPTIONS
    )
    return reader.options(**rate_limit).parquet(inbox)


class StreamJob(ABC):
    """A streaming job that maintains `output`. Its checkpoint and tables are stored in `folder`."""

    output: Table
    # Whether `transform` aggregates in Spark's state store, so that a batch holds the updated keys.
    stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With no `interval` (e.g. "1 minute"), stop when caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.foreachBatch(self._run_batch)
            .outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""
        return self.output.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    def table(self, name: str, *key: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", key, partition_by)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, materialising it first if the job is stateful.

        The state store advances only when a batch is read, which a skipped write wouldn't do.
        """
        self.apply_batch(checkpoint(batch_df) if self.stateful else batch_df, batch_id)
