"""Streaming ingestion of log exports from a landing folder."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from gradecast.jobs.ingest import LoadedExports
from gradecast.session import setting
from gradecast.sources.csv_files import CsvFiles
from gradecast.sources.exports import read_log_records
from gradecast.sources.listing import extract_file_ids, list_files
from gradecast.storage import checkpoint
from gradecast.streaming.job import MAX_FILE_AGE_OPTIONS, StreamJob

# Matches the last number in a file name. A dash is a minus sign only at the start of the name.
LAST_NUMBER_PATTERN = r"(^-\d+|\d+)\D*$"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Also limits the number of paths that a batch collects to the driver.
FILES_PER_BATCH = 20_000

_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_FILE_OPEN_COST_CONF = ("spark.sql.files.openCostInBytes", "64k")


@contextmanager
def _tune_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and scan many small files per task.

    By default Spark lists each file in its own task and adds a 4 MB open cost per file when
    planning scans. Every task reports to the driver, so many small exports would overload it.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    with setting(spark, _LISTING_PARALLELISM_CONF_KEY, parallelism), setting(
        spark, *_FILE_OPEN_COST_CONF
    ):
        yield


class LogExportStream(StreamJob):
    """Ingests each CSV file in `inbox` exactly once, using the same rules as the batch load.

    Files must appear atomically, for example by a rename, and may arrive in any order. `id_pattern`
    extracts the id from each file name. Files with a missing or duplicate id are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        time_pattern: str | None = None,
        id_pattern: str | None = None,
    ):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.time_pattern = time_pattern
        self.id_pattern = id_pattern or LAST_NUMBER_PATTERN
        self.loaded = LoadedExports(spark, f"{folder}/log")
        self.output = self.loaded.table

    def watch(self) -> DataFrame:
        """Return the job's input stream: the path and size of each new file."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        options = {
            "pathGlobFilter": "*.csv",
            "maxFilesPerTrigger": FILES_PER_BATCH,
            **MAX_FILE_AGE_OPTIONS,
        }
        return reader.options(**options).load(self.inbox).select("path", "length")

    def run(self, interval: str | None = None) -> None:
        """Stream from the inbox with small-file tuning, and block until the query terminates."""
        with _tune_for_small_files(self.spark):
            self.start(self.watch(), interval=interval).awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        file_name = substring_index("path", "/", -1).alias("file_name")
        self._load(
            paths, batch_df.select(file_name, col("length").alias("size")), batch_id
        )

    def quarantine_empty_files(self) -> None:
        """Quarantine zero-byte files, which the streaming source skips. Call this between runs."""
        with _tune_for_small_files(self.spark):
            empty_files = checkpoint(
                list_files(self.spark, self.inbox).filter(col("size") == 0)
            )
        if self.output.exists():
            empty_files = empty_files.join(
                self.loaded.files(), "file_name", "left_anti"
            )
        self._load([], empty_files)

    def result(self) -> DataFrame:
        return self.loaded.accepted()

    def _load(
        self, paths: list[str], new_files: DataFrame, batch_id: int | None = None
    ) -> None:
        loaded_files = self.loaded.files() if self.output.exists() else None
        files = CsvFiles(
            paths,
            checkpoint(extract_file_ids(new_files, self.id_pattern, loaded_files)),
        )
        self.loaded.append(read_log_records(files, self.time_pattern), batch_id)
