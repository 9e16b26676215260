"""Replay stored tables through a streaming job, to backfill its tables or to test restarts.

The rows are split, unmodified, into batches. As each batch lands in an inbox folder, the job
resumes from its checkpoint, processes the available files and stops.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from gradecast import storage
from gradecast.session import run_concurrently
from gradecast.sources.archive import unpack_archive
from gradecast.streaming.exports import LogExportStream
from gradecast.streaming.job import StreamJob, read_parquet_stream

NUM_BATCHES = 3


def split_by_seq_range(
    log: DataFrame, deliveries: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split the log into consecutive `seq` ranges with similar row counts."""
    percentiles = [step / deliveries for step in range(1, deliveries + 1)]
    [(bounds,)] = log.agg(percentile_approx("seq", percentiles, 100)).collect()
    seq = col("seq")
    bound_filters = [seq <= bound for bound in (bounds or [0] * deliveries)[:-1]]
    filter_pairs = pairwise([lit(False), *bound_filters, lit(True)])
    return [
        log.filter(up_to_end & ~before_start)
        for before_start, up_to_end in filter_pairs
    ]


def split_by_hash(
    df: DataFrame, key: Column, deliveries: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into batches by a hash of `key`."""
    bucket = pmod(xxhash64(key), deliveries)
    return [df.filter(bucket == batch_index) for batch_index in range(deliveries)]


def replay(job: StreamJob, *sources: list[DataFrame]) -> DataFrame:
    """Run a new job on one list of batches per input stream, and return its final result."""
    spark = job.spark
    with storage.staging_folder(spark) as staging:
        inboxes = [f"{staging}/inbox-{index}" for index in range(len(sources))]
        streams = [
            _stage_batches(*source) for source in zip(sources, inboxes, strict=True)
        ]
        for batch_index in range(len(sources[0])):
            for inbox in inboxes:
                storage.move(
                    spark, f"{inbox}-waiting/{batch_index}", f"{inbox}/{batch_index}"
                )
            job.start(*streams).awaitTermination()
    return job.result()


def replay_archive(deliveries: list[DataFrame], folder: str) -> DataFrame:
    """Replay archived log exports through a new job in `folder`, and return its final result."""
    spark = deliveries[0].sparkSession
    with storage.staging_folder(spark) as inbox:
        job = LogExportStream(spark, folder, inbox)
        for archive in deliveries:
            unpack_archive(archive, inbox)
            job.run()
        job.quarantine_empty_files()
    return job.result()


def _stage_batches(deliveries: list[DataFrame], inbox: str) -> DataFrame:
    """Stage the batches in a sibling folder of `inbox`, and return a stream that reads `inbox`.

    The files within a batch are unordered, so they must be processed in a single micro-batch.
    """
    spark = deliveries[0].sparkSession
    writes = [
        partial(batch_df.write.parquet, f"{inbox}-waiting/{batch_index}")
        for batch_index, batch_df in enumerate(deliveries)
    ]
    run_concurrently(spark, writes)
    storage.make_folder(spark, inbox)
    return read_parquet_stream(spark, inbox, deliveries[0].schema, batch_bytes=None)
