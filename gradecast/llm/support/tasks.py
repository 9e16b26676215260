"""Helpers for processing size-bounded batches in Arrow tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 << 20
_ROW_BYTES = 32


class CachedBroadcast:
    """A broadcast value that is deserialized once per Python worker and cached across tasks.

    Unlike a plain broadcast, it also pickles the class, so executors need not install the package.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "unpacked" not in cache:
            cache["unpacked"] = cloudpickle.loads(cache.pop("packed"))
        return cache["unpacked"]


def get_slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges of about `target_bytes` of text each. A single text is never split."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return run_bounds((np.cumsum(row_sizes) - row_sizes) // target_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about `target_bytes` of `text`, regardless of input batch size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for start, end in get_slice_bounds(batch["text"], max(target_bytes // 8, 1)):
            buffer.append(batch[start:end])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the `(start, end)` range of each run of equal consecutive values."""
    return list(pairwise([*np.flatnonzero(run_starts(values)).tolist(), len(values)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def map_tiles(df: DataFrame, func, schema: str) -> DataFrame:
    """Repartition by `tile` and apply `func(table, bounds)` to tables of complete tiles.

    The caller must limit the tile size. Each table holds many tiles, whose row ranges are given by
    `bounds`. With a grouped map, per-group overhead would exceed the work on such small groups.
    """

    def process_tiles(table: pa.Table) -> list[pa.RecordBatch]:
        return func(table, run_bounds(table["tile"].to_numpy())).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            last_tile_start, _ = run_bounds(table["tile"].to_numpy())[-1]
            if last_tile_start:
                yield from process_tiles(table[:last_tile_start])
            pending = table[last_tile_start:].to_batches()
        if pending:
            yield from process_tiles(pa.Table.from_batches(pending))

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
