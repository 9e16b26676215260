"""Pack small per-word records into compressed blobs, which are far cheaper to shuffle than rows."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

from gradecast.llm.support.tasks import run_bounds

RECORDS_PER_BUCKET = 1_000_000
PACKED_BUCKET_SCHEMA = "bucket long, tag long, parcel binary"


def get_bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count targeting `RECORDS_PER_BUCKET`, at least one per shuffle partition."""
    return max(
        -(-n_records // RECORDS_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def pack(records: np.ndarray) -> bytes:
    """Transpose records into byte planes (all first bytes, then all second, etc.) and compress."""
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), level=1)


def unpack(blob: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8)
    records = planes.reshape(np.dtype(dtype).itemsize, -1).T
    return records.flatten().view(dtype)


def unpack_records(blobs: Iterable[pa.Scalar], dtype) -> np.ndarray:
    unpacked = (unpack(blob.as_py(), dtype) for blob in blobs)
    return np.concatenate([np.empty(0, dtype), *unpacked])


def pack_by_bucket(
    records: np.ndarray, keys: np.ndarray, n_buckets: int, tag: int = 0
) -> pa.RecordBatch:
    """Range-partition records by uniformly distributed 64-bit `keys` into one blob per bucket."""
    bucket_ids = ((keys >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, records = bucket_ids[order], records.take(order)
    bounds = run_bounds(bucket_ids)
    return pa.record_batch(
        {
            "bucket": pa.array(
                [int(bucket_ids[start]) for start, _ in bounds], pa.int64()
            ),
            "tag": np.full(len(bounds), tag, np.int64),
            "parcel": pa.array(
                [pack(records[start:end]) for start, end in bounds], pa.binary()
            ),
        }
    )
