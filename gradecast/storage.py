"""Shared storage for intermediate data, and small file utilities for any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gradecast.session import setting

# Without this setting, even a small cached DataFrame is spread over all shuffle partitions.
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gradecast-")
    if (
        current_checkpoint_dir is None
        or urlparse(folder).path.rstrip("/") not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[None]:
    """Lazily persist `rows` to executor disks, and unpersist on exit.

    Unlike a checkpoint, the cache is columnar and is recomputed if an executor is lost.
    """
    with setting(rows.sparkSession, _COALESCE_CACHED, "true"):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/gradecast/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def staging_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Create an empty staging folder, and delete it on exit.

    It is created under the shared folder, or as a hidden subfolder of `inside` if given.
    """
    folder = (
        f"{inside}/.{uuid.uuid4().hex}" if inside else new_work_folder(spark, "staging")
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if it doesn't exist, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such folder or file: {path}")


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the names matching a glob in descending order, so the first few are cheap."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or ()):
        yield status.getPath().getName()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    fs, pending_path = _resolve_hadoop_path(spark, f"{path}.pending")
    with closing(fs.create(pending_path, False)) as stream:
        stream.write(text.encode())
    move(spark, f"{path}.pending", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
