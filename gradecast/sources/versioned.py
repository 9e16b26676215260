"""Versioned tables with atomic commits on plain Parquet.

Every write goes to a new `version=N` folder and becomes visible only once its commit marker exists.
A job that fails midway therefore leaves the previous version readable, and nothing is ever
overwritten or deleted. Each path supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from gradecast import storage
from gradecast.operators.joins import matching, skew_join

_PREFIX = "version="
_MARKER = "_committed.json"

# Tiered compaction: this many appends or upserts are merged into one folder, then this many of
# those, and so on. Readers open O(log n) folders, and the initial load is never rewritten.
MERGE_WIDTH = 10


class Version(NamedTuple):
    path: str
    number: int

    @property
    def name(self) -> str:
        return f"{_PREFIX}{self.number:010d}"

    @property
    def folder(self) -> str:
        return f"{self.path}/{self.name}"


def get_latest_commit(spark: SparkSession, path: str) -> tuple[Version, dict] | None:
    """Return the latest committed version under `path` and its metadata, or None if none exists."""
    for version in _list_versions_descending(spark, path):
        marker = storage.read_text(spark, f"{version.folder}/{_MARKER}")
        if marker is not None:
            return version, json.loads(marker)
    return None


def commit(spark: SparkSession, path: str, write: Callable[[Version], dict]) -> None:
    """Call `write` to populate a new version, then commit it with the returned metadata."""
    version = Version(
        path, next(_list_versions_descending(spark, path), Version(path, 0)).number + 1
    )
    metadata = write(version)
    storage.create_text(spark, f"{version.folder}/{_MARKER}", json.dumps(metadata))


def _list_versions_descending(spark: SparkSession, path: str) -> Iterator[Version]:
    for name in storage.list_names_descending(spark, f"{path}/{_PREFIX}*"):
        yield Version(path, int(name.removeprefix(_PREFIX)))


class _TableManifest(NamedTuple):
    """Table metadata stored in the commit marker. Folder paths are relative to the table root."""

    base: Sequence[str] = ()
    # Change folders written after the base, oldest first, each with the number of writes it holds.
    changes: Sequence[tuple[str, int]] = ()
    last_written: str | None = None
    # Upsert key columns; empty if the changes are appends.
    key: Sequence[str] = ()
    # Applied batch ids, as inclusive ranges.
    batches: Sequence[tuple[int, int]] = ()
    schema: dict | None = None

    def has(self, batch: int | None) -> bool:
        return batch is not None and any(
            first <= batch <= last for first, last in self.batches
        )

    def with_batch(self, batch: int | None) -> Self:
        if batch is None:
            return self
        ranges = []
        for first, last in sorted([*map(tuple, self.batches), (batch, batch)]):
            if ranges and ranges[-1][1] + 1 == first:
                first, _ = ranges.pop()
            ranges.append((first, last))
        return self._replace(batches=ranges)


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports replace, append and upsert. Reading needs only the path.

    Incremental writes take an optional `batch` id, such as a micro-batch id or a load number.
    Batches may arrive in any order. Only those already applied are skipped, so reruns are idempotent.

    Each value of `partition_by` gets a folder. Within a partition, rows are clustered and sorted by
    `cluster_by`, so that reads can use Parquet statistics for data skipping.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._contents().base)

    def batches(self) -> set[int]:
        """Return the ids of the batches applied since the table was last replaced."""
        return {
            batch_id
            for first, last in self._contents().batches
            for batch_id in range(first, last + 1)
        }

    def read(self, *only: DataFrame | Column) -> DataFrame:
        """Read the current rows, optionally filtered on key columns by DataFrames or predicates."""
        manifest = self._contents()
        return self._newest(manifest, only).filter(isnull("_removed")).drop("_removed")

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write, which need no merge with older versions."""
        manifest = self._contents()
        df = self._scan(manifest, [manifest.last_written])
        return df.filter(isnull("_removed")).drop("version", "_removed")

    def replace(self, df: DataFrame) -> Self:
        """Replace the table's contents with `df` and reset its batch history."""
        schema = df.schema.jsonValue()
        self._write(
            df, lambda name: _TableManifest([name], last_written=name, schema=schema)
        )
        return self

    def replace_partitions(self, df: DataFrame, batch: int | None = None) -> Self:
        """Replace the partitions present in `df`. Other partitions are neither read nor written."""
        manifest = self._contents()
        if manifest.changes or len(self.partition_by) != 1:
            raise ValueError(
                "This needs one partition column, and no appends or upserts before it"
            )

        def build_manifest(name: str) -> _TableManifest:
            partition_paths = {}
            for folder in [*manifest.base, name]:
                version, _, partition = folder.partition("/")
                listed = storage.list_names_descending(
                    self.spark, f"{self.path}/{version}/*=*"
                )
                partitions = [partition] if partition else listed
                partition_paths |= {part: f"{version}/{part}" for part in partitions}
            base = sorted(partition_paths.values()) or [name]
            schema = df.schema.jsonValue()
            return manifest.with_batch(batch)._replace(
                base=base, last_written=name, schema=schema
            )

        if not manifest.has(batch):
            self._write(df, build_manifest)
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> Self:
        return self._change(df, batch, key=[])

    def upsert(
        self, df: DataFrame, batch: int | None = None, removed: DataFrame | None = None
    ) -> Self:
        """Replace all stored rows for each key in `df`, and delete those for keys in `removed`."""
        if not self.key:
            raise ValueError("An upsert needs the table's key")
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self._change(df, batch, list(self.key))

    def superseded_folders(self) -> list[str]:
        """List version folders that new readers no longer need, for a retention policy to expire."""
        manifest = self._contents()
        live_versions = {
            folder.partition("/")[0]
            for folder in [*manifest.base, *dict(manifest.changes)]
        }
        return [
            version.folder
            for version in _list_versions_descending(self.spark, self.path)
            if version.name not in live_versions
            and version.name < (manifest.last_written or "")
        ]

    def _contents(self) -> _TableManifest:
        latest = get_latest_commit(self.spark, self.path)
        return _TableManifest(**latest[1]) if latest else _TableManifest()

    def _scan(self, manifest: _TableManifest, folders: Sequence[str]) -> DataFrame:
        if not manifest.base:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        schema = schema.add("_removed", "boolean").add("version", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *schema.names
        )

    def _newest(
        self,
        manifest: _TableManifest,
        only: Sequence[DataFrame | Column] = (),
        with_base: bool = True,
    ) -> DataFrame:
        """Return the rows not superseded by a later change, including tombstones."""
        change_folders = list(dict(manifest.changes))
        folders = [*manifest.base, *change_folders] if with_base else change_folders
        df = reduce(matching, only, self._scan(manifest, folders))
        if manifest.key and change_folders:
            changes = reduce(matching, only, self._scan(manifest, change_folders))
            latest_versions = changes.groupBy(*manifest.key).agg(
                F.max("version").alias("_newest")
            )
            df = skew_join(df, latest_versions, manifest.key, "left")
            df = df.filter(col("version") >= coalesce("_newest", "version"))
        return df.drop("version", "_newest")

    def _change(self, df: DataFrame, batch: int | None, key: list[str]) -> Self:
        manifest = self._contents()
        if manifest.changes and list(manifest.key) != key:
            raise ValueError("A table takes either appends, or upserts by one key")

        def build_manifest(name: str) -> _TableManifest:
            updates = (
                {"changes": [*manifest.changes, (name, 1)]}
                if manifest.base
                else {"base": [name]}
            )
            schema = df.drop("_removed").schema.jsonValue()
            return manifest.with_batch(batch)._replace(
                last_written=name, key=key, schema=schema, **updates
            )

        if not manifest.has(batch):
            self._write(df, build_manifest)
            self._merge_changes()
        return self

    def _merge_changes(self) -> None:
        """Compact the latest changes while `MERGE_WIDTH` of them are in the same size tier."""
        manifest = self._contents()
        earlier = manifest.changes[:-MERGE_WIDTH]
        latest = manifest.changes[-MERGE_WIDTH:]
        write_counts = [count for _, count in latest]
        if len(write_counts) == MERGE_WIDTH and write_counts[0] <= write_counts[-1]:
            df = self._newest(manifest._replace(changes=latest), with_base=False)
            df = df.hint("rebalance", *self.partition_by)
            self._write(
                df,
                lambda name: manifest._replace(
                    changes=[*earlier, (name, sum(write_counts))]
                ),
            )
            self._merge_changes()

    def _write(
        self, df: DataFrame, build_manifest: Callable[[str], _TableManifest]
    ) -> None:
        if self.cluster_by:
            layout_cols = [*self.partition_by, *self.cluster_by]
            df = df.hint("rebalance", *layout_cols).sortWithinPartitions(*layout_cols)

        def write(version: Version) -> dict:
            df.write.partitionBy(list(self.partition_by)).parquet(version.folder)
            return build_manifest(version.name)._asdict()

        commit(self.spark, self.path, write)
