"""Ingest directories of CSV exports into tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gradecast.sources.csv_files import CsvFiles
from gradecast.sources.exports import (
    EXPORT_SORT_KEYS,
    read_grade_records,
    read_log_records,
)
from gradecast.sources.versioned import Table


@dataclass(frozen=True)
class LoadedExports:
    """Accepted and quarantined records, stored as two partitions of one table.

    Using one table means exports are parsed once and both partitions stay consistent on failure.
    """

    spark: SparkSession
    path: str

    def accepted(self) -> DataFrame:
        """Return the valid, typed rows with their source `file_id` and `record_no`."""
        return self._read("accepted").drop("reason", "text", "file_name", "status")

    def quarantine(self) -> DataFrame:
        """Return rejected records with their `reason` and raw `text`. Record 0 denotes a file."""
        return self._read("quarantined").select(
            *EXPORT_SORT_KEYS, "reason", "text", "file_name"
        )

    def rejected_files(self) -> DataFrame:
        """Return the files that were rejected entirely, with the `reason` and header `text`."""
        return self.quarantine().filter(col("record_no") == 0).drop("record_no")

    def files(self) -> DataFrame:
        """Return each ingested file's `file_name` and `file_id` without scanning accepted rows."""
        non_accepted = self.table.read().filter(col("status") != "accepted")
        return non_accepted.filter(col("record_no") == 0).select("file_name", "file_id")

    def replace(self, records: DataFrame) -> Self:
        self.table.replace(_with_status(records))
        return self

    def append(self, records: DataFrame, batch: int | None = None) -> Self:
        self.table.append(_with_status(records), batch)
        return self

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, partition_by=["status"])

    def _read(self, status: str) -> DataFrame:
        return self.table.read().filter(col("status") == status)


def load_logs(
    spark: SparkSession,
    folder: str,
    table_path: str,
    time_pattern: str | None = None,
    id_pattern: str | None = None,
) -> LoadedExports:
    """Load a directory of log exports, overwriting any previous load at `table_path`.

    Files are ordered by name, or by the number that `id_pattern` extracts from the name.
    """
    records = read_log_records(CsvFiles.at(spark, folder, id_pattern), time_pattern)
    return LoadedExports(spark, table_path).replace(records)


def load_grades(
    spark: SparkSession, folder: str, table_path: str, id_pattern: str | None = None
) -> LoadedExports:
    """Load a directory of grade exports, overwriting any previous load at `table_path`."""
    records = read_grade_records(CsvFiles.at(spark, folder, id_pattern))
    return LoadedExports(spark, table_path).replace(records)


def _with_status(records: DataFrame) -> DataFrame:
    """Add the `status` partition column and null out `text` and `file_name` on accepted rows.

    Valid headers get their own partition, as filtering them out would parse every record twice.
    """
    is_rejected = col("reason").isNotNull()
    is_header = col("record_no") == 0
    status = (
        when(is_rejected, "quarantined").when(is_header, "header").otherwise("accepted")
    )
    raw_columns = {
        name: when(is_rejected | is_header, col(name)) for name in ("text", "file_name")
    }
    return records.withColumns({**raw_columns, "status": status})
