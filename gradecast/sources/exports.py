"""Parse and validate the records in the platform's log and grade exports.

No records are dropped here. Each gets a rejection `reason`, which is null if the record is valid.
When an entire file is rejected, the reason is also set on its header row (`record_no` 0).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    exists,
    isnotnull,
    least,
    size,
    when,
)

from gradecast.functions.clock import parse_time
from gradecast.functions.grades import parse_grade
from gradecast.sources.csv_files import CsvFiles, parse_field, read_records

# Mappings from export header names to the library's column names.
LOG_COLUMN_MAPPING = {
    "heure": "event_time",
    "pseudo": "learner_id",
    "contexte": "context",
    "composant": "component",
    "evenement": "event_name",
}
REQUIRED_LOG_COLUMNS = ("heure", "pseudo", "evenement")
GRADE_COLUMN_MAPPING = {"pseudo": "learner_id", "note": "grade"}

# Reasons for rejecting a record in an otherwise valid file.
LOG_REJECT_REASONS = ("too_many_fields", "unreadable_time")
GRADE_REJECT_REASONS = ("too_many_fields", "missing_value", "unreadable_grade")

# Sort keys that put exported actions in log order.
EXPORT_SORT_KEYS = ("file_id", "record_no")
_SOURCE_COLUMNS = ("text", "file_name")


def read_log_records(files: CsvFiles, time_pattern: str | None = None) -> DataFrame:
    """Read and validate log records, allowing missing timestamps but rejecting unparseable ones."""
    records = read_records(files, list(LOG_COLUMN_MAPPING)).withColumnsRenamed(
        LOG_COLUMN_MAPPING
    )
    raw_time = col("event_time")
    time_cols = {
        "has_time": raw_time.isNotNull(),
        "event_time": parse_time(raw_time, time_pattern),
    }
    records = records.withColumns(time_cols)
    is_unparseable = col("has_time") & col("event_time").isNull()
    reason = _check_record_layout(REQUIRED_LOG_COLUMNS).when(
        is_unparseable, "unreadable_time"
    )
    return records.select(
        *EXPORT_SORT_KEYS,
        *LOG_COLUMN_MAPPING.values(),
        reason.alias("reason"),
        *_SOURCE_COLUMNS,
    )


def read_grade_records(files: CsvFiles) -> DataFrame:
    """Read and validate grade records, rejecting any with a null, even in an unused column."""
    records = read_records(files, list(GRADE_COLUMN_MAPPING)).withColumnsRenamed(
        GRADE_COLUMN_MAPPING
    )
    records = records.withColumn("grade", parse_grade(col("grade")))
    has_null_field = exists("fields", lambda field: parse_field(field).isNull())
    reason = (
        _check_record_layout(list(GRADE_COLUMN_MAPPING))
        .when(has_null_field | (size("fields") < col("header_width")), "missing_value")
        .when(col("grade").isNull(), "unreadable_grade")
    )
    return records.select(
        *EXPORT_SORT_KEYS,
        *GRADE_COLUMN_MAPPING.values(),
        reason.alias("reason"),
        *_SOURCE_COLUMNS,
    )


def build_file_report(records: DataFrame, reject_reasons: Sequence[str]) -> DataFrame:
    """Report each file's header validity and record counts: total, accepted and per reason."""
    is_record = col("record_no") > 0
    reason = col("reason")
    return records.groupBy("file_id").agg(
        bool_or(~is_record & reason.isNull()).alias("header_ok"),
        count_if(is_record).alias("record_count"),
        *(
            count_if(reason == reason_code).alias(reason_code)
            for reason_code in reject_reasons
        ),
        count_if(is_record & reason.isNull()).alias("accepted"),
    )


def _check_record_layout(required_columns: Sequence[str]) -> Column:
    """Build the initial `when` branches of `reason`, which are shared by all export types."""
    has_missing_column = (
        least(*(col("positions")[name] for name in required_columns)) < 0
    )
    return (
        when(isnotnull("name_fault"), col("name_fault"))
        .when(col("text").isNull(), "empty_file")
        .when(has_missing_column, "missing_column")
        .when(col("record_no") == 0, None)
        .when(size("fields") > col("header_width"), "too_many_fields")
    )
