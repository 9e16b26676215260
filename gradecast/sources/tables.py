"""Read the platform's stored tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.columns import MODEL_INPUTS

_LOG_SCHEMA = (
    "seq bigint, event_time timestamp_ntz, learner_id bigint, "
    "context string, component string, event_name string"
)
_ARCHIVE_SCHEMA = "file_id bigint, file_name string, content string"
_INPUT_FIELDS = ", ".join(f"{name} double" for name in MODEL_INPUTS)
_COEFFICIENT_FIELDS = ", ".join(
    f"{name}_{suffix} double"
    for name in MODEL_INPUTS
    for suffix in ("mean", "scale", "weight")
)

SCHEMAS = {
    "activity_log": _LOG_SCHEMA,
    "activity_log_delta": _LOG_SCHEMA,
    "raw_grades": "learner_id bigint, grade string",
    "grade_updates": "update_id bigint, learner_id bigint, grade string",
    "course_roster": "learner_id bigint, course_id bigint",
    "log_files": _ARCHIVE_SCHEMA,
    "grade_files": _ARCHIVE_SCHEMA,
    "scoring_requests": f"request_id bigint, {_INPUT_FIELDS}",
    "saved_models": f"model_id bigint, model_name string, intercept double, {_COEFFICIENT_FIELDS}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
