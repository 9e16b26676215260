"""Predefined queries over a directory of platform tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write output
use a new directory under `spark.checkpoint.dir`; use `gradecast.jobs` and `gradecast.streaming`
to choose the paths. Constants ending in `_SQL` are independent reference implementations in DuckDB
SQL over the same tables, and the tests compare their results with Spark's.
"""

__all__ = [
    "activity",
    "audits",
    "estimates",
    "files",
    "fitting",
    "incremental",
    "modelling",
    "predictions",
    "streams",
]
