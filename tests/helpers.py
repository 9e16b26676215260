"""Helpers for building test DataFrames and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gradecast.columns import MODEL_INPUTS
from gradecast.operators.frames import create_summary_df
from gradecast.sources.tables import SCHEMAS


def make_log(spark, events, first_seq=1):
    """Build an activity log from (learner, ISO timestamp, label) tuples, numbered in order."""
    rows = [
        (
            seq,
            timestamp and datetime.fromisoformat(timestamp),
            learner,
            "Course",
            "Core",
            label,
        )
        for seq, (learner, timestamp, label) in enumerate(events, start=first_seq)
    ]
    return create_summary_df(spark, rows, SCHEMAS["activity_log"])


def make_modelling_table(spark, features, grades):
    """A modelling table with one learner per line of `inputs`."""
    schema = ", ".join(
        f"{name} bigint" for name in ("learner_id", *MODEL_INPUTS, "grade")
    )
    rows = [
        (learner_id, *map(int, values), int(grade))
        for learner_id, (values, grade) in enumerate(zip(features, grades, strict=True))
    ]
    return create_summary_df(spark, rows, schema)


def run_sql(query, data_dir):
    """Run a DuckDB query on the tables in `data_dir` and return the column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Compare DataFrames or lists of rows as multisets, with a tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    """Return the physical plan as text. After an action on `df`, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def finished_stages(spark):
    """Yield a list that is filled on exit with a metrics dict for each stage run in the block."""
    [path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    stages = []
    listener_bus.waitUntilEmpty()
    with path.open("rb") as event_log:
        event_log.seek(path.stat().st_size)
        yield stages
        listener_bus.waitUntilEmpty()
        for line in event_log:
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"'):
                metrics = json.loads(line)["Stage Info"]["Accumulables"]
                stages.append(
                    {metric.get("Name"): metric.get("Value") for metric in metrics}
                )


def _is_close(a, b, tolerance):
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)


def _sorted_rows(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
