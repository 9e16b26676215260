"""Reports on the faults in the log and the grades that distort or shrink the modelling table."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pandas_udf, to_date, when

from gradecast.columns import LOG_COLUMNS
from gradecast.functions.grades import parse_grade
from gradecast.functions.labels import PLATFORM_LABELS, EventTaxonomy
from gradecast.operators.events import filter_with_learner, filter_with_learner_and_time
from gradecast.operators.ordering import with_running_max


def count_quality_issues_by_day(log: DataFrame) -> DataFrame:
    """Count null learner IDs, null labels, duplicate events and out-of-order rows per day.

    Rows with a null timestamp are grouped under a null date.
    """
    day = to_date("event_time").alias("event_day")
    occurrences = col("count")

    def count_nulls(column: str) -> Column:
        return F.sum(when(col(column).isNull(), occurrences).otherwise(0))

    event_counts = log.groupBy(*(name for name in LOG_COLUMNS if name != "seq")).count()
    daily_counts = event_counts.groupBy(day).agg(
        F.sum(occurrences).alias("row_count"),
        count_nulls("learner_id").alias("null_learner_rows"),
        count_nulls("event_name").alias("null_label_rows"),
        F.sum(occurrences - 1).alias("repeated_rows"),
    )
    out_of_order = (
        with_running_max(
            filter_with_learner_and_time(log),
            ["learner_id"],
            ["seq"],
            "event_time",
            "reached",
        )
        .where(col("reached") > col("event_time"))
        .groupBy(day)
        .agg(count("*").alias("out_of_order_rows"))
    )
    return daily_counts.join(out_of_order, "event_day", "left").fillna(
        0, "out_of_order_rows"
    )


def label_coverage(
    log: DataFrame, taxonomy: EventTaxonomy = PLATFORM_LABELS
) -> DataFrame:
    """Return the category and usage counts of each event label.

    For an unknown label, `near_label` is the known label it matches after normalisation, if any.
    """
    whitespace_pattern = re.compile("[ \t\n\v\f\r\u00a0]+")

    def normalize_label(label: str) -> str:
        normalized = unicodedata.normalize("NFC", label).lower().replace("\u2019", "'")
        return whitespace_pattern.sub(" ", normalized).strip(" ")

    label_lookup = {normalize_label(label): label for label in taxonomy.labels}

    # Spark has no Unicode normalisation. The UDF runs once per distinct label, not per event.
    @pandas_udf("string")
    def match_label(labels: pd.Series) -> pd.Series:
        return labels.map(lambda label: label_lookup.get(normalize_label(label)))

    category = when(taxonomy.is_active(), "active").when(
        taxonomy.is_passive(), "passive"
    )
    return (
        log.where(col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(
            category.otherwise("other").alias("kind"),
            count("*").alias("action_count"),
            count_distinct("learner_id").alias("learner_count"),
        )
        .withColumn(
            "near_label", when(col("kind") == "other", match_label("event_name"))
        )
    )


def learner_coverage(log: DataFrame, raw_grades: DataFrame) -> DataFrame:
    """Report whether each learner in the log or grades can be modelled and, if not, why."""
    event_counts = (
        filter_with_learner(log)
        .groupBy("learner_id")
        .agg(
            count("*").alias("action_count"), count("event_time").alias("timed_actions")
        )
    )
    valid_grade_count = count(parse_grade(col("grade")))
    grade_counts = (
        filter_with_learner(raw_grades)
        .groupBy("learner_id")
        .agg(count("*").alias("grade_rows"), valid_grade_count.alias("usable_grades"))
    )
    has_activity = col("timed_actions") > 0
    has_grade = col("usable_grades") > 0
    outcome = (
        when(has_activity & has_grade, "modelled")
        .when(has_activity, "no_grade")
        .when(has_grade, "no_activity")
        .otherwise("neither")
    )
    return (
        event_counts.join(grade_counts, "learner_id", "full")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def repeated_grades(grades: DataFrame) -> DataFrame:
    """Return learners with multiple valid grades. Each grade becomes a separate modelling row."""
    grade_stats = grades.groupBy("learner_id").agg(
        count("*").alias("grade_rows"),
        count_distinct("grade").alias("distinct_grades"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
    )
    return grade_stats.where(col("grade_rows") > 1)
