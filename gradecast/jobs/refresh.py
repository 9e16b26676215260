"""Incrementally refresh tables from a new delivery (batch) of log rows or grade corrections.

A refresh merges the delivery into stored aggregates and writes only the affected learners and days.
Deliveries may arrive out of order. Every write is tagged with the delivery number, so jobs are
idempotent: rerunning a completed or interrupted job skips committed writes. `create` rebuilds a
derived table from scratch.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from gradecast.columns import LOG_COLUMNS, MODEL_INPUTS
from gradecast.functions.labels import PLATFORM_LABELS
from gradecast.models.model import GradeModel
from gradecast.operators.events import filter_with_learner, filter_with_learner_and_time
from gradecast.operators.features import (
    features_from_partial_aggregates,
    merge_partial_aggregates,
    aggregate_actions,
)
from gradecast.operators.frames import repartition_by_day
from gradecast.operators.gaps import (
    CLOCK_ORDER,
    LEARNER_DAY_KEY,
    extend_day_summaries,
    daily_time,
    summarise_days,
)
from gradecast.operators.grades import clean_grades, get_latest_updates
from gradecast.operators.joins import (
    broadcast_if_few,
    build_range_filter,
    build_day_filter,
)
from gradecast.session import run_concurrently
from gradecast.sources.learner_days import (
    learner_day_table,
    read_matching_days,
    with_month,
)
from gradecast.sources.versioned import Table
from gradecast.storage import checkpoint

_LEARNER_KEY = ["learner_id"]
_LEARNER_DAY_KEY = list(LEARNER_DAY_KEY)


@dataclass(frozen=True)
class Delivery:
    """A batch of new rows and the full log after merging them. Delivery numbers start at 1."""

    number: int
    new_rows: DataFrame
    merged_log: DataFrame

    @classmethod
    def of(cls, number: int, incoming: DataFrame, log: DataFrame) -> Self:
        """Build a delivery by deduplicating the incoming rows against the existing log."""
        new_rows = checkpoint(get_new_records(incoming, log))
        return cls(number, new_rows, log.unionByName(new_rows))

    def touched_learners(self) -> DataFrame:
        learners = filter_with_learner(self.new_rows).select(*_LEARNER_KEY).distinct()
        return broadcast_if_few(checkpoint(learners))


def get_new_records(incoming: DataFrame, log: DataFrame) -> DataFrame:
    """Deduplicate the incoming rows by `seq` and return those not already in the log.

    Only the `seq` ranges covering incoming rows are compared, so the Parquet scan skips the rest.
    """
    existing_keys = log.filter(
        build_range_filter(incoming, "seq", "seq", "seq")
    ).select("seq")
    return incoming.dropDuplicates(["seq"]).join(existing_keys, "seq", "left_anti")


class ActivityLogStore:
    """The activity log table. Each row is tagged with its `delivery`, 0 for the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def create(self, log: DataFrame) -> None:
        """Write the initial load. Like any delivery, it can be replayed but not modified."""
        if self.table.exists():
            self.merge(0, log)
        else:
            self.table.append(log.withColumn("delivery", lit(0)), 0)

    def merge(self, number: int, incoming: DataFrame) -> Delivery:
        """Append the new rows and return the delivery for refreshing downstream tables.

        Those tables apply each delivery number once, so reusing a number with new rows is an error.
        """
        new_rows = get_new_records(incoming, self.table.read())
        if number in self.table.batches() and not new_rows.isEmpty():
            raise ValueError(
                f"Delivery {number} had other rows before; give these a new number"
            )
        merged = self.table.append(
            new_rows.withColumn("delivery", lit(number)), number
        ).read()
        inserted = merged.filter(col("delivery") == number)
        return Delivery(
            number, inserted.select(*LOG_COLUMNS), merged.select(*LOG_COLUMNS)
        )


class FeatureStore:
    """The feature table and the state needed to refresh it incrementally.

    `tallies` holds partial aggregates and `days` holds learner-day summaries. Each feature row
    records the deliveries that inserted and last updated it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = Table(spark, f"{base_dir}/features", key=_LEARNER_KEY)
        self.tallies = Table(spark, f"{base_dir}/tallies", key=_LEARNER_KEY)
        self.days = learner_day_table(spark, f"{base_dir}/days")

    def create(self, log: DataFrame) -> None:
        day_summaries = checkpoint(summarise_days(log))
        deltas = self._gains(log, day_summaries.withColumn("old_seconds", lit(None)))

        def write_features() -> None:
            aggregates = self.tallies.replace(merge_partial_aggregates(deltas)).read()
            audit_columns = {"inserted_by": lit(0), "changed_by": lit(0)}
            self.table.replace(
                features_from_partial_aggregates(aggregates).withColumns(audit_columns)
            )

        tasks = [write_features, lambda: self.days.replace(with_month(day_summaries))]
        run_concurrently(log.sparkSession, tasks)

    def refresh(self, delivery: Delivery) -> DataFrame:
        """Apply a delivery and return all feature rows with their `change_kind`."""
        if _is_delivery_pending(delivery, first=self.table, last=self.days):
            self._apply(delivery)
        change_kind = (
            when(col("inserted_by") == delivery.number, "inserted")
            .when(col("changed_by") == delivery.number, "updated")
            .otherwise("unchanged")
        )
        features = self.table.read().withColumn("change_kind", change_kind)
        return features.drop("inserted_by", "changed_by")

    def _apply(self, delivery: Delivery) -> None:
        delivery_number = lit(delivery.number)
        affected_keys = delivery.touched_learners()
        day_summaries = self._touched_days(delivery)
        deltas = self._gains(delivery.new_rows, day_summaries)
        aggregates = checkpoint(
            merge_partial_aggregates(
                deltas.unionByName(self.tallies.read(affected_keys))
            )
        )
        features = (
            features_from_partial_aggregates(aggregates)
            .join(
                self.table.read(affected_keys).select(*_LEARNER_KEY, "inserted_by"),
                _LEARNER_KEY,
                "left",
            )
            .withColumns(
                {
                    "inserted_by": coalesce("inserted_by", delivery_number),
                    "changed_by": delivery_number,
                }
            )
        )
        self.table.upsert(features, delivery.number)
        self.tallies.upsert(aggregates, delivery.number)
        self.days.upsert(with_month(day_summaries.drop("old_seconds")), delivery.number)

    def _touched_days(self, delivery: Delivery) -> DataFrame:
        """Return updated day summaries, rescanning the log only for days with out-of-order rows."""
        new_summaries = checkpoint(summarise_days(delivery.new_rows))
        merged = checkpoint(
            extend_day_summaries(
                new_summaries, read_matching_days(self.days, new_summaries)
            )
        )
        in_order = merged.filter("in_order").drop("in_order")
        out_of_order = merged.filter("NOT in_order")
        if out_of_order.isEmpty():
            return in_order
        events = delivery.merged_log.filter(
            build_range_filter(out_of_order, "seq", "first_seq", "last_seq")
        )
        recomputed = summarise_days(
            events, only=broadcast_if_few(out_of_order.select(*_LEARNER_DAY_KEY))
        )
        old_totals = out_of_order.select(*_LEARNER_DAY_KEY, "old_seconds")
        return in_order.unionByName(
            checkpoint(recomputed.join(old_totals, _LEARNER_DAY_KEY))
        )

    @staticmethod
    def _gains(events: DataFrame, day_summaries: DataFrame) -> DataFrame:
        """Return partial aggregates for the new events, plus their `seconds` and `days` deltas."""
        time_deltas = day_summaries.select(
            *_LEARNER_KEY,
            (col("day_seconds") - zeroifnull("old_seconds")).alias("seconds"),
            isnull("old_seconds").cast("bigint").alias("days"),
        )
        return aggregate_actions(events).unionByName(
            time_deltas, allowMissingColumns=True
        )


class DailyTimeStore:
    """Time spent per learner and day, with a change log for each delivery.

    Time is computed in event-time order, and the table is partitioned by day. `stretches` indexes
    each day's `seq` ranges, so a backfill rescans only those ranges.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = Table(spark, f"{base_dir}/days", partition_by=["event_day"])
        self.changes = Table(spark, f"{base_dir}/changes")
        self.stretches = Table(spark, f"{base_dir}/stretches")

    def create(self, log: DataFrame) -> None:
        self.table.replace(repartition_by_day(daily_time(log, CLOCK_ORDER)))
        self.stretches.replace(self._stretches_of(log))
        self.changes.replace(self.table.read().limit(0))

    def backfill(self, delivery: Delivery) -> DataFrame:
        """Overwrite the day partitions that have new or changed values, and return the changes."""
        if _is_delivery_pending(delivery, first=self.stretches, last=self.table):
            self.stretches.append(
                self._stretches_of(delivery.new_rows), delivery.number
            )
            changes = _save_changes(
                self.changes, delivery, self._find_changes(delivery)
            )
            unchanged = self.table.read(build_day_filter(changes)).join(
                changes, _LEARNER_DAY_KEY, "left_anti"
            )
            merged = unchanged.unionByName(changes.drop("old_seconds"))
            self.table.replace_partitions(repartition_by_day(merged), delivery.number)
        return _read_changes(self.changes, delivery)

    def _find_changes(self, delivery: Delivery) -> DataFrame:
        event_day = to_date("event_time").alias("event_day")
        affected_keys = checkpoint(
            filter_with_learner_and_time(delivery.new_rows)
            .select(*_LEARNER_KEY, event_day)
            .distinct()
        )
        day_filter = build_day_filter(affected_keys)
        seq_ranges = self.stretches.read(day_filter)
        events = delivery.merged_log.filter(
            build_range_filter(seq_ranges, "seq", "first_seq", "last_seq")
        )
        existing = self.table.read(day_filter).withColumnRenamed(
            "day_seconds", "old_seconds"
        )
        return (
            daily_time(events, CLOCK_ORDER, only=broadcast_if_few(affected_keys))
            .join(existing, _LEARNER_DAY_KEY, "left")
            .filter(~col("day_seconds").eqNullSafe(col("old_seconds")))
            .select(*_LEARNER_DAY_KEY, "old_seconds", "day_seconds")
        )

    @staticmethod
    def _stretches_of(events: DataFrame) -> DataFrame:
        by_day = filter_with_learner_and_time(events).groupBy(
            to_date("event_time").alias("event_day")
        )
        return by_day.agg(
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
        )


class PredictionStore:
    """Model inputs and predicted grade per learner, with a change log for each delivery.

    `activity` holds the incremental state: event counts and distinct active dates. The date array
    is bounded by the number of calendar days.
    """

    _COUNTS = MODEL_INPUTS[1:]

    def __init__(self, spark: SparkSession, base_dir: str, model: GradeModel):
        self.table = Table(spark, f"{base_dir}/predictions", key=_LEARNER_KEY)
        self.activity = Table(spark, f"{base_dir}/activity", key=_LEARNER_KEY)
        self.changes = Table(spark, f"{base_dir}/changes")
        self.model = model

    def create(self, log: DataFrame) -> None:
        activity = self.activity.replace(self._activity_in(log)).read()
        self.changes.replace(
            self.table.replace(self._predict(activity)).read().limit(0)
        )

    def rescore(self, delivery: Delivery) -> DataFrame:
        """Rescore learners whose inputs changed, and return their old and new predictions."""
        if _is_delivery_pending(delivery, first=self.changes, last=self.activity):
            self._apply(delivery)
        new_prediction = col("prediction").alias("new_prediction")
        return _read_changes(self.changes, delivery).select(
            *_LEARNER_KEY, "old_prediction", new_prediction
        )

    def _apply(self, delivery: Delivery) -> None:
        inputs = array(*MODEL_INPUTS)
        affected_keys = delivery.touched_learners()
        dates = array_distinct(flatten(collect_list("dates"))).alias("dates")
        activity = checkpoint(
            self._activity_in(delivery.new_rows)
            .unionByName(self.activity.read(affected_keys))
            .groupBy(*_LEARNER_KEY)
            .agg(dates, *(F.sum(name).alias(name) for name in self._COUNTS))
        )
        existing = self.table.read(affected_keys).select(
            *_LEARNER_KEY,
            inputs.alias("old_inputs"),
            col("prediction").alias("old_prediction"),
        )
        rescored = self._predict(activity).join(existing, _LEARNER_KEY, "left")
        changed = rescored.filter(~inputs.eqNullSafe(col("old_inputs"))).drop(
            "old_inputs"
        )
        changes = _save_changes(self.changes, delivery, changed)
        self.table.upsert(changes.drop("old_prediction"), delivery.number)
        self.activity.upsert(activity, delivery.number)

    def _activity_in(self, events: DataFrame) -> DataFrame:
        dates = collect_set(to_date("event_time"))
        counts = PLATFORM_LABELS.counts()
        by_learner = filter_with_learner(events).groupBy(*_LEARNER_KEY)
        return by_learner.agg(
            dates.alias("dates"), *(counts[name] for name in self._COUNTS)
        )

    def _predict(self, activity: DataFrame) -> DataFrame:
        active_days = array_size("dates").cast("bigint").alias("active_days")
        inputs = activity.select(*_LEARNER_KEY, active_days, *self._COUNTS)
        return self.model.predict(inputs.filter(col("active_days") > 0))


class GradeStore:
    """The cleaned grades table. Corrected rows record the `update_id` of the applied correction."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=_LEARNER_KEY)

    def create(self, raw_grades: DataFrame) -> None:
        grades = clean_grades(raw_grades).withColumn(
            "update_id", lit(None).cast("bigint")
        )
        self.table.replace(grades)

    def correct(self, updates: DataFrame) -> DataFrame:
        """Upsert each learner's latest valid update, replacing their grades, and return the table.

        Updates older than the one already applied are ignored, so they can arrive out of order.
        """
        corrected = self.table.read().filter(col("update_id").isNotNull())
        applied_ids = corrected.select(
            *_LEARNER_KEY, col("update_id").alias("applied_id")
        )
        pending_updates = (
            get_latest_updates(updates)
            .join(applied_ids, _LEARNER_KEY, "left")
            .filter(col("applied_id").isNull() | (col("update_id") > col("applied_id")))
            .select(*_LEARNER_KEY, "grade", "update_id")
        )
        return self.table.upsert(pending_updates).read()


def _is_delivery_pending(delivery: Delivery, first: Table, last: Table) -> bool:
    """Check whether a delivery is pending, given the `first` and `last` tables a job writes.

    Aggregates are cumulative, so this raises if another delivery is only partially applied.
    """
    completed = last.batches()
    if incomplete := first.batches() - completed - {delivery.number}:
        raise RuntimeError(
            f"Delivery {min(incomplete)} stopped midway; run it again first"
        )
    return delivery.number not in completed


def _save_changes(
    change_log: Table, delivery: Delivery, changes: DataFrame
) -> DataFrame:
    """Append a delivery's changes to the change log and return the stored rows.

    A rerun returns the original changes, computed before any of them were applied.
    """
    change_log.append(
        changes.withColumn("delivery", lit(delivery.number)), delivery.number
    )
    return _read_changes(change_log, delivery)


def _read_changes(change_log: Table, delivery: Delivery) -> DataFrame:
    return change_log.read().filter(col("delivery") == delivery.number).drop("delivery")
