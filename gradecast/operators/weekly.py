"""Point-in-time model inputs per learner as of the end of each week (Monday to Sunday)."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lead, to_date, zeroifnull

from gradecast.columns import MODEL_INPUTS
from gradecast.functions import clock
from gradecast.functions.labels import PLATFORM_LABELS, EventTaxonomy
from gradecast.operators.events import filter_with_learner_and_time
from gradecast.operators.joins import skew_join
from gradecast.storage import checkpoint


@dataclass(frozen=True)
class WeeklyHistory:
    """Weekly increments to each learner's model inputs, and the `weeks` with any activity."""

    increments: DataFrame
    weeks: list[date]

    @classmethod
    def of(cls, log: DataFrame, taxonomy: EventTaxonomy = PLATFORM_LABELS) -> Self:
        day = to_date("event_time")
        increments = checkpoint(
            filter_with_learner_and_time(log)
            .groupBy("learner_id", clock.week_start(day).alias("week_start"))
            .agg(
                clock.count_distinct_days(day).alias("active_days"),
                *taxonomy.counts().values(),
            )
            .select("learner_id", "week_start", *MODEL_INPUTS)
        )
        week_rows = increments.select("week_start").distinct().collect()
        return cls(increments, sorted(row.week_start for row in week_rows))

    def inputs(self) -> DataFrame:
        """Return cumulative weekly inputs from each learner's first event, including idle weeks."""
        return self._accumulate(self.increments)

    def rewind(self, df: DataFrame) -> DataFrame:
        """Join each row to its learner's inputs as of every week, 0 before their first event."""
        first_week = clock.date_literal(min(self.weeks, default=None)).alias(
            "week_start"
        )
        first_week_padding = df.select("learner_id", first_week)
        padded = (
            self.increments.unionByName(first_week_padding, allowMissingColumns=True)
            .groupBy("learner_id", "week_start")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in MODEL_INPUTS))
        )
        return skew_join(
            df.drop(*MODEL_INPUTS), self._accumulate(padded), ["learner_id"]
        )

    def _accumulate(self, increments: DataFrame) -> DataFrame:
        """Compute running totals per learner and forward-fill them across inactive weeks."""
        learner_window = Window.partitionBy("learner_id").orderBy("week_start")
        totals = increments.select(
            "learner_id",
            col("week_start").alias("since"),
            lead("week_start").over(learner_window).alias("until"),
            *(F.sum(name).over(learner_window).alias(name) for name in MODEL_INPUTS),
        )
        valid_from = col("since")
        valid_to = col("until")
        weeks = array(*map(clock.date_literal, self.weeks)).cast("array<date>")
        valid_weeks = F.filter(
            weeks,
            lambda week: (week >= valid_from) & (valid_to.isNull() | (week < valid_to)),
        )
        return totals.select(
            "learner_id", explode(valid_weeks).alias("week_start"), *MODEL_INPUTS
        )
