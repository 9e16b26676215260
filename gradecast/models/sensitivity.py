"""Sensitivity analysis: how the predicted grade responds to changes in one or two features.

Grid points are generated from each row and scored in the same stage, so no join is needed. Tree
models score all the grid points of a row at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode_outer,
    sequence,
    when,
)

from gradecast.models.grids import Grid, GridPredictor
from gradecast.models.model import GradeModel
from gradecast.models.scoring import filter_valid_requests
from gradecast.operators.frames import repartition_for_explode


@dataclass(frozen=True)
class Axis:
    """Evenly spaced values of one feature, including both endpoints. Values are not rounded."""

    name: str
    low: float
    high: float
    steps: int = 30

    def step_numbers(self) -> Column:
        return sequence(lit(0), lit(self.steps - 1))

    def value(self, step: Column | int) -> Column | float:
        return self.low + float(self.high - self.low) * step / (self.steps - 1)


DAYS_AXIS = Axis("active_days", 1, 30)
INTERACTIONS_AXIS = Axis("active_interactions", 5, 100)


def predict_surface(
    df: DataFrame, model: GradeModel, x: Axis = DAYS_AXIS, y: Axis = INTERACTIONS_AXIS
) -> DataFrame:
    """Score each row at every grid point. Column `i` indexes `y` and column `j` indexes `x`."""
    if isinstance(model.predictor, GridPredictor) and {x.name, y.name} <= {
        *model.scaling.inputs
    }:
        return _predict_tree_surface(df, model, x, y)
    grid_df = (
        repartition_for_explode(df)
        .withColumn("i", explode(y.step_numbers()))
        .withColumn("j", explode(x.step_numbers()))
        .withColumns({x.name: x.value(col("j")), y.name: y.value(col("i"))})
    )
    return model.predict(grid_df)


def _predict_tree_surface(
    df: DataFrame, model: GradeModel, x: Axis, y: Axis
) -> DataFrame:
    def rank_to_step(axis: Axis, rank: Column) -> Column:
        return rank if axis.low <= axis.high else axis.steps - 1 - rank

    axis_values = {axis.name: [*map(axis.value, range(axis.steps))] for axis in (y, x)}
    df = repartition_for_explode(df).withColumns({x.name: lit(0.0), y.name: lit(0.0)})
    scored_df = model.predictor.predict_grid(
        df, model.scaling, Grid.over(model.scaling, axis_values)
    )
    cell = col("_cell")
    return (
        scored_df.select(
            *df.columns, posexplode_outer("prediction").alias("_cell", "prediction")
        )
        .withColumns(
            {
                "i": rank_to_step(y, (cell / x.steps).cast("int")),
                "j": rank_to_step(x, cell % x.steps),
            }
        )
        .withColumns({x.name: x.value(col("j")), y.name: y.value(col("i"))})
        .drop("_cell")
    )


def predict_request_surfaces(
    requests_df: DataFrame,
    model: GradeModel,
    x: Axis = DAYS_AXIS,
    y: Axis = INTERACTIONS_AXIS,
) -> DataFrame:
    """Return the prediction surface for each valid request, holding its other features fixed."""
    surface_df = predict_surface(filter_valid_requests(requests_df), model, x, y)
    return surface_df.select("request_id", "i", "j", x.name, y.name, "prediction")


def predict_cohort_surface(
    cohort_df: DataFrame,
    model: GradeModel,
    x: Axis = DAYS_AXIS,
    y: Axis = INTERACTIONS_AXIS,
) -> DataFrame:
    """Return the mean, minimum and maximum prediction over all rows at each grid point.

    Rows with identical fixed features share a surface, so it is computed once and weighted by count.
    """
    fixed_features = [
        name for name in model.scaling.inputs if name not in (x.name, y.name)
    ]
    profiles_df = cohort_df.groupBy(*fixed_features).agg(count("*").alias("copies"))
    by_grid_point = predict_surface(profiles_df, model, x, y).groupBy(
        "i", "j", x.name, y.name
    )
    return by_grid_point.agg(
        lit(model.name).alias("model"),
        (F.sum(col("prediction") * col("copies")) / F.sum("copies")).alias(
            "mean_prediction"
        ),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
    )


def predict_learner_curves(
    features_df: DataFrame,
    model: GradeModel,
    axes: Sequence[Axis] = (DAYS_AXIS, INTERACTIONS_AXIS),
) -> DataFrame:
    """Vary one feature at a time for each learner and compare with their baseline prediction."""
    axis_names = lit([axis.name for axis in axes])
    steps_by_axis = map_from_arrays(
        axis_names, array(*(axis.step_numbers() for axis in axes))
    )
    overrides = {
        axis.name: when(col("input_name") == axis.name, axis.value(col("step_no")))
        for axis in axes
    }
    points_df = (
        model.predict(repartition_for_explode(features_df))
        .withColumnRenamed("prediction", "real_prediction")
        .select("*", explode(steps_by_axis).alias("input_name", "steps"))
        .withColumn("step_no", explode("steps"))
        .withColumn("input_value", coalesce(*overrides.values()))
        .withColumns({name: coalesce(value, name) for name, value in overrides.items()})
    )
    change = (col("prediction") - col("real_prediction")).alias("grade_change")
    scored_df = model.predict(points_df)
    return scored_df.select(
        "learner_id", "input_name", "step_no", "input_value", "prediction", change
    )
