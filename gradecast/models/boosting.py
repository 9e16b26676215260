"""Gradient-boosted regression trees with squared error loss, initialized with the mean grade."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, lit, rint

from gradecast.models.branches import LEAF, Subtree
from gradecast.models.grids import Grid, sum_over_trees
from gradecast.models.model import Scaling
from gradecast.models.training import TrainingSet
from gradecast.operators.frames import create_summary_df
from gradecast.storage import staging_folder


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted GBT model. Its size is bounded by tree depth, regardless of training set size."""

    kind: ClassVar[str] = "boosted_trees"

    fitted: GBTRegressionModel

    def predict(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        features = array_to_vector(array(*scaling.unscaled(), lit(0.0).alias("decoy")))
        return self.fitted.transform(df.withColumn("features", features)).drop(
            "features"
        )

    def predict_grid(self, df: DataFrame, scaling: Scaling, grid: Grid) -> DataFrame:
        return df.withColumn(
            "prediction", sum_over_trees(self._shared_trees, scaling, grid)
        )

    def save(self, folder: str) -> dict:
        self.fitted.save(f"{folder}/trees")
        return {}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> Self:
        return cls(GBTRegressionModel.load(f"{folder}/trees"))

    @cached_property
    def _shared_trees(self) -> Broadcast:
        """Broadcast the weighted trees as arrays. PySpark exposes nodes only via a saved model."""
        spark = SparkSession.active()
        weights = self.fitted.treeWeights
        trees = [{} for _ in weights]
        with staging_folder(spark) as folder:
            self.save(folder)
            for row in spark.read.parquet(f"{folder}/trees/data").collect():
                trees[row.treeID][row.nodeData.id] = row.nodeData
        return spark.sparkContext.broadcast(
            [tuple(subtree) for subtree in map(_to_subtree, trees, weights)]
        )


def _to_subtree(nodes: dict[int, Row], weight: float) -> Subtree:
    """Convert a saved tree, collapsing each `decoy` split to the 0 branch that all real rows take."""
    records, stack = [], [(1, nodes[0])]
    while stack:
        node_id, node = stack.pop()
        split_values = node.split.leftCategoriesOrThreshold
        if node.leftChild < 0:
            records.append((node_id, LEAF, 0.0, weight * node.prediction))
        elif node.split.numCategories > 0:
            stack.append(
                (
                    node_id,
                    nodes[node.leftChild if 0 in split_values else node.rightChild],
                )
            )
        else:
            records.append((node_id, node.split.featureIndex, split_values[0], 0.0))
            stack += enumerate(
                [nodes[node.leftChild], nodes[node.rightChild]], 2 * node_id
            )
    return Subtree.of(
        pd.DataFrame(records, columns=["node", "split_on", "threshold", "value"])
    )


def fit_boosted_trees(
    training: TrainingSet,
    trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    max_bins: int = 256,
) -> BoostedTrees:
    """Starting from the mean grade, fit each tree to the residuals and scale it by `learning_rate`.

    Under squared error, rows with identical features are equivalent to one weighted row with their
    mean grade. Each feature has at most `max_bins` candidate thresholds. On large tables MLlib
    derives them from sample quantiles; the trees are still fitted on all rows.
    """
    profiles_df = training.profiles().withColumn("decoy", lit(0.0))
    train_df = training.arrange(
        profiles_df.unionByName(_build_synthetic_rows(training, max_depth))
    )
    train_df = train_df.withColumn(
        "features", array_to_vector(array(*training.inputs, "decoy"))
    )
    vector_metadata = _build_vector_metadata(
        len(training.inputs), categories=max_depth + 1
    )
    estimator = GBTRegressor(
        labelCol="mean_grade",
        weightCol="copies",
        lossType="squared",
        maxIter=1 + trees,
        maxDepth=max_depth,
        # MLlib fits each tree to the gradient, which is twice the residual.
        stepSize=learning_rate / 2,
        maxBins=max_bins,
        checkpointInterval=5,
        seed=training.seed,
    )
    return BoostedTrees(
        estimator.fit(train_df.withMetadata("features", vector_metadata))
    )


def _build_synthetic_rows(training: TrainingSet, max_depth: int) -> DataFrame:
    """Build synthetic outliers that force MLlib's first tree to predict the mean grade.

    MLlib applies no shrinkage to its first tree, which overfits and adds about 7% to the test
    error. Each outlier is extreme enough that this tree uses one level to isolate it. All real rows
    then fall into a single leaf, and the outliers have no residual left to affect later trees.
    """
    train_stats = training.train()
    # Round to integers so that sums of grades stay exact.
    mean, outlier_offset = np.rint(
        [train_stats.mean[-1], 100 * (np.sqrt(train_stats.scatter[-1, -1]) + 1)]
    )
    rows = [
        (level, 1.0, mean + outlier_offset * 4**level)
        for level in range(1, max_depth + 1)
    ]
    schema = "decoy double, copies double, mean_grade double"
    synthetic_df = create_summary_df(training.rows.sparkSession, rows, schema)
    feature_centres = zip(training.inputs, training.scaling.centres, strict=True)
    return synthetic_df.withColumns(
        {name: rint(lit(value)) for name, value in feature_centres}
    )


def _build_vector_metadata(n_numeric: int, categories: int) -> dict:
    """Mark `decoy` as categorical: MLlib's numeric threshold sampling could miss synthetic rows."""
    attributes = {
        "numeric": [{"idx": index} for index in range(n_numeric)],
        "nominal": [{"idx": n_numeric, "num_vals": categories}],
    }
    return {"ml_attr": {"num_attrs": n_numeric + 1, "attrs": attributes}}
