"""A random forest of fully grown regression trees, stored as a DataFrame of subtrees.

The forest has about one node per tree and training row, so it grows with the data. MLlib keeps its
forest in one process and ships it to the tasks at every level, which takes about a minute for just
a few thousand rows. This implementation follows PLANET (Panda et al., 2009): large nodes are split
with aggregations and joins, and each node that is small enough is shuffled to a task that grows
its subtree. Each subtree is stored as one row, so no task has to sort individual nodes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import ClassVar, Self

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lead,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gradecast.models import bundles
from gradecast.models.branches import LEAF, Subtree, grow_subtree, split_gain, tie_break
from gradecast.models.grids import Grid, sum_over_trees
from gradecast.models.model import Scaling
from gradecast.models.training import TrainingSet
from gradecast.operators.frames import repartition_by_row_count, union_all
from gradecast.operators.joins import broadcast_if_few, skew_join
from gradecast.storage import checkpoint

# Maximum number of distinct points that one task uses to grow a subtree, or predicts at once.
TASK_POINTS = 200_000
# Spark sorts and aggregates a task's rows in memory, so the task count scales with the row count.
TASK_ROWS = 500_000
# Points per block. A block is routed to the subtrees as a batch, and one task sums its leaf values.
BLOCK_POINTS = 10_000
BLOCK_CELLS = 100_000
# A forest of up to this many nodes (about 100 MB) is broadcast. A larger one is joined.
BROADCAST_NODES = 5_000_000

# `branch` is the root of the single-task subtree containing the node; null above those subtrees.
_NODES = "tree int, branch bigint, node bigint, split_on tinyint, threshold double, value double"
# One row per subtree, with its nodes serialized by `Subtree.pack`.
_BRANCHES = "tree int, branch bigint, inputs binary, thresholds binary, means binary"
# The `patches` of one block that are routed to a subtree, and their `points`, as serialized arrays.
_VISITS = (
    "tree int, branch bigint, block bigint, visitors int, patches binary, points binary"
)

# The number of times a row appears in a bootstrap sample is Poisson distributed with mean 1.
_POISSON_CDF = list(accumulate(1 / math.e / math.factorial(k) for k in range(12)))


@dataclass(frozen=True)
class Forest:
    """Predicts the mean over the trees. `top` has one row per node in the first `top_levels` levels."""

    kind: ClassVar[str] = "random_forest"

    top: DataFrame
    branches: DataFrame
    node_count: int
    top_levels: int

    def predict(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        return self.predict_grid(df, scaling, Grid())

    def predict_grid(self, df: DataFrame, scaling: Scaling, grid: Grid) -> DataFrame:
        if self.node_count > BROADCAST_NODES:
            return self._predict_by_join(df, scaling.unscaled(), grid)
        trees = self._shared_trees
        return df.withColumn(
            "prediction", sum_over_trees(trees, scaling, grid, len(trees.value))
        )

    def save(self, folder: str) -> dict:
        self.top.write.parquet(f"{folder}/top")
        self.branches.write.parquet(f"{folder}/branches")
        return {
            "node_count": self.node_count,
            "top_levels": self.top_levels,
            "packed": True,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> Self:
        """Load a forest saved either as packed subtrees or with one row per node."""
        if saved.get("packed"):
            top_df = spark.read.schema(_NODES).parquet(f"{folder}/top")
            subtrees_df = spark.read.schema(_BRANCHES).parquet(f"{folder}/branches")
        else:
            nodes_df = spark.read.schema(_NODES).parquet(f"{folder}/nodes")
            top_df = nodes_df.where("branch IS NULL OR node = 1")
            subtrees_df = _pack_subtrees(nodes_df, saved["node_count"])
        return cls(top_df, subtrees_df, saved["node_count"], saved["top_levels"])

    @cached_property
    def _shared_trees(self) -> Broadcast:
        """Broadcast the trees as tuples of arrays, which executors can load without this package."""
        subtrees = {tree_id: {} for tree_id in self._tops}
        for tree_id, root_id, *packed in (
            self.branches.toArrow().to_pandas().itertuples(index=False)
        ):
            _, node_ids = self._tops[tree_id]
            subtrees[tree_id][node_ids.searchsorted(root_id)] = Subtree.unpack(*packed)
        trees = [
            Subtree(*top).graft(subtrees.pop(tree_id))
            for tree_id, (top, _) in self._tops.items()
        ]
        return self.top.sparkSession.sparkContext.broadcast([*map(tuple, trees)])

    @cached_property
    def _shared_tops(self) -> Broadcast:
        return self.top.sparkSession.sparkContext.broadcast(self._tops)

    @cached_property
    def _tops(self) -> dict[int, tuple[tuple, np.ndarray]]:
        """Return each tree's top levels and their node ids, with a placeholder leaf per subtree.

        Apart from the root, there is one split for each node with more than `TASK_POINTS` points.
        """
        top_trees = {}
        for tree_id, nodes_pdf in self.top.toArrow().to_pandas().groupby("tree"):
            splits_pdf = nodes_pdf[nodes_pdf["split_on"] != LEAF].set_index("node")
            node_ids = np.sort(
                np.concatenate([[1], 2 * splits_pdf.index, 2 * splits_pdf.index + 1])
            )
            top_pdf = splits_pdf.reindex(node_ids, fill_value=LEAF).reset_index()
            top_trees[tree_id] = tuple(Subtree.of(top_pdf)), node_ids
        return top_trees

    def _predict_by_join(
        self, df: DataFrame, features: Sequence[Column], grid: Grid
    ) -> DataFrame:
        """Predict by routing each distinct point to one subtree per tree and joining with it."""
        feature_cols = [f"_input_{index}" for index in range(len(features))]
        features_df = df.withColumns(dict(zip(feature_cols, features, strict=True)))
        points_df = checkpoint(features_df.select(*feature_cols).distinct())
        point_count = points_df.count()
        top_trees = self._shared_tops
        block_count = (
            max(point_count // BLOCK_POINTS, point_count * grid.cells // BLOCK_CELLS)
            + 1
        )
        points_df = points_df.withColumn(
            "block", pmod(xxhash64(*feature_cols), block_count)
        )
        # A tree splits a grid into far fewer patches than the grid has cells.
        estimated_patches = point_count * len(top_trees.value) * math.isqrt(grid.cells)

        def group_by_block(df: DataFrame) -> GroupedData:
            return repartition_by_row_count(
                df, TASK_ROWS, estimated_patches, "block"
            ).groupBy("block")

        def average_predictions(
            block_pdf: pd.DataFrame, values_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            total = np.zeros((len(block_pdf), grid.cells))
            for _, tree_pdf in values_pdf.groupby("tree"):
                patches = b"".join(tree_pdf["patches"])
                leaf_values = b"".join(tree_pdf["value"])
                total += grid.paint(grid.unpack(patches), np.frombuffer(leaf_values))
            means = grid.results(total / len(top_trees.value))
            return (
                block_pdf[feature_cols]
                .sort_values(feature_cols)
                .assign(prediction=means)
            )

        routed_df = checkpoint(
            _route_blocks_to_subtrees(
                group_by_block(points_df), top_trees, feature_cols, grid
            )
        )
        leaf_values = _lookup_leaf_values(
            routed_df, self.branches, max(estimated_patches, self.node_count), grid
        )
        blocks = group_by_block(points_df.toDF(*points_df.columns)).cogroup(
            group_by_block(leaf_values)
        )
        schema = (
            "".join(f"{name} double, " for name in feature_cols)
            + f"prediction {grid.result_type}"
        )
        return skew_join(
            features_df, blocks.applyInPandas(average_predictions, schema), feature_cols
        ).drop(*feature_cols)


def fit_forest(training: TrainingSet, trees: int = 100, max_depth: int = 30) -> Forest:
    """Fit each tree on its own bootstrap sample, trying every feature and threshold at each node."""
    width = len(training.inputs)
    sample_count = training.train_count * trees
    pending_df = checkpoint(
        bundles.bundle(_draw_bootstrap_samples(training, trees), training.inputs)
    )
    split_dfs, small_node_dfs = [], []
    while True:
        splits_df = checkpoint(_find_best_splits(pending_df, width, max_depth))
        split_dfs.append(splits_df)
        internal_df = splits_df.where(col("split_on") != LEAF)
        children_df = checkpoint(_move_to_children(pending_df, internal_df, width))
        small_node_dfs.append(children_df.where(col("node_points") <= TASK_POINTS))
        if internal_df.where(
            greatest("left_points", "right_points") > TASK_POINTS
        ).isEmpty():
            break
        pending_df = children_df.where(col("node_points") > TASK_POINTS)

    points_df = repartition_by_row_count(
        union_all(small_node_dfs), TASK_ROWS, sample_count, "tree", "node"
    )
    subtree_root = when(col("split_on") == LEAF, col("node"))
    top_df = (
        union_all(split_dfs)
        .withColumn("branch", subtree_root)
        .to(StructType.fromDDL(_NODES))
    )
    top_split_count, top_leaf_count = top_df.agg(
        count_if(isnull("branch")), count("branch")
    ).first()
    subtrees_df = _grow_subtrees(points_df, width, max_depth)
    if top_leaf_count:
        subtrees_df = subtrees_df.unionByName(_pack_subtrees(top_df, top_leaf_count))
    subtrees_df = checkpoint(subtrees_df)
    [subtree_node_count] = subtrees_df.agg(zeroifnull(F.sum(length("inputs")))).first()
    return Forest(
        top_df, subtrees_df, top_split_count + subtree_node_count, len(split_dfs)
    )


def _move_to_children(
    points_df: DataFrame, splits_df: DataFrame, width: int
) -> DataFrame:
    """Assign bundled points to child nodes, in batches of up to about `TASK_POINTS` points."""
    node_size = col("left_points") + col("right_points")
    [point_count] = splits_df.agg(zeroifnull(F.sum(node_size))).first()
    salt = pmod(xxhash64("bundle"), ceil(node_size / TASK_POINTS))
    salted_df = points_df.join(
        broadcast_if_few(splits_df), ["tree", "node"]
    ).withColumn("lot", salt)
    group_keys = ["tree", "node", "lot"]
    return bundles.split_bundles(
        repartition_by_row_count(
            salted_df, TASK_ROWS, point_count, *group_keys
        ).groupBy(*group_keys),
        width,
    )


def _draw_bootstrap_samples(training: TrainingSet, trees: int) -> DataFrame:
    """Return the draw count and the sum of sampled grades for each tree and distinct point.

    Identical points are co-located before being replicated per tree, so the aggregation needs no
    shuffle. A point with too many rows for one task is salted into buckets, which no split can
    separate.
    """
    train_df = training.train_rows()
    feature_cols = list(training.inputs)
    salt_counts_df = train_df.groupBy(*feature_cols).agg(
        ceil(count("*") * trees / TASK_ROWS).alias("lots")
    )
    salt = zeroifnull(col("shuffle_rank") % col("lots"))
    train_df = skew_join(
        train_df, salt_counts_df.where("lots > 1"), feature_cols, "left"
    ).withColumn("lot", salt)
    tree_id = explode(lit(list(range(trees))))
    uniform_draw = (
        pmod(xxhash64(lit(training.seed), "tree", "shuffle_rank"), 2**32) / 2**32
    )
    draw_count = sum(
        (col("chance") > cdf_value).cast("double") for cdf_value in _POISSON_CDF
    )
    return (
        repartition_by_row_count(
            train_df, TASK_ROWS, training.train_count * trees, *feature_cols, "lot"
        )
        .select("*", tree_id.alias("tree"))
        .withColumn("chance", uniform_draw)
        .where(col("chance") > _POISSON_CDF[0])
        .withColumn("draws", draw_count)
        .groupBy("tree", *feature_cols, "lot")
        .agg(
            F.sum("draws").alias("draws"),
            F.sum(col("draws") * col("grade")).alias("total"),
        )
        .drop("lot")
    )


def _find_best_splits(points_df: DataFrame, width: int, max_depth: int) -> DataFrame:
    """Return one row per node with its best split, computed from per-feature histograms.

    Features are counts and a histogram has one row per distinct value, so window partitions stay small.
    """
    sum_cols = ("points", "draws", "total")
    histogram_df = (
        bundles.compute_histograms(points_df, width)
        .groupBy("tree", "node", "split_on", "level")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    cumulative_window = Window.partitionBy("tree", "node", "split_on").orderBy("level")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates_df = histogram_df.select(
        "tree",
        "node",
        "split_on",
        ((col("level") + lead("level").over(cumulative_window)) / 2).alias("threshold"),
        *(
            F.sum(name).over(cumulative_window).alias(f"left_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(name) for name in sum_cols),
    )
    can_split = col("threshold").isNotNull() & (col("node") < 2**max_depth)
    gain = split_gain(col("left_draws"), col("left_total"), col("draws"), col("total"))
    candidate = struct(
        when(can_split, gain).otherwise(0.0).alias("gain"),
        tie_break(col("tree"), col("node"), col("split_on")).alias("tie_break"),
        "split_on",
        "threshold",
        (col("total") / col("draws")).alias("value"),
        "left_points",
        (col("points") - col("left_points")).alias("right_points"),
    )
    best_df = candidates_df.groupBy("tree", "node").agg(F.max(candidate).alias("best"))
    split_on = when(col("gain") > 0, col("split_on")).otherwise(LEAF)
    return best_df.select("tree", "node", "best.*").withColumn("split_on", split_on)


def _grow_subtrees(points_df: DataFrame, width: int, max_depth: int) -> DataFrame:
    """Grow the subtree under each remaining node. Each group has at most `TASK_POINTS` points."""

    def fit_subtree(key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        (tree_id, root_id), samples = key, bundles.unpack(
            group_pdf["bundle"], width + 2
        )
        samples = samples[np.lexsort(samples.T[::-1])]
        nodes = grow_subtree(
            root_id, samples[:, :width], *samples[:, width:].T, max_depth, tree_id
        )
        return pd.DataFrame([(*key, *Subtree.of(nodes).pack())])

    return points_df.groupBy("tree", "node").applyInPandas(fit_subtree, _BRANCHES)


def _pack_subtrees(nodes_df: DataFrame, estimated_rows: int) -> DataFrame:
    """Serialize node rows into one row per subtree."""

    def pack_subtree(key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *Subtree.of(group_pdf).pack())])

    subtree_nodes_df = repartition_by_row_count(
        nodes_df.dropna(subset="branch"), TASK_ROWS, estimated_rows, "tree", "branch"
    )
    return subtree_nodes_df.groupBy("tree", "branch").applyInPandas(
        pack_subtree, _BRANCHES
    )


def _route_blocks_to_subtrees(
    blocks: GroupedData, top_trees: Broadcast, feature_cols: list[str], grid: Grid
) -> DataFrame:
    """Return one row per block and subtree it reaches. One row per point would cost far more."""

    def route_block(
        key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        points = pd.concat(batches)[feature_cols].sort_values(feature_cols).to_numpy()
        for tree_id, (arrays, node_ids) in top_trees.value.items():
            patches, leaves = grid.descend(
                Subtree(*arrays), points, grid.whole(len(points))
            )
            routed_rows = []
            for leaf in np.unique(leaves):
                leaf_patches = patches[leaves == leaf]
                packed = leaf_patches.tobytes(), bundles.pack(
                    points[leaf_patches[:, 0]]
                )
                routed_rows.append(
                    (tree_id, node_ids[leaf], *key, len(leaf_patches), *packed)
                )
            yield pd.DataFrame(routed_rows)

    return blocks.applyInPandas(route_block, _VISITS)


def _lookup_leaf_values(
    routed_df: DataFrame, subtrees_df: DataFrame, estimated_rows: int, grid: Grid
) -> DataFrame:
    """Return the routed `patches` with their leaf `value`. Hot subtrees are replicated to reduce skew."""

    def traverse_subtree(
        routed_pdf: pd.DataFrame, subtree_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        subtree = Subtree.unpack(
            *subtree_pdf[["inputs", "thresholds", "means"]].iloc[0]
        )
        results = []
        for row in routed_pdf.itertuples():
            points = bundles.unpack([row.points], 1).reshape(row.visitors, -1)
            patches, leaves = grid.descend(subtree, points, grid.unpack(row.patches))
            packed = patches.tobytes(), subtree.value[leaves].tobytes()
            results.append((row.tree, row.block, *packed))
        return pd.DataFrame(results)

    def group_by_replica(df: DataFrame, replica_id: Column) -> GroupedData:
        salted_df = df.join(replica_counts_df, join_keys).withColumn("copy", replica_id)
        return repartition_by_row_count(
            salted_df, TASK_ROWS, estimated_rows, *join_keys, "copy"
        ).groupBy(*join_keys, "copy")

    join_keys = ["tree", "branch"]
    replica_count = ceil(F.sum("visitors") / TASK_POINTS).alias("copies")
    replica_counts_df = broadcast_if_few(
        checkpoint(routed_df.groupBy(*join_keys).agg(replica_count))
    )
    routed_groups = group_by_replica(routed_df, col("block") % col("copies"))
    subtree_groups = group_by_replica(
        subtrees_df, explode(sequence(lit(0), col("copies") - 1))
    )
    schema = "tree int, block bigint, patches binary, value binary"
    return routed_groups.cogroup(subtree_groups).applyInPandas(traverse_subtree, schema)
