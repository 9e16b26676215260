"""Bootstrap samples for a forest's nodes, packed into bundles of many points per row.

A forest has one point per tree and training row. Storing, shuffling and sorting a row for each
would cost more than growing the trees. A bundle is a serialized matrix of points from one node,
with columns for the features, the bootstrap count and the sum of the sampled grades.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

_BUNDLE_SCHEMA = "tree int, node bigint, bundle binary"
_HISTOGRAM_SCHEMA = "tree int, node bigint, split_on int, level double, points bigint, draws double, total double"


def pack(matrix: np.ndarray) -> bytes:
    """Serialize a matrix using the smallest lossless dtype, prefixed with its type code."""
    with np.errstate(invalid="ignore", over="ignore"):
        for type_code in "Bhfd":
            if np.array_equal(downcast := matrix.astype(type_code), matrix):
                break
    return type_code.encode() + downcast.tobytes()


def unpack(buffers: Iterable[bytes], num_columns: int) -> np.ndarray:
    """Deserialize packed matrices and concatenate their rows as float64."""
    arrays = [np.frombuffer(buffer[1:], chr(buffer[0])) for buffer in buffers]
    return np.concatenate(arrays, dtype=float).reshape(-1, num_columns)


def bundle(points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Pack root-node points into one bundle per tree and partition, which must fit in memory."""
    columns = [*feature_cols, "draws", "total"]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            matrix = np.column_stack([table[name].to_numpy() for name in columns])
            groups = table.select(["tree"]).to_pandas().groupby("tree").indices
            packed = [pack(matrix[indices]) for indices in groups.values()]
            tree_ids = pa.array(list(groups), pa.int32())
            yield pa.record_batch(
                {"tree": tree_ids, "node": [1] * len(groups), "bundle": packed}
            )

    return points.select("tree", *columns).mapInArrow(pack_partition, _BUNDLE_SCHEMA)


def compute_histograms(bundles: DataFrame, num_features: int) -> DataFrame:
    """Aggregate `points`, `draws` and `total` per bundle, feature and feature value (`level`)."""

    def iter_histograms(
        tree: int, node: int, packed: bytes
    ) -> Iterator[list[np.ndarray]]:
        *features, weights, totals = unpack([packed], num_features + 2).T.copy()
        for split_on, values in enumerate(features):
            codes, levels = pd.factorize(values, use_na_sentinel=False)
            keys = (np.full(len(levels), key) for key in (tree, node, split_on))
            yield [
                *keys,
                levels,
                *(np.bincount(codes, stat) for stat in (None, weights, totals)),
            ]

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hists = (
                h
                for row in batch.itertuples(index=False)
                for h in iter_histograms(*row)
            )
            yield pd.DataFrame(
                dict(enumerate(map(np.concatenate, zip(*hists, strict=True))))
            )

    return bundles.select("tree", "node", "bundle").mapInPandas(
        aggregate_batches, _HISTOGRAM_SCHEMA
    )


def split_bundles(grouped_bundles: GroupedData, num_features: int) -> DataFrame:
    """Merge each group's bundles and split the points into one bundle per child node.

    Input rows must include their node's split. `node_points` is the child's point count across all
    of its bundles.
    """

    def split_group(group: pd.DataFrame) -> pd.DataFrame:
        split = next(group.itertuples())
        matrix = unpack(group["bundle"], num_features + 2)
        goes_right = matrix[:, split.split_on] > split.threshold
        sides = (matrix[~goes_right], split.left_points), (
            matrix[goes_right],
            split.right_points,
        )
        return pd.DataFrame(
            (split.tree, child, pack(child_matrix), node_points)
            for child, (child_matrix, node_points) in enumerate(sides, 2 * split.node)
            if len(child_matrix)
        )

    return grouped_bundles.applyInPandas(
        split_group, f"{_BUNDLE_SCHEMA}, node_points bigint"
    )
