"""Tree predictions over a two-feature grid, without a separate traversal per grid point.

A tree's prediction is constant over rectangular regions (patches) of the grid. Each row traverses
the tree once, starting as a patch that covers the whole grid and is divided at each split on either
grid feature.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, Self, runtime_checkable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf, struct

from gradecast.models.branches import LEAF, Subtree
from gradecast.models.model import Scaling

# Number of predictions that a task accumulates per chunk.
_CHUNK_CELLS = 250_000


@dataclass(frozen=True)
class Grid:
    """The indices of two features and their ascending values. An empty grid has one cell per row.

    A patch is encoded as a row index followed by a [start, end) index range for each feature.
    """

    inputs: Sequence[int] = ()
    values: Sequence[np.ndarray] = ()

    @classmethod
    def over(cls, scaling: Scaling, values: Mapping[str, Sequence[float]]) -> Self:
        return cls(
            [*map(scaling.inputs.index, values)], [*map(np.sort, values.values())]
        )

    @property
    def cells(self) -> int:
        return math.prod(map(len, self.values))

    @property
    def result_type(self) -> str:
        return "array<double>" if self.inputs else "double"

    def results(self, cells: np.ndarray) -> list:
        """Convert each row's cells to a value of `result_type`."""
        return list(cells if self.inputs else cells[:, 0])

    def whole(self, num_rows: int) -> np.ndarray:
        """Return one patch per row, each covering the entire grid."""
        ranges = [np.tile([0, len(values)], (num_rows, 1)) for values in self.values]
        return np.column_stack([np.arange(num_rows), *ranges]).astype(np.int32)

    def unpack(self, patches: bytes) -> np.ndarray:
        return np.frombuffer(patches, np.int32).reshape(-1, 1 + 2 * len(self.inputs))

    def descend(
        self, subtree: Subtree, points: np.ndarray, patches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split patches until each maps to one leaf, and return them with their leaf indices."""
        if not self.inputs:
            return patches, subtree.leaves(points)
        node_idx = np.zeros(len(points), np.int32)
        point_idx = np.arange(len(points))
        completed = []
        while len(node_idx):
            split_on = subtree.split_on[node_idx]
            threshold = subtree.threshold[node_idx]
            is_split = split_on != LEAF
            completed.append((patches.compress(~is_split, axis=0), node_idx[~is_split]))
            right = is_split & (points[point_idx, split_on] > threshold)
            left = is_split & ~right
            child_patches = np.stack([patches, patches])
            for axis, (feature, values) in enumerate(
                zip(self.inputs, self.values, strict=True)
            ):
                start_col, end_col = 2 * axis + 1, 2 * axis + 2
                to_split = np.flatnonzero(split_on == feature)
                low = patches[to_split, start_col]
                high = patches[to_split, end_col]
                bound = values.searchsorted(threshold[to_split], "right").clip(
                    low, high
                )
                left[to_split], right[to_split] = low < bound, bound < high
                child_patches[0, to_split, end_col] = child_patches[
                    1, to_split, start_col
                ] = bound
            active = np.flatnonzero([left, right])
            side, parent = np.divmod(active, len(node_idx))
            patches = child_patches.reshape(2 * len(node_idx), -1).take(active, axis=0)
            node_idx = subtree.first_child[node_idx[parent]] + side
            point_idx = point_idx[parent]
        leaf_patches, leaves = zip(*completed, strict=True)
        return np.concatenate(leaf_patches), np.concatenate(leaves)

    def paint(self, patches: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Expand patch values to a row-by-cell matrix. Each cell must be in exactly one patch."""
        if not self.inputs:
            return np.bincount(patches[:, 0], values)[:, None]
        (row, top, bottom, left, right), (height, width) = patches.T, map(
            len, self.values
        )
        patch = np.repeat(np.arange(len(patches)), bottom - top)
        scanline = (
            np.arange(len(patch))
            + (row * height + bottom - np.cumsum(bottom - top))[patch]
        )
        patch = patch[np.argsort(scanline * width + left[patch])]
        return np.repeat(values[patch], (right - left)[patch]).reshape(-1, self.cells)


@runtime_checkable
class GridPredictor(Protocol):
    def predict_grid(self, df: DataFrame, scaling: Scaling, grid: Grid) -> DataFrame:
        """Add `prediction`, a row-major array of grid cells (the second feature varies fastest)."""


def sum_over_trees(
    trees: Broadcast, scaling: Scaling, grid: Grid, divisor: int = 1
) -> Column:
    """Sum each row's leaf values over the broadcast trees, in order, and divide by `divisor`."""
    chunk_size = max(_CHUNK_CELLS // grid.cells, 1)

    @pandas_udf(grid.result_type)
    def sum_leaf_values(features: pd.DataFrame) -> pd.Series:
        matrix = features.to_numpy()
        total = np.zeros((len(features), grid.cells))
        for start in range(0, len(matrix), chunk_size):
            points = matrix[start : start + chunk_size]
            root_patches = grid.whole(len(points))
            for tree in map(Subtree._make, trees.value):
                patches, leaves = grid.descend(tree, points, root_patches)
                total[start : start + chunk_size] += grid.paint(
                    patches, tree.value[leaves]
                )
        total /= divisor
        return pd.Series(grid.results(total))

    return sum_leaf_values(struct(*scaling.unscaled()))
