"""Task-local training and prediction for a single subtree of a regression tree.

Node IDs use binary heap numbering: the root is 1 and the children of node n are 2n and 2n + 1. A
point goes to the right child if its feature at index `split_on` exceeds the node's `threshold`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

# Sentinel `split_on` value for leaf nodes.
LEAF = -1

_PRIME = 2**31 - 1

_Pair = Sequence[np.ndarray]


def split_gain(left_weight, left_total, weight, total):
    """Return the reduction in squared error from a split. Accepts NumPy arrays or Spark columns."""
    right_weight = weight - left_weight
    mean_diff = left_total / left_weight - (total - left_total) / right_weight
    return mean_diff * mean_diff * left_weight * right_weight / weight


def tie_break(tree, node, split_on):
    """Return a pseudo-random priority for choosing among features with equal gain (highest wins).

    Accepts NumPy arrays or Spark columns, so local and distributed training pick the same split.
    Ties within a single feature are resolved in favor of the highest threshold.
    """
    state = ((node * 1_009 + tree) * 1_009 + split_on) % _PRIME
    for _ in range(3):
        state = (state * state + 48_271) % _PRIME
    return state


def grow_subtree(
    root: int,
    points: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    max_depth: int,
    tree: int,
) -> pd.DataFrame:
    """Grow a subtree level by level from `root` until no split has gain, and return its nodes.

    `weights` holds each point's bootstrap count and `totals` the sum of its sampled grades. The
    result is independent of point order. `tree` seeds `tie_break`.
    """
    features = np.ascontiguousarray(points.T)
    levels = []
    histograms = [_Histograms(values) for values in features]
    nodes = np.array([root])
    node_idx = np.zeros(len(points), int)
    rows = np.arange(len(points))
    while len(rows):
        sums = np.bincount(node_idx, weights), np.bincount(node_idx, totals)
        offsets = [node_sum.cumsum() - node_sum for node_sum in sums]
        splits = np.array(
            [hist.best_cuts((weights, totals), sums, offsets) for hist in histograms]
        )
        split_on = _select_split_features(splits[:, 0], nodes, tree)
        split_on[nodes >= 2**max_depth] = LEAF
        _, lower, upper = splits[split_on, :, np.arange(len(nodes))].T
        levels.append((nodes, split_on, (lower + upper) / 2, sums[1] / sums[0]))

        is_split = split_on != LEAF
        active = slice(None) if is_split.all() else np.flatnonzero(is_split[node_idx])
        node_idx, rows, weights, totals = (
            node_idx[active],
            rows[active],
            weights[active],
            totals[active],
        )
        side = (
            features.take(split_on[node_idx] * len(points) + rows) > lower[node_idx]
        ).astype(int)
        node_idx, nonempty, children = _split_groups(node_idx, side, len(nodes))
        nodes = np.concatenate([2 * nodes, 2 * nodes + 1])[nonempty]
        for hist in histograms:
            hist.descend(active, side, children.reshape(2, -1))
    columns = map(np.concatenate, zip(*levels, strict=True))
    return pd.DataFrame(
        dict(zip(["node", "split_on", "threshold", "value"], columns, strict=True))
    )


class _Histograms:
    """Histograms of one feature for all nodes in a level, concatenated for a vectorized scan.

    Each bin has a `node` and a `value`, and `bin_of` maps points to bins. Splitting keeps each
    node's bins contiguous and ascending, so the values are sorted only once, at the root.
    """

    def __init__(self, values: np.ndarray):
        self.value, self.bin_of = np.unique(values, return_inverse=True)
        self.node = np.zeros(len(self.value), int)

    def best_cuts(
        self, point_stats: _Pair, sums: _Pair, offsets: _Pair
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best gain and the feature values on either side of that split.

        Ties go to the highest threshold. Each argument is a (weights, totals) pair: per point,
        per node, and summed over all preceding nodes, respectively.
        """
        splits = np.flatnonzero(self.node[:-1] == self.node[1:])
        node = self.node[splits]
        left_sums = (
            np.bincount(self.bin_of, stat).cumsum()[splits] - offset[node]
            for stat, offset in zip(point_stats, offsets, strict=True)
        )
        gain = split_gain(*left_sums, *(node_sum[node] for node_sum in sums))
        best_gain = np.zeros(len(sums[0]))
        best_split = np.zeros(len(sums[0]), int)
        np.maximum.at(best_gain, node, gain)
        np.maximum.at(best_split, node, splits * (gain == best_gain[node]))
        return (
            best_gain,
            self.value[best_split],
            self.value.take(best_split + 1, mode="clip"),
        )

    def descend(
        self, active: np.ndarray | slice, side: np.ndarray, children: np.ndarray
    ) -> None:
        """Advance to the next level. `children[side, node]` is the child's index in that level."""
        self.bin_of, nonempty, _ = _split_groups(
            self.bin_of[active], side, len(self.node)
        )
        self.node = children.take(self.node, axis=1).ravel()[nonempty]
        self.value = np.concatenate([self.value, self.value])[nonempty]


def _split_groups(
    group: np.ndarray, side: np.ndarray, num_groups: int
) -> tuple[np.ndarray, ...]:
    """Split each group in two, ordering all left children first and dropping empty children.

    Return each point's new group, the indices of the non-empty children and each child's new index.
    """
    child = group + side * num_groups
    has_points = np.zeros(2 * num_groups, bool)
    has_points[child] = True
    nonempty = np.flatnonzero(has_points)
    new_idx = np.zeros(2 * num_groups, int)
    new_idx[nonempty] = np.arange(len(nonempty))
    return new_idx[child], nonempty, new_idx


def _select_split_features(
    gains: np.ndarray, nodes: np.ndarray, tree: int
) -> np.ndarray:
    """Return each node's split feature, or `LEAF`, from a feature-by-node matrix of gains."""
    split_on, node = np.nonzero((gains > 0) & (gains == gains.max(axis=0)))
    ranks = np.full(len(nodes), -1)
    np.maximum.at(
        ranks, node, tie_break(tree, nodes[node], split_on) * len(gains) + split_on
    )
    return np.where(ranks < 0, LEAF, ranks % len(gains))


class Subtree(NamedTuple):
    """A node and its descendants as parallel arrays, with the root first and siblings adjacent."""

    split_on: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    first_child: np.ndarray

    @classmethod
    def of(cls, nodes: pd.DataFrame) -> Self:
        nodes = nodes.sort_values("node")
        first_child = np.searchsorted(nodes["node"], 2 * nodes["node"]).astype(np.int32)
        columns = (
            nodes[name].to_numpy() for name in ("split_on", "threshold", "value")
        )
        return cls(*columns, first_child)

    def pack(self) -> tuple[bytes, bytes, bytes]:
        """Serialize features, thresholds and values. Nodes must be in ID order, as from `of`."""
        thresholds = self.threshold[self.split_on != LEAF]
        arrays = (
            self.split_on.astype("i1"),
            thresholds.astype("<f8"),
            self.value.astype("<f8"),
        )
        return tuple(array.tobytes() for array in arrays)

    @classmethod
    def unpack(cls, features: bytes, thresholds: bytes, values: bytes) -> Self:
        split_on = np.frombuffer(features, "i1")
        is_split = split_on != LEAF
        threshold = np.zeros(len(split_on))
        threshold[is_split] = np.frombuffer(thresholds, "<f8")
        first_child = 2 * is_split.cumsum(dtype=np.int32) - 1
        return cls(split_on, threshold, np.frombuffer(values, "<f8"), first_child)

    def graft(self, subtrees: Mapping[int, Self]) -> Self:
        """Return a copy with the leaves at the given indices replaced by subtrees."""
        merged = self._make(
            map(np.concatenate, zip(self, *subtrees.values(), strict=True))
        )
        offset = len(self.value)
        for leaf, subtree in subtrees.items():
            merged.first_child[offset : offset + len(subtree.value)] += offset
            for column in merged:
                column[leaf] = column[offset]
            offset += len(subtree.value)
        return merged

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf value for each point."""
        return self.value[self.leaves(points)]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point."""
        (count, num_features), features = points.shape, points.ravel()
        leaf_idx = np.zeros(count, int)
        node_idx = np.zeros(count, int)
        active = np.arange(count)
        while len(active):
            split_on = self.split_on[node_idx]
            if len(internal := np.flatnonzero(split_on != LEAF)) < len(active):
                leaf_idx[active] = node_idx
                active = active[internal]
                node_idx = node_idx[internal]
                split_on = split_on[internal]
            goes_right = (
                features[active * num_features + split_on] > self.threshold[node_idx]
            )
            node_idx = np.add(self.first_child[node_idx], goes_right, dtype=int)
        return leaf_idx
