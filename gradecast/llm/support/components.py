"""Connected components for graphs that may be too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from gradecast.llm.support.workspace import CheckpointFn
from gradecast.operators.joins import skew_join

TASK_LINKS = 1_000_000


def connected_components(
    edges: DataFrame, checkpoint_fn: CheckpointFn, depth: int = 0
) -> DataFrame:
    """Return `node` and its component `label` for the endpoints of `edges` (`node`, `other`).

    Each component is labelled with one of its nodes. While there are more than `TASK_LINKS` edges,
    each node is contracted into the lowest-hash node among itself and its neighbours, which
    shrinks the graph by a constant factor (Łącki et al., "Connected Components at Scale via Local
    Contractions", 2018). The remaining graph is small enough to solve in memory.
    """
    edges = checkpoint_fn(edges.select("node", "other").filter("node != other"))
    if edges.count() <= TASK_LINKS:
        return checkpoint_fn(
            edges.coalesce(1).mapInArrow(
                _solve_components_locally, "node long, label long"
            )
        )
    hashes = {name: xxhash64(name, lit(depth)) for name in ("node", "other", "lower")}
    min_hash_node = when(hashes["node"] < hashes["other"], col("node")).otherwise(
        col("other")
    )
    endpoints = explode(array("node", "other"))
    candidates = edges.withColumn("lower", min_hash_node).withColumn("node", endpoints)
    leaders = checkpoint_fn(
        candidates.groupBy("node").agg(min_by("lower", hashes["lower"]).alias("leader"))
    )
    contracted = edges
    for _ in range(2):
        joined = skew_join(contracted, leaders, ["node"])
        contracted = joined.select(
            col("other").alias("node"), col("leader").alias("other")
        )
    labels = connected_components(
        contracted.distinct(), checkpoint_fn, depth + 1
    ).withColumnRenamed("node", "leader")
    labelled = skew_join(leaders, labels, ["leader"], "left")
    return checkpoint_fn(
        labelled.select("node", coalesce("label", "leader").alias("label"))
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given the undirected edges `src`-`dst`."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack(batch.columns) for batch in batches]:
        nodes, endpoint_idx = np.unique(np.concatenate(edges), return_inverse=True)
        roots = find_component_roots(len(nodes), *endpoint_idx.T)
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
