"""Find near-duplicate embeddings using p-stable locality-sensitive hashing (LSH).

Unit vectors with high cosine similarity are close in Euclidean distance. Each hash table partitions
the space into cells (LSH buckets) by quantising a few Gaussian projections (Datar et al.,
"Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004), and exact cosine
similarity is computed within each cell. A pair is counted only in the first table where it
collides, so tasks emit just counts and a spanning forest instead of every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sign,
    when,
    xxhash64,
    zeroifnull,
)

from gradecast.llm.support.components import connected_components, find_component_roots
from gradecast.llm.support.tasks import map_tiles, lengths_to_offsets
from gradecast.llm.support.words import mix64
from gradecast.llm.support.workspace import CheckpointFn, workspace
from gradecast.operators.frames import union_all
from gradecast.operators.joins import broadcast_if_few, skew_join
from gradecast.storage import checkpoint

BLOCK_VECTORS = 1_000
TABLES_PER_PASS = 8
_STRANGERS_PER_CELL = 256


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of `tables` independent hash tables.

    Each table uses `projections` random projections, quantised into bins of size `width`.
    """

    width: float
    projections: int
    tables: int

    @classmethod
    def sized_for(cls, num_vectors: int, threshold: float, recall: float) -> Self:
        """Choose enough projections to keep cells small and enough tables to reach `recall`."""
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = 4 * distance
        p_near = _projection_collision_probability(width / distance)
        p_orthogonal = _projection_collision_probability(width / math.sqrt(2))
        target_num_cells = max(num_vectors / _STRANGERS_PER_CELL, 2)
        projections = math.ceil(math.log(target_num_cells) / -math.log(p_orthogonal))
        tables = math.ceil(math.log(1 - recall) / math.log(1 - p_near**projections))
        return cls(width, projections, tables)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Hash each vector to a cell in every table.

        Cells are never shared across tables or between vectors of different dimensions.
        """
        rng = np.random.default_rng(unit_vectors.shape[1])
        cells = np.tile(
            rng.integers(1 << 63, size=self.tables, dtype=np.uint64),
            (len(unit_vectors), 1),
        )
        for _ in range(self.projections):
            projected = unit_vectors @ rng.standard_normal(
                (unit_vectors.shape[1], self.tables)
            )
            bins = np.floor(projected / self.width + rng.random(self.tables))
            cells = mix64(cells + bins.astype(np.int64).view(np.uint64))
        return cells.view(np.int64)


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.995
) -> DataFrame:
    """Cluster near-duplicate vectors in `embeddings` (`vec_id`, `embedding`).

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. `n_links` is the
    number of directly matching rows, `component_id` is the lowest id in the connected component,
    and `kept` flags the row with that id.

    Vectors match if their double-precision cosine similarity is at least `threshold`. A pair
    exactly at the threshold is found with probability `recall`, and closer pairs with higher
    probability; there are no false positives. Identical vectors are deduplicated before comparison.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements or
    pairs of different dimensions. Duplicate rows count as separate vectors that match each other.
    Rows with a null id match normally but never supply the component id. Empty input returns no
    rows.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_vector = when(is_finite & exists(vector, lambda value: value != 0), vector)
    rows = embeddings.select(
        col("vec_id").cast("long"), valid_vector.alias("embedding")
    )
    with workspace(embeddings.sparkSession) as checkpoint_fn:
        nodes = checkpoint_fn(
            rows.dropna(subset="embedding")
            .groupBy("embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        family = HashFamily.sized_for(nodes.count(), threshold, recall)
        edges = _find_similarity_edges(nodes, family, threshold, checkpoint_fn)
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("others"))
        labelled = checkpoint_fn(
            nodes.join(degrees, "node", "left")
            .join(connected_components(edges, checkpoint_fn), "node", "left")
            .select(
                "embedding",
                "first_id",
                (zeroifnull("others") + col("copies") - 1).alias("n_links"),
                coalesce("label", "node").alias("label"),
            )
        )
        min_ids = labelled.groupBy("label").agg(F.min("first_id").alias("lowest_id"))
        component_id = coalesce("lowest_id", "vec_id")
        return checkpoint(
            skew_join(
                rows, skew_join(labelled, min_ids, ["label"]), ["embedding"], "left"
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _find_similarity_edges(
    nodes: DataFrame, family: HashFamily, threshold: float, checkpoint_fn: CheckpointFn
) -> DataFrame:
    """Return edges (`node`, `other`), each with a partial `n_links` count for `node`.

    Oversized cells are salted into blocks, and each pair of blocks forms a tile. Hash tables are
    processed `TABLES_PER_PASS` at a time to limit the number of copies of the vectors on disk.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["embedding"])
            for dimension in dimensions.unique():
                rows = batch.filter(pc.equal(dimensions, dimension))
                values = rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
                cells = family.cells(_normalise_vectors(values)).ravel()
                offsets = np.arange(len(rows) + 1) * family.tables
                yield rows.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells)
                )

    vectors = nodes.select("node", "copies", "embedding")
    hashed_vectors = checkpoint_fn(
        vectors.mapInArrow(assign_cells, f"{vectors.schema.toDDL()}, cells array<long>")
    )
    oversized_cells = checkpoint_fn(
        hashed_vectors.select(explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(ceil(count("*") / BLOCK_VECTORS).alias("blocks"))
        .filter("blocks > 1")
    )
    oversized_cells = broadcast_if_few(oversized_cells)
    num_blocks = coalesce("blocks", lit(1))
    block = pmod(xxhash64("node"), num_blocks)
    partner_block = col("partner")
    edge_dfs = []
    for tables in batched(range(family.tables), TABLES_PER_PASS):
        tiles = (
            hashed_vectors.withColumn("table", explode(lit(list(tables))))
            .withColumn("cell", get("cells", "table"))
            .join(oversized_cells, "cell", "left")
            .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
            .select(
                xxhash64(
                    "cell", least(block, partner_block), greatest(block, partner_block)
                ).alias("tile"),
                sign(block - partner_block).cast("byte").alias("side"),
                F.slice("cells", 1, col("table")).alias("earlier_cells"),
                *vectors.columns,
            )
        )
        schema = "node long, other long, n_links long"
        edge_dfs.append(
            checkpoint_fn(map_tiles(tiles, partial(_compare_tiles, threshold), schema))
        )
    return union_all(edge_dfs)


def _compare_tiles(
    threshold: float, rows: pa.Table, bounds: list[tuple[int, int]]
) -> pa.Table:
    nodes, copies, sides = (
        rows[name].to_numpy() for name in ("node", "copies", "side")
    )
    values, value_offsets = _flatten_lists(rows["embedding"])
    cells, cell_offsets = _flatten_lists(rows["earlier_cells"])
    n_links = np.zeros(len(rows), np.int64)
    roots = nodes.copy()
    for start, end in bounds:
        if (size := end - start) == 1:
            continue
        unit_vectors = _normalise_vectors(
            values[value_offsets[start] : value_offsets[end]].reshape(size, -1)
        )
        side = sides[start:end]
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        similar_pairs = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        left = left[similar_pairs[0]]
        right = right[similar_pairs[1]]
        is_new_pair = (side[left] != 0) | (left < right)
        left = left[is_new_pair]
        right = right[is_new_pair]
        for earlier_cells in (
            cells[cell_offsets[start] : cell_offsets[end]].reshape(size, -1).T
        ):
            if not len(left):
                break
            is_new_pair = earlier_cells[left] != earlier_cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        if len(left):
            np.add.at(n_links, start + left, copies[start + right])
            np.add.at(n_links, start + right, copies[start + left])
            roots[start:end] = nodes[start + find_component_roots(size, left, right)]
    return pa.table({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _normalise_vectors(values: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute value to avoid overflow."""
    scaled = values.astype(np.float64) / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _projection_collision_probability(ratio: float) -> float:
    """Return the probability that one projection maps two points to the same bin.

    `ratio` is the bin width divided by the distance between the points.
    """
    boundary_term = math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    return math.erf(ratio / math.sqrt(2)) - boundary_term
