"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in tiles, each covering one size band. A bitmap signature filter prunes
most pairs in a tile using bit counts. Only the remaining candidate texts are fetched and verified
by intersecting their sorted shingles.

Comparing an entire band would be quadratic, so each tile contains only sets that share a blocking
key. The join runs in two passes:

1. MinHash blocking: the keys are a few MinHash values. This connects almost all near-duplicates at
   linear cost.
2. Prefix filtering: the keys are each set's rarest shingles, enough to guarantee that any two
   similar sets share one (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
   2008). This finds all remaining edges and skips pairs that are already connected.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log2,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from gradecast.llm.shingles import Tile, bitmap, iter_shingle_sets
from gradecast.llm.support.components import connected_components
from gradecast.llm.support.documents import select_id_and_text, get_unused_column_name
from gradecast.llm.support.tasks import (
    CachedBroadcast,
    map_tiles,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from gradecast.llm.support.words import mix64
from gradecast.llm.support.workspace import CheckpointFn, workspace
from gradecast.operators.joins import broadcast_if_few, skew_join
from gradecast.storage import checkpoint

BLOCK_BYTES = 2 << 20
BLOCK_SETS = 256
MIN_HASHES = 3
_FREQUENCY_SLOTS = 1 << 21


def find_jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` per input row.

    A document's shingles are its distinct n-grams of `width` words, with A-Z lowercased; a shorter
    text forms a single shingle. Documents match if their Jaccard similarity is greater than or
    equal to `threshold`, and `component_id` is the lowest id in the connected component. Texts are
    not truncated, and shingles are compared by their 64-bit hashes.

    Null, empty and blank texts never match. Rows with the same id are each clustered by their own
    text. Rows with a null id match normally but never supply the component id. Empty input returns
    no rows.
    """
    documents = select_id_and_text(documents)
    with workspace(documents.sparkSession) as checkpoint_fn:
        clusters = _cluster_texts(documents, width, threshold, checkpoint_fn)
        doc_digests = documents.select("doc_id", _digest().alias("digest"))
        return checkpoint(
            skew_join(doc_digests, clusters, ["digest"], "left").select(
                "doc_id",
                zeroifnull("size").alias("n_shingles"),
                coalesce("lowest_id", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component from `find_jaccard_components`, preserving all input columns.

    The row with the lowest id is kept, with ties broken by text hash. Among rows with identical id
    and text, the choice is arbitrary. Texts without words are not clustered and are always kept.
    """
    digest_col = get_unused_column_name(documents, "digest")
    canonical_col = get_unused_column_name(documents, "keeper")
    with workspace(documents.sparkSession) as checkpoint_fn:
        clusters = _cluster_texts(
            select_id_and_text(documents), width, threshold, checkpoint_fn
        )
        duplicates = checkpoint(
            clusters.filter("copies > 1 OR NOT represents").select(
                col("digest").alias(digest_col),
                struct("represents", "lowest_id").alias(canonical_col),
            )
        )
    hashed_docs = documents.withColumn(digest_col, _digest())
    duplicates = broadcast_if_few(duplicates)
    is_canonical = col(canonical_col)["represents"] & col(canonical_col)[
        "lowest_id"
    ].eqNullSafe(col("doc_id"))
    canonical_docs = (
        skew_join(hashed_docs, duplicates, [digest_col])
        .filter(is_canonical)
        .dropDuplicates([digest_col])
    )
    unique_docs = hashed_docs.join(duplicates, digest_col, "left_anti")
    return unique_docs.drop(digest_col).union(
        canonical_docs.drop(digest_col, canonical_col)
    )


def _digest() -> Column:
    return unhex(F.left(sha2("text", 256), lit(32)))


def _cluster_texts(
    documents: DataFrame, width: int, threshold: float, checkpoint_fn: CheckpointFn
) -> DataFrame:
    """Return one row per distinct non-blank text, with its component's `lowest_id`.

    `represents` flags the canonical text of each component.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = documents.withColumn("digest", _digest())
    sketches = checkpoint_fn(_build_sketches(texts, width, exact_threshold))

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            checkpoint_fn(_filter_by_bitmap(tiles, exact_threshold)),
            texts,
            width,
            exact_threshold,
        )

    labels = connected_components(
        find_edges(_build_min_hash_tiles(sketches, exact_threshold)), checkpoint_fn
    )
    remaining_edges = find_edges(_build_prefix_tiles(sketches, labels, exact_threshold))
    labels = connected_components(
        remaining_edges.unionByName(labels.withColumnRenamed("label", "other")),
        checkpoint_fn,
    )

    labelled = sketches.join(broadcast_if_few(labels), "node", "left")
    sort_key = struct(isnull("first_id").alias("nameless"), "first_id", "digest")
    canonical_keys = checkpoint_fn(
        labelled.dropna(subset="label")
        .groupBy("label")
        .agg(F.min(sort_key).alias("first"))
    )
    canonical = coalesce("first", sort_key)
    return labelled.join(broadcast_if_few(canonical_keys), "label", "left").select(
        "digest",
        "size",
        "copies",
        canonical["first_id"].alias("lowest_id"),
        (canonical["digest"] == col("digest")).alias("represents"),
    )


def _build_sketches(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute `node`, `size`, `bitmap`, `min_hashes` and `prefix` per distinct non-blank text."""
    log_frequencies = CachedBroadcast(
        texts.sparkSession, _estimate_log_frequencies(texts, width)
    )
    multipliers = mix64(np.arange(1, MIN_HASHES + 1, dtype=np.uint64))[:, None] | 1

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(
            log_frequencies.value[_get_frequency_slots(shingles)], kind="stable"
        )
        return shingles[
            order[: len(shingles) - math.ceil(threshold * len(shingles)) + 1]
        ]

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = list(iter_shingle_sets(batch["text"], width))
            yield from pa.table(
                {
                    **{name: batch[name] for name in ("doc_id", "digest", "bytes")},
                    "size": [len(shingles) for shingles in shingle_sets],
                    "bitmap": [bitmap(shingles) for shingles in shingle_sets],
                    "min_hashes": _to_list_array(
                        [
                            (shingles * multipliers).min(axis=1)
                            for shingles in shingle_sets
                        ]
                    ),
                    "prefix": _to_list_array(
                        [get_prefix(shingles) for shingles in shingle_sets]
                    ),
                }
            ).to_batches()

    schema = (
        "doc_id long, digest binary, bytes int, size long, bitmap binary, "
        "min_hashes array<long>, prefix array<long>"
    )
    non_blank_texts = texts.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    sketches = non_blank_texts.withColumn("bytes", octet_length("text")).mapInArrow(
        compute_sketches, schema
    )
    sketch_aggs = [
        any_value(name).alias(name) for name in sketches.columns[2:]
    ]  # Identical for a given digest.
    return (
        sketches.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies"), *sketch_aggs
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _estimate_log_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate the log document frequency of shingles, hashed into a fixed number of slots.

    Every document is scanned, but a shingle is counted only when it repeats within a batch, as
    common shingles do. The estimate only serves to keep boilerplate out of the prefixes: any
    shingle ordering produces the same matches.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_counts = np.zeros(_FREQUENCY_SLOTS, np.int64)
        for batch in rebatch_by_text_size(batches, 8 << 20):
            batch_shingles = np.concatenate(
                list(iter_shingle_sets(batch["text"], width))
            )
            shingles, counts = np.unique(batch_shingles, return_counts=True)
            np.add.at(
                slot_counts,
                _get_frequency_slots(shingles[counts > 1]),
                counts[counts > 1],
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(slot_counts), "uses": slot_counts[slot_counts > 0]}
        )

    slot_frequencies = (
        texts.select("text")
        .mapInArrow(count_shingles, "slot long, uses long")
        .groupBy("slot")
        .agg(log2(F.sum("uses")).cast("byte").alias("class"))
        .toArrow()
    )
    log_frequencies = np.zeros(_FREQUENCY_SLOTS, np.int8)
    log_frequencies[slot_frequencies["slot"].to_numpy()] = slot_frequencies[
        "class"
    ].to_numpy()
    return log_frequencies


def _get_frequency_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & _FREQUENCY_SLOTS - 1


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, np.int64), *(array.view(np.int64) for array in arrays)]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def _build_min_hash_tiles(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one tile per MinHash key, salt block and size band.

    The salt varies by key, so sets in different blocks can still be connected through other keys.
    """
    members = sketches.withColumns(
        {"label": col("node"), "limit": col("size"), "key": explode("min_hashes")}
    )
    key_stats = members.groupBy("key").agg(
        count("*").alias("sets"), _salt_block_count(F.sum(_weight()))
    )
    candidates = skew_join(members, key_stats.filter("sets > 1"), ["key"])
    return _assign_size_band_tiles(
        candidates, threshold, pmod(xxhash64("node", "key"), "blocks")
    )


def _build_prefix_tiles(
    sketches: DataFrame, labels: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build tiles covering all similarly sized sets that share a prefix key but differ in label.

    Hot keys are salted into blocks, and each pair of blocks forms a tile. If one label accounts for
    most of a key's weight, its sets go into separate, negatively numbered blocks that need not be
    compared with each other. For sets whose first common shingle is the key, the overlap is at most
    `limit`, the number of shingles from that position onwards.
    """
    members = (
        sketches.join(broadcast_if_few(labels), "node", "left")
        .withColumn("linked", isnotnull("label"))
        .select("*", posexplode("prefix").alias("at", "key"))
        .withColumns(
            {"label": coalesce("label", "node"), "limit": col("size") - col("at")}
        )
    )
    label_weights = (
        members.filter("linked")
        .groupBy("key", "label")
        .agg(F.sum(_weight()).alias("weight"))
    )
    majority_weight = when(
        2 * F.max("weight") > F.sum("weight"), F.max("weight")
    ).otherwise(0)
    multi_label_keys = (
        label_weights.union(
            members.filter("NOT linked").select("key", "label", _weight())
        )
        .groupBy("key")
        .agg(
            (F.min("label") < F.max("label")).alias("contested"),
            when(majority_weight > BLOCK_BYTES, max_by("label", "weight")).alias(
                "main_label"
            ),
            F.sum("weight").alias("weight"),
            when(majority_weight > BLOCK_BYTES, majority_weight)
            .otherwise(0)
            .alias("main_weight"),
        )
        .filter("contested")
    )
    num_main_blocks = _salt_block_count(col("main_weight"))
    num_other_blocks = _salt_block_count(expr("weight - main_weight"))
    is_main = col("label") == col("main_label")
    salt = xxhash64("node")
    block = when(is_main, -1 - pmod(salt, num_main_blocks)).otherwise(
        pmod(salt, num_other_blocks)
    )
    partner_blocks = sequence(
        when(is_main, 0).otherwise(-num_main_blocks), num_other_blocks - 1
    )
    replicated = skew_join(members, multi_label_keys, ["key"]).withColumn(
        "pair", explode(partner_blocks)
    )
    tiles = _assign_size_band_tiles(
        replicated, threshold, sort_array(F.array(block, "pair"))
    )

    # Deduplicate tiles: sets that share multiple keys produce the same tile for each key.
    return (
        tiles.groupBy("tile")
        .agg(collect_list(struct("node", "label", "limit")).alias("sets"))
        .filter(array_min("sets.label") < array_max("sets.label"))
        .withColumn("tile", xxhash64(sort_array("sets.node")))
        .select("tile", inline("sets"))
        .repartition("node")
        .groupBy("node", "tile", "label")
        .agg(F.max("limit").alias("limit"))
        .join(sketches, "node")
    )


def _weight() -> Column:
    """Return a set's weight: its text size in bytes, clamped to bound the sets per block."""
    return greatest(least("bytes", lit(BLOCK_BYTES)), lit(BLOCK_BYTES // BLOCK_SETS))


def _salt_block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_BYTES).alias("blocks")


def _assign_size_band_tiles(
    members: DataFrame, threshold: Fraction, block_key: Column
) -> DataFrame:
    """Add a `tile` id for each combination of key, size band and `block_key`.

    Similar sets fall in the same or adjacent bands, so each set is also replicated to the next
    band up.
    """
    size_band = floor(log("size") / (1e-6 - math.log(threshold)))
    banded = members.withColumn("band", explode(F.array(size_band, size_band + 1)))
    return banded.withColumn("tile", xxhash64("key", "band", block_key))


def _filter_by_bitmap(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune sets whose bitmaps rule out a match, and derive tile ids from the remaining members."""

    def prune_candidates(rows: pa.Table, bounds: list[tuple[int, int]]) -> pa.Table:
        columns = [
            rows[name].to_numpy() for name in ("label", "size", "limit", "bitmap")
        ]
        tile_ids = mix64(rows["node"].to_numpy().view(np.uint64) + 1)
        is_candidate = np.zeros(len(rows), bool)
        for tile_slice in (
            slice(start, end) for start, end in bounds if end - start > 1
        ):
            is_candidate[tile_slice] = Tile(
                threshold, *(column[tile_slice] for column in columns)
            ).contenders()
            tile_ids[tile_slice] = tile_ids[tile_slice][is_candidate[tile_slice]].sum()
        return (
            rows.select(id_columns)
            .append_column("tile", [tile_ids.view(np.int64)])
            .filter(is_candidate)
        )

    id_columns = ["digest", "node", "label"]
    schema = "digest binary, node long, label long, tile long"
    return map_tiles(
        tiles.select(*id_columns, "tile", "size", "limit", "bitmap"),
        prune_candidates,
        schema,
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compare the distinct texts in each tile and return verified edges (`node`, `other`)."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, labels, member_texts = batch["members"].flatten().flatten()
            nodes = nodes.to_numpy()
            labels = labels.to_numpy()
            shingle_set_iter = iter_shingle_sets(member_texts, width)
            edges = []
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths())
            ):
                shingle_sets = list(islice(shingle_set_iter, end - start))
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                bitmaps = [bitmap(shingles) for shingles in shingle_sets]
                tile = Tile(threshold, labels[start:end], sizes, sizes, bitmaps)
                edges += [
                    (start + left, start + right)
                    for left, right in tile.links(shingle_sets)
                ]
            endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
            yield pa.record_batch({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    return (
        texts.join(broadcast_if_few(tiles), "digest")
        .groupBy("tile")
        .agg(collect_set(struct("node", "label", "text")).alias("members"))
        .mapInArrow(verify_tiles, "node long, other long")
    )
