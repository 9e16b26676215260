"""Generalized suffix array with longest common prefixes (LCP), using only DataFrame operations.

Uses prefix doubling (Manber and Myers, "Suffix Arrays", 1993): suffixes ranked by their first h
symbols are re-ranked by 2h symbols using the rank h positions ahead. A rank is the suffix's index
in the array, so it stays valid when other ranks are refined, and a sequence is excluded from later
iterations once h exceeds its length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

from gradecast.llm.support.workspace import CheckpointFn
from gradecast.operators.frames import union_all
from gradecast.operators.joins import BROADCAST_ROWS, skew_join

PART_ROWS = 1 << 20
MIN_FILE_ROWS = 100_000
# The array is bucketed by the top bits of the first symbol, leaving rank gaps between buckets.
_BUCKET_BITS = 14
_SLOT_BITS = 48
_STRIDE_BITS = 5
_NOTHING = -(2**63)
_ENTRY = ("rank", "copies", "length", "first_place")


class SuffixArray(NamedTuple):
    """`suffixes` maps each position (`place`) to its `rank`. Identical suffixes share a rank.

    `entries` has one row per rank, with the suffix count (`copies`), `length`, minimum position
    (`first_place`) and `lcp`, the length of the longest common prefix with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame
    size: int

    def intervals(self, *depths: int) -> DataFrame:
        """Return, per `depth`, the maximal intervals whose suffixes share a prefix of that length.

        Each row has the first `rank`, suffix count (`copies`) and minimum position (`first_place`).
        """
        keys = ["depth", "bucket"]
        interval_start = when(col("lcp") < col("depth"), col("rank"))
        eligible_entries = (
            self.entries.withColumn("depth", explode(lit(sorted(set(depths)))))
            .filter("length >= depth")
            .withColumn("bucket", shiftright("rank", _SLOT_BITS))
        )
        return (
            _with_preceding_aggregates(
                eligible_entries,
                keys,
                "rank",
                F.max,
                interval_start,
                split=self.size > PART_ROWS,
            )
            .groupBy(*keys, greatest(interval_start, "within", "across").alias("rank"))
            .agg(
                F.sum("copies").alias("copies"),
                F.min("first_place").alias("first_place"),
            )
            .drop("bucket")
        )


def build_suffix_array(symbols: DataFrame, checkpoint_fn: CheckpointFn) -> SuffixArray:
    """Build a suffix array from checkpointed rows of `place`, `symbol`, `start` and `end`.

    Each sequence occupies the consecutive positions [`start`, `end`). Symbols are 64-bit hashes.
    """
    sequence_length = col("end") - col("start")
    counts_by_last_iteration = dict(
        symbols.groupBy(length(F.bin(sequence_length))).count().collect()
    )
    size = sum(counts_by_last_iteration.values())
    num_doublings = max(counts_by_last_iteration, default=0)
    bucket = shiftleft(shiftright("symbol", 64 - _BUCKET_BITS), _SLOT_BITS)
    initial_columns = {"rank": bucket, "next": col("symbol"), "names": array("symbol")}
    df = symbols.withColumns(initial_columns).select(
        "place", "start", "end", *initial_columns
    )

    sequence_window = Window.partitionBy("start").orderBy("place")
    finished_dfs, active_count = [], size
    for iteration in range(num_doublings + 1):
        prefix_length = 1 << iteration
        df = _refine_ranks(
            df, active_count, split=iteration > 0 and active_count > PART_ROWS
        )
        if iteration and iteration % _STRIDE_BITS == 0:
            df = df.withColumn("names", array_append("names", col("rank")))
        df = df.withColumn(
            "next", lead("rank", prefix_length, _NOTHING).over(sequence_window)
        )
        df = checkpoint_fn(_compact_partitions(df, active_count))
        finished_dfs.append(df.filter(sequence_length < prefix_length))
        df = df.filter(sequence_length >= prefix_length)
        active_count = active_count - counts_by_last_iteration.get(iteration, 0)
    suffixes = union_all(finished_dfs)
    entries = _entries(
        suffixes,
        num_doublings,
        lambda table: checkpoint_fn(_compact_partitions(table, size)),
    )
    return SuffixArray(suffixes.select("place", "rank"), entries, size)


def _compact_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce so that late iterations with few rows avoid one small file per shuffle partition."""
    return df.coalesce(row_count // MIN_FILE_ROWS + 1)


def _refine_ranks(df: DataFrame, row_count: int, split: bool) -> DataFrame:
    """Increase each suffix's rank by the number of suffixes with equal rank and a lower `next`."""
    group_counts = df.groupBy("rank", "next").count()
    rank_offset = (zeroifnull("within") + zeroifnull("across")).alias("passed")
    offsets = _with_preceding_aggregates(
        group_counts, ["rank"], "next", F.sum, col("count"), split
    )
    offsets = offsets.select("rank", "next", rank_offset).filter("passed > 0")
    offsets = broadcast(offsets) if row_count <= BROADCAST_ROWS else offsets
    joined = skew_join(df, offsets, ["rank", "next"], "left")
    return joined.withColumn("rank", col("rank") + zeroifnull("passed")).drop("passed")


def _with_preceding_aggregates(
    df: DataFrame,
    keys: list[str],
    order: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
    split: bool,
) -> DataFrame:
    """Aggregate each key's preceding rows `within` the row's chunk and `across` earlier chunks.

    With `split`, each key is range-partitioned on the ranks in `order` into chunks of at most
    `PART_ROWS` rows.
    """

    def preceding_window(order_col: str, *partition_cols: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if not split:
        within = agg_fn(value).over(preceding_window(order, *keys))
        return df.withColumns({"within": within, "across": lit(None).cast("long")})
    df = df.withColumn("part", shiftright(order, PART_ROWS.bit_length() - 1))
    chunk_aggregates = df.groupBy(*keys, "part").agg(agg_fn(value).alias("whole"))
    across = agg_fn(col("whole")).over(preceding_window("part", *keys)).alias("across")
    df = df.withColumn(
        "within", agg_fn(value).over(preceding_window(order, *keys, "part"))
    )
    return df.join(chunk_aggregates.select(*keys, "part", across), [*keys, "part"])


def _entries(
    suffixes: DataFrame, num_doublings: int, checkpoint_fn: CheckpointFn
) -> DataFrame:
    entries = checkpoint_fn(
        suffixes.groupBy("rank").agg(
            count("*").alias("copies"),
            F.min(col("end") - col("place")).alias("length"),
            F.min("place").alias("first_place"),
            F.min(get("names", 0)).alias("symbol"),
        )
    )
    previous_entries = entries.select(
        (col("rank") + col("copies")).alias("rank"),
        "symbol",
        col("first_place").alias("other_place"),
        col("length").alias("other_length"),
    )
    adjacent_pairs = entries.join(previous_entries, ["rank", "symbol"], "left").select(
        *_ENTRY,
        array("first_place", coalesce("other_place", "first_place")).alias("places"),
        least("length", zeroifnull("other_length")).alias("limit"),
        lit(0).alias("lcp"),
    )
    for level in reversed(range(-(-num_doublings // _STRIDE_BITS))):
        adjacent_pairs = _extend_prefixes(adjacent_pairs, suffixes, level)
    return checkpoint_fn(adjacent_pairs.select(*_ENTRY, "lcp"))


def _extend_prefixes(
    adjacent_pairs: DataFrame, suffixes: DataFrame, level: int
) -> DataFrame:
    """Extend each `lcp` by all consecutive matching strides of 32 ** `level` symbols.

    `names[level]` is the suffix's rank by its first stride of symbols, so a single lookup compares
    a full stride, and each pair needs at most 32 lookups per level.
    """
    stride = 1 << _STRIDE_BITS * level
    remaining_strides = floor((col("limit") - col("lcp")) / stride)
    max_lcp = col("lcp") + stride * least(
        remaining_strides, lit((1 << _STRIDE_BITS) - 1)
    )
    pair_keys = [*_ENTRY, "places", "limit"]
    return (
        adjacent_pairs.withColumn("furthest", max_lcp)
        .withColumn("lcp", explode(sequence("lcp", "furthest", lit(stride))))
        .withColumn("place", explode("places"))
        .withColumn("place", col("place") + col("lcp"))
        .join(
            suffixes.select("place", get("names", level).alias("name")), "place", "left"
        )
        .repartition("rank")
        .groupBy(*pair_keys, "furthest", "lcp")
        .agg((F.min("name") < F.max("name")).alias("differs"))
        .filter("differs OR lcp = furthest")
        .groupBy(*pair_keys)
        .agg(F.min("lcp").alias("lcp"))
    )
