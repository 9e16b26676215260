"""Skew-tolerant ordered window functions for groups that may be too large for one task.

A plain window sends all rows of a key to one task, and one shared account can hold a third of a
log. Here each hot key is range-partitioned by sort order into slices of similar size. The window
runs per key and slice, with state carried over from preceding slices. Other keys are not split.

Slice boundaries (cuts) are chosen by sampling. They affect only how work is distributed: every row
is processed, and any boundaries give the same result. Sampling rereads every nth input partition,
with n up to sixteen, so the input must be deterministic and should be a scan or a checkpoint.
`order` must be unique within a key.
"""

import heapq
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from gradecast.operators.frames import create_summary_df
from gradecast.operators.joins import matching

ROWS_PER_SLICE = 100_000
MIN_SLICES = 32
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 8
_SAMPLES_PER_PARTITION = 512
_PARTITION_STRIDE = 16

# Boundaries are serialised as JSON, whose default timestamp format would drop microseconds.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    output: str,
    only: DataFrame | None = None,
    keep_slice: bool = False,
) -> DataFrame:
    """Add `output`, the value of `column` in the key's previous row, or null for its first row.

    Requires a single shuffle. Boundaries are actual data rows, so the row preceding a slice is its
    lower boundary.

    `only` filters rows with a semi-join, applied after sampling so that the join runs once. If it
    drops part of a key, a row that follows a dropped one gets some earlier row's value.

    `keep_slice` also adds `_slice`. Grouping by the keys and that column needs no further shuffle.
    """
    plan = _plan_slices(df, keys, order, carried=[column])
    lower_bound = get(plan.literal(plan.cuts), col("_slice") - 1)
    is_same_key = struct(*(lower_bound[key].alias(key) for key in keys)) == struct(
        *keys
    )
    lag = call_function(
        "lag", col(column), lit(1), when(is_same_key, lower_bound[column])
    )
    sliced_df = matching(plan.sliced_rows, only)
    selected_columns = [*df.columns, "_slice"] if keep_slice else df.columns
    return sliced_df.select(*selected_columns, lag.over(plan.window()).alias(output))


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, output: str
) -> DataFrame:
    """Add `output`, the maximum of `column` over the key's preceding rows, or null if none."""
    plan = _plan_slices(df, keys, order)
    is_hot_slice_end = call_function("lead", lit(False), lit(1), plan.is_hot())
    windowed_df = plan.sliced_rows.withColumn(
        output, F.max(column).over(plan.earlier_rows())
    )
    # Read the maxima from the sorted slices to reuse their shuffle and avoid another scan.
    last_rows_df = windowed_df.withColumn(
        "_last", is_hot_slice_end.over(plan.window())
    ).filter("_last")
    slice_max_df = last_rows_df.withColumn("_value", greatest(output, column))
    combined_df = plan.with_other_slices(windowed_df, slice_max_df, F.max)
    return combined_df.select(
        *df.columns, greatest(output, "_earlier_slices").alias(output)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Sum `amount` over the key's preceding rows (`total_before`) and all its rows (`group_total`).

    If `keys` is empty, the entire DataFrame is one group.
    """
    plan = _plan_slices(df, keys, order)
    slice_window = plan.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = plan.sliced_rows.select(
        "*",
        F.sum(amount).over(plan.earlier_rows()).alias("_earlier_rows"),
        F.sum(amount).over(slice_window).alias("_this_slice"),
    )
    hot_slices = plan.sliced_rows.filter(plan.is_hot()).groupBy(*keys, "_slice")
    slice_totals_df = hot_slices.agg(F.sum(amount).alias("_value"))
    return plan.with_other_slices(windowed_df, slice_totals_df, F.sum).select(
        *df.columns,
        (zeroifnull("_earlier_slices") + zeroifnull("_earlier_rows")).alias(
            "total_before"
        ),
        coalesce("_all_slices", "_this_slice").alias("group_total"),
    )


@dataclass(frozen=True)
class _SlicePlan:
    """Slice boundaries for the hot keys in `rows`. There are fewer than `MAX_SLICES` of them."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    position: Sequence[str]
    hot_hashes: frozenset[int]
    cuts: list[str]

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def earlier_rows(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, -1)

    def literal(self, boundaries: list[str]) -> Column:
        schema = ArrayType(
            StructType([self.rows.schema[name] for name in self.position])
        )
        return from_json(lit(f"[{','.join(boundaries)}]"), schema, _JSON_OPTIONS)

    def is_hot(self) -> Column:
        return _key_hash(self.keys).isin(sorted(self.hot_hashes))

    @cached_property
    def sliced_rows(self) -> DataFrame:
        """Add `_slice`: the number of boundaries before a row of a hot key, or 0 for other rows.

        Uses a binary search with one projection per step. Unlike a higher-order array function,
        this stays in generated code and runs several times faster.
        """
        position = when(self.is_hot(), struct(*self.position))
        df = self.rows.withColumns({"_position": position, "_slice": lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self.literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            is_after_pivot = when(
                col("_position") > get(pivots, "_slice"), 1
            ).otherwise(0)
            df = df.withColumn("_slice", 2 * col("_slice") + is_after_pivot)
        return df.drop("_position")

    def with_other_slices(
        self,
        sliced_df: DataFrame,
        hot_slices_df: DataFrame,
        agg_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Add `_earlier_slices` and `_all_slices`: `agg_fn` over those slices of each hot key.

        `hot_slices_df` has one `_value` per slice, so the broadcast is under `2 * MAX_SLICES` rows.
        """
        if not self.cuts:
            return sliced_df.withColumns(
                {"_earlier_slices": lit(None), "_all_slices": lit(None)}
            )
        join_key = struct(*self.keys, "_slice").alias("_part")
        key_window = Window.partitionBy(list(self.keys))
        preceding_window = key_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_aggs_df = hot_slices_df.select(
            join_key,
            agg_fn("_value").over(preceding_window).alias("_earlier_slices"),
            agg_fn("_value").over(key_window).alias("_all_slices"),
        )
        return sliced_df.select("*", join_key).join(
            broadcast(slice_aggs_df), "_part", "left"
        )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str] = (),
) -> _SlicePlan:
    """Pick evenly spaced boundaries from a sorted sample. A key with more than one is hot."""
    boundary_columns = list(dict.fromkeys([*keys, *order, *carried]))
    projected_df = df.select(*boundary_columns)
    sample, estimated_rows = _sample_partitions(projected_df)
    num_slices = min(max(estimated_rows // ROWS_PER_SLICE, MIN_SLICES), MAX_SLICES)
    if sample:
        sample = (
            create_summary_df(df.sparkSession, zip(sample), "_cut string")
            .select(
                "_cut",
                from_json("_cut", projected_df.schema, _JSON_OPTIONS).alias("row"),
            )
            .select("_cut", "row.*")
            .coalesce(1)
            .sortWithinPartitions(*keys, *order)
            .select(_key_hash(keys).alias("key"), col("_cut").alias("cut"))
            .collect()
        )
    indices = (
        sorted({step * len(sample) // num_slices for step in range(1, num_slices)})
        if sample
        else []
    )
    boundaries = [sample[index] for index in indices]
    hot_hashes = frozenset(
        prev.key for prev, curr in pairwise(boundaries) if prev.key == curr.key
    )
    return _SlicePlan(
        df,
        keys,
        order,
        boundary_columns,
        hot_hashes,
        [row.cut for row in boundaries if row.key in hot_hashes],
    )


def _sample_partitions(df: DataFrame) -> tuple[list[str], int]:
    """Return a bounded, uniform JSON sample of evenly spaced partitions and a row count estimate.

    Other partitions are not read. Rows between two sampled partitions may end up in a single slice,
    as may an entire input with only one or two partitions.
    """
    row_index = monotonically_increasing_id() % 2**33
    # Send a row to Python only if its random value could still be among its partition's lowest.
    candidates_rdd = (
        df.withColumns({"_draw": F.rand(seed=0), "_before": row_index})
        .filter(col("_draw") * col("_before") < 2 * _SAMPLES_PER_PARTITION)
        .select("_draw", to_json(struct(*df.columns), _JSON_OPTIONS))
        .rdd
    )
    num_partitions = candidates_rdd.getNumPartitions()
    stride = max(
        min(math.isqrt(num_partitions) + 1, _PARTITION_STRIDE),
        num_partitions // MAX_SLICES,
    )
    partition_ids = list(range(stride, num_partitions, stride))
    if not partition_ids:
        return [], 0
    sample_size = min(
        _SAMPLES_PER_PARTITION, _SAMPLES_PER_SLICE * MAX_SLICES // len(partition_ids)
    )
    partition_samples = candidates_rdd.context.runJob(
        candidates_rdd, lambda rows: [heapq.nsmallest(sample_size, rows)], partition_ids
    )
    fraction = min(
        (rows[-1][0] for rows in partition_samples if len(rows) == sample_size),
        default=1.0,
    )
    sample = [
        row for rows in partition_samples for rand, row in rows if rand <= fraction
    ]
    return sample, int(len(sample) / fraction * num_partitions / len(partition_ids))
