"""Sufficient statistics for correlations and least-squares fits: counts, means and covariances.

Spark aggregates these for each group in a single pass. Any number of fits and scores can then be
computed from them without rescanning the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    flatten,
    posexplode,
    sort_array,
    struct,
    when,
)


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (summed products of deviations from the means).

    The arrays may have leading batch dimensions to hold the moments of multiple groups.
    """

    count: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> Self:
        return cls(
            np.array(0), np.zeros(num_columns), np.zeros((num_columns, num_columns))
        )

    @classmethod
    def unpack(cls, packed: np.ndarray, num_columns: int) -> Self:
        """Unpack the `moments` column of `compute_grouped_moments` for one or more groups."""
        stats = packed.reshape(*packed.shape[:-1], num_columns, num_columns + 3)
        count = stats[..., 0, 0]
        mean = stats[..., 1]
        has_variance = stats[..., 2]
        covariance = (
            stats[..., 3:] * has_variance[..., :, None] * has_variance[..., None, :]
        )
        return cls(count.astype(int), mean, covariance * count[..., None, None])

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant columns."""
        sum_squares = np.diagonal(self.scatter, axis1=-2, axis2=-1)
        return np.sqrt(sum_squares / np.maximum(self.count, 1)[..., None])

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two individual groups (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        weight = other.count / max(count, 1)
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * self.count * weight
        return Moments(
            count, self.mean + delta * weight, self.scatter + other.scatter + correction
        )

    def of_whole_numbers(self) -> Self:
        """Remove floating-point error due to summation order from a single group of integer data.

        The sums are integers, as are the summed products around the integer nearest to each mean,
        so both can be recovered exactly.
        """
        count = max(self.count, 1)
        sums = np.rint(self.mean * count)
        remainder = sums - np.rint(sums / count) * count
        correction = np.outer(remainder, remainder) / count
        return Moments(
            self.count, sums / count, np.rint(self.scatter + correction) - correction
        )

    def select(self, indices: Sequence[int]) -> Self:
        scatter = self.scatter[..., indices, :][..., indices]
        return Moments(self.count, self.mean[..., indices], scatter)

    def rescale(self, centre: np.ndarray, divisor: np.ndarray) -> Self:
        """Return the moments of `(value - centre) / divisor`."""
        scatter = self.scatter / divisor[..., :, None] / divisor[..., None, :]
        return Moments(self.count, (self.mean - centre) / divisor, scatter)

    def correlation(self) -> np.ndarray:
        """Return a single group's Pearson correlation matrix, with NaN for constant columns."""
        sum_squares = np.diag(self.scatter)
        sum_squares = np.where(sum_squares > 0, sum_squares, np.nan)
        symmetric_scatter = (self.scatter + self.scatter.T) / 2
        return np.clip(
            symmetric_scatter / np.sqrt(np.outer(sum_squares, sum_squares)), -1, 1
        )


def compute_grouped_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with a packed `moments` array. Columns must be numeric and non-null.

    Each matrix row is aggregated as a separate group, because a single aggregation over every pair
    of columns would be too wide for Spark's code generation.
    """
    doubles_df = df.select(*keys, *(col(name).cast("double") for name in columns))
    exploded_df = doubles_df.select(
        "*", posexplode(array(*columns)).alias("_line", "_value")
    )
    value = col("_value")
    has_variance = F.min(value) < F.max(value)
    summary = array(
        F.count(value).cast("double"),
        when(has_variance, avg(value)).otherwise(F.min(value)),
        has_variance.cast("double"),
        *(covar_pop(value, name) for name in columns),
    )
    sorted_summaries = sort_array(collect_list(struct("_line", "_summary")))
    return (
        exploded_df.groupBy(*keys, "_line")
        .agg(summary.alias("_summary"))
        .groupBy(*keys)
        .agg(flatten(sorted_summaries["_summary"]).alias("moments"))
    )


def compute_table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns` over the entire DataFrame."""
    [(packed,)] = compute_grouped_moments(df, [], columns).collect()
    return (
        Moments.unpack(np.array(packed), len(columns))
        if packed
        else Moments.empty(len(columns))
    )
