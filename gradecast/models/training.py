"""Training data preparation: a single train/test split, input scaling and per-fold moments."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bit_xor, col, count, xxhash64
from pyspark.sql.types import IntegralType

from gradecast.columns import MODEL_INPUTS
from gradecast.models.least_squares import input_scaling
from gradecast.models.model import Scaling
from gradecast.operators.moments import Moments, compute_grouped_moments
from gradecast.operators.split import FOLDS, SEED, TEST_PERCENT, assign_splits
from gradecast.storage import checkpoint

# Partition counts for iterative fits depend only on the data, so any cluster gives the same model.
ROWS_PER_PARTITION = 20_000
MIN_PARTITIONS = 2
MAX_PARTITIONS = 1_024
# Even a tiny partition costs a task and a full set of partial sums in each of hundreds of passes.
# Once there are this many, grow them to FULL_PARTITION_ROWS before adding more.
SMALL_PARTITIONS = 8
FULL_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class TrainingSet:
    """Unscaled train and test `rows`, with the moments of the scaled inputs and the grade."""

    rows: DataFrame
    scaling: Scaling
    folds: dict[int, Moments]
    test: Moments
    seed: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        seed: int = SEED,
        test_percent: int = TEST_PERCENT,
        num_folds: int = FOLDS,
    ) -> Self:
        """Split rows of `learner_id`, inputs and `grade`, and fit scaling on the train split."""
        columns = [*inputs, "grade"]
        input_df = df.select("learner_id", *columns)
        split_df = checkpoint(
            assign_splits(
                input_df, seed=seed, test_percent=test_percent, folds=num_folds
            )
        )
        empty_moments = Moments.empty(len(columns))
        fold_moments = dict.fromkeys([None, *range(1, num_folds + 1)], empty_moments)
        for fold, packed in compute_grouped_moments(
            split_df, ["fold"], columns
        ).collect():
            fold_moments[fold] = Moments.unpack(np.array(packed), len(columns))
        test_moments = fold_moments.pop(None)
        train_moments = sum(fold_moments.values(), empty_moments)
        if all(
            isinstance(split_df.schema[name].dataType, IntegralType) for name in columns
        ):
            train_moments = train_moments.of_whole_numbers()
        centres, divisors = input_scaling(train_moments)
        return cls(
            split_df,
            Scaling(list(inputs), centres[:-1].tolist(), divisors[:-1].tolist()),
            {
                fold: moments.rescale(centres, divisors)
                for fold, moments in fold_moments.items()
            },
            test_moments.rescale(centres, divisors),
            seed,
        )

    @property
    def inputs(self) -> Sequence[str]:
        return self.scaling.inputs

    @property
    def train_count(self) -> int:
        return int(self.train().count)

    @property
    def test_count(self) -> int:
        return int(self.test.count)

    def require(self, train_rows: int) -> Self:
        if self.train_count < train_rows:
            raise ValueError(
                f"Need {train_rows} or more train rows, found {self.train_count}"
            )
        return self

    def train(self, held_out: int | None = None) -> Moments:
        """Return the moments of the train split, excluding the `held_out` fold if given."""
        fold_moments = (
            moments for fold, moments in self.folds.items() if fold != held_out
        )
        return sum(fold_moments, Moments.empty(len(self.inputs) + 1))

    def train_rows(self) -> DataFrame:
        train_df = self.rows.filter(col("split") == "train")
        return train_df.select(
            "shuffle_rank", "fold", "grade", *self.scaling.unscaled()
        )

    def profiles(self, *keys: str) -> DataFrame:
        """Group train rows by inputs and `keys`, with a row count (`copies`) and `mean_grade`.

        The inputs are low-cardinality counts, so a large table has far fewer groups than rows,
        which reduces the data an iterative fit reads in each pass.
        """
        row_count = count("*").cast("double").alias("copies")
        grouped = self.train_rows().groupBy(*self.inputs, *keys)
        return grouped.agg(row_count, avg("grade").alias("mean_grade"))

    def arrange(self, profiles_df: DataFrame) -> DataFrame:
        """Checkpoint profiles for iterative fits, with deterministic partitioning and row order."""
        small_partitions = min(self.train_count // ROWS_PER_PARTITION, SMALL_PARTITIONS)
        target_partitions = max(
            small_partitions, -(-self.train_count // FULL_PARTITION_ROWS)
        )
        num_partitions = min(max(target_partitions, MIN_PARTITIONS), MAX_PARTITIONS)
        repartitioned_df = profiles_df.repartition(num_partitions, *profiles_df.columns)
        return checkpoint(repartitioned_df.sortWithinPartitions(*profiles_df.columns))

    def fingerprint(self) -> str:
        """Return a fingerprint that changes with any row, its split, its fold or the seed."""
        [(digest,)] = self.rows.agg(bit_xor(xxhash64(*self.rows.columns))).collect()
        return f"{','.join(self.inputs)}:{self.seed}:{digest}"
