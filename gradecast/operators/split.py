"""Deterministic shuffling, train/test splitting and fold assignment for labelled rows.

`randomSplit` gives only approximate sizes and depends on how the rows are partitioned. Here the
sizes are exact and the assignment depends only on the data and the seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    md5,
    monotonically_increasing_id,
    when,
)

from gradecast.operators.ordering import with_running_total
from gradecast.storage import checkpoint

SEED = 42
TEST_PERCENT = 30
FOLDS = 5


def shuffle(df: DataFrame, within: Sequence[str] = (), seed: int = SEED) -> DataFrame:
    """Add a 1-based `shuffle_rank` and a `group_rows` count for each `within` group.

    Rows are ordered by the MD5 hash of the seed and learner ID, then by learner ID and grade.
    """
    digest = md5(concat(lit(f"{seed}:"), col("learner_id").cast("string")))
    # The ID breaks ties between duplicate rows. Checkpointing keeps it stable on executor loss.
    row_id = monotonically_increasing_id()
    keyed = checkpoint(
        df.withColumns({"_all": lit(True), "_digest": digest, "_copy": row_id})
    )
    sort_cols = ["_digest", "learner_id", "grade", "_copy"]
    return with_running_total(keyed, within or ["_all"], sort_cols, lit(1)).select(
        (col("total_before") + 1).alias("shuffle_rank"),
        *df.columns,
        col("group_total").alias("group_rows"),
    )


def assign_splits(
    df: DataFrame,
    within: Sequence[str] = (),
    seed: int = SEED,
    test_percent: int = TEST_PERCENT,
    folds: int = FOLDS,
) -> DataFrame:
    """Add `shuffle_rank`, `split` and `fold`, for the whole table or for each `within` group.

    The first `test_percent` percent of the shuffled rows, rounded up, form the test split and have
    a null fold. The rest are divided into contiguous folds whose sizes differ by at most one.
    """
    rank = col("shuffle_rank")
    group_size = col("group_rows")
    test_size = _integer_divide(group_size * test_percent + 99, lit(100))
    shuffled = shuffle(df, within, seed).withColumns(
        {"_index": rank - test_size - 1, "_train_rows": group_size - test_size}
    )
    index = col("_index")
    train_size = col("_train_rows")
    fold_size = _integer_divide(train_size, lit(folds))
    remainder = train_size % folds
    fold = when(
        index < remainder * (fold_size + 1), _integer_divide(index, fold_size + 1)
    ).otherwise(_integer_divide(index - remainder, fold_size))
    return shuffled.select(
        rank,
        *df.columns,
        when(index < 0, "test").otherwise("train").alias("split"),
        when(index >= 0, fold + 1).cast("int").alias("fold"),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
