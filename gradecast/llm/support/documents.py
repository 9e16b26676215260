"""Helpers for keying documents with null or duplicate ids and joining results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    octet_length,
    xxhash64,
    zeroifnull,
)

from gradecast.operators.joins import BROADCAST_ROWS

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`. Rows with the same id and text share a key."""
    return select_id_and_text(documents, xxhash64("text").alias("text_hash"))


def get_unused_column_name(documents: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in documents.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` on `DOCUMENT_KEY`, adding its non-key columns. AQE handles skewed keys."""
    doc_id, text_hash = (
        get_unused_column_name(documents, f"found_{name}") for name in DOCUMENT_KEY
    )
    renamed = results.withColumnsRenamed(dict(zip(DOCUMENT_KEY, (doc_id, text_hash))))
    join_condition = col("doc_id").eqNullSafe(col(doc_id)) & (
        xxhash64("text") == col(text_hash)
    )
    return documents.join(renamed, join_condition, how).drop(doc_id, text_hash)


def broadcast_if_small(df: DataFrame, array_column: str) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its total array size is small enough."""
    total_elements = df.agg(zeroifnull(F.sum(array_size(array_column)))).first()[0]
    return broadcast(df) if total_elements <= BROADCAST_ROWS else df


def count_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0
