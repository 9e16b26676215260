"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` contains the `documents`, `labels` and `benchmark` tables. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, xxhash64

from gradecast.llm.decontamination import drop_contaminated_documents
from gradecast.llm.jaccard_join import drop_near_duplicates
from gradecast.llm.line_copies import find_source_near_duplicates
from gradecast.llm.line_dedup import remove_repeated_lines
from gradecast.llm.packing import pack_documents, explode_pieces
from gradecast.llm.quality import quality_score
from gradecast.llm.queries import (
    MIN_QUALITY,
    TOKENIZER,
    train_quality_model,
    read_table,
)
from gradecast.llm.support.documents import join_on_document_key, get_unused_column_name
from gradecast.llm.support.encoding import resolve_tokenizer_path
from gradecast.operators.joins import broadcast_if_few
from gradecast.session import build_session
from gradecast.storage import new_work_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including those with null, empty or blank text.

    The score depends only on a row's full text, so duplicate rows are all kept or all dropped.
    """
    return docs.filter(
        quality_score(train_quality_model(spark, docs, sf_dir)) >= MIN_QUALITY
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents left empty are dropped. So are documents that lose lines to a near-duplicate, because
    the next stage would no longer match the remaining fragment. A remainder shorter than one
    shingle has no duplicate shingles, so it is kept. No Python runs on the executors.

    Null and empty texts pass through unchanged. Rows with the same id and text count as one document.
    """
    hash_col = get_unused_column_name(docs, "copy_hash")
    duplicates_df = find_source_near_duplicates(docs, SHINGLE_WORDS, MIN_SIMILARITY)
    flagged_df = join_on_document_key(
        docs, broadcast_if_few(duplicates_df.withColumn(hash_col, col("text_hash")))
    )
    has_shingle = col("text").rlike(rf"^\s*+(?:\S++\s++){{{SHINGLE_WORDS - 1}}}\S")
    is_fragment = (
        isnotnull(hash_col) & (col(hash_col) != xxhash64("text")) & has_shingle
    )
    cleaned_df = (
        remove_repeated_lines(flagged_df, min_lines=1)
        .filter(~is_fragment)
        .drop(hash_col)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Exact duplicate rows are reduced to one. A null id is kept only if its group has no other id.
    Texts without words are never grouped.
    """
    return drop_near_duplicates(docs, width=SHINGLE_WORDS, threshold=MIN_SIMILARITY)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its ids and position.

    A null or empty text yields only the end token. A long text spans several sequences.
    """
    # Keep the cache small because the earlier stages have already filled the executor heaps.
    sequences_df = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=1, cached_pieces=1 << 19
    )
    return explode_pieces(sequences_df)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared folder."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
