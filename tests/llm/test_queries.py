import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gradecast.llm import queries
from tests.helpers import assert_same_rows


def run_sql(query, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = connection.sql(query)
    return result.columns, result.fetchall()


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def encoded(small_tables, library_ids):
    _, rows = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", small_tables
    )
    return {doc_id: library_ids(text) for doc_id, text in rows}


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "deduplicated_lines", "repeated_span_digests"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    result = getattr(queries, name)(spark, medium_tables)
    columns, expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), medium_tables)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_embedding_link_counts_match_exact_similarity_join(spark, medium_tables):
    _, expected = run_sql(
        "SELECT a.vec_id, count(*) - 1 FROM embeddings a JOIN embeddings b "
        "ON list_cosine_similarity(a.embedding, b.embedding) >= 0.9 GROUP BY a.vec_id",
        medium_tables,
    )
    assert_same_rows(
        queries.embedding_groups(spark, medium_tables).select("vec_id", "n_links"),
        expected,
    )


def test_quality_model_accuracy_on_held_out_documents(spark, medium_tables):
    scores = queries.quality_scores(spark, medium_tables)
    rows = scores.join(
        queries.read_table(spark, medium_tables, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_contamination_flags_documents_containing_benchmark_items(spark, medium_tables):
    _, expected = run_sql(
        r"""WITH
        d AS (SELECT doc_id, lower(regexp_replace(text, '[^\pL\pN]+', ' ', 'g')) t FROM documents),
        b AS (SELECT trim(lower(regexp_replace(text, '[^\pL\pN]+', ' ', 'g'))) t FROM benchmark)
        SELECT DISTINCT doc_id FROM d JOIN b ON contains(d.t, b.t)""",
        medium_tables,
    )
    flagged = queries.benchmark_contamination(spark, medium_tables).filter(
        "contaminated"
    )
    assert expected
    assert_same_rows(flagged.select("doc_id"), expected)


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_tables
):
    held_out = queries.language_model_scores(spark, medium_tables).filter("held_out")
    score, baseline_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 7 == 2 for row in held_out.collect())
    assert baseline_score < score < 0


def test_token_file_digests(spark, small_tables, encoded):
    expected, start = [], 0
    for doc_id, token_ids in encoded.items():
        expected.append((doc_id, start, len(token_ids) + 1, checksum([*token_ids, 2])))
        start += len(token_ids) + 1
    assert_same_rows(queries.token_file_digests(spark, small_tables), expected)


def test_packed_pieces(spark, small_tables, encoded):
    pieces = queries.packed_pieces(spark, small_tables).collect()
    for piece in pieces:
        token_ids = [*encoded[piece.doc_id], 1]
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(len(token_ids) + 1 for token_ids in encoded.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2048)


def test_token_counts(spark, small_tables, encoded):
    expected = [
        (doc_id, len(token_ids), len(token_ids) > 1024)
        for doc_id, token_ids in encoded.items()
    ]
    assert_same_rows(
        queries.token_counts(spark, small_tables).drop("n_bytes"), expected
    )
