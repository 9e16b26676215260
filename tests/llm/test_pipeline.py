from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    frame,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

FOOTER = f"\n{generate_text('footer', 18)}\n{generate_text('notice', 9)}"
BENCHMARK_ITEM = generate_text("test item", 27)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 90) + "\n" + generate_text(f"more {doc_id}", 45))
    for doc_id in range(100, 160)
]
# These texts are intentionally corrupted.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 80).upper().replace(" ", "!! "))
    for doc_id in range(200, 220)
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    injected_docs = [
        (300, generate_text(300, 90) + FOOTER),
        (301, generate_text(301, 90) + FOOTER),
        (302, CLEAN_DOCS[0][1]),
        (303, replace_random_words(CLEAN_DOCS[1][1], 0, 1)),
        (304, f"{generate_text(304, 45)} {BENCHMARK_ITEM}"),
    ]
    documents = frame(
        spark, make_edge_case_rows() + CLEAN_DOCS + LOW_QUALITY_DOCS + injected_docs
    )
    documents.withColumn("n_chars", length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_pipeline_applies_all_stages(spark, tables, tokenizer):
    token_ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, tables).orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    hf_tokenizer = Tokenizer.from_file(tokenizer)
    texts = {
        doc_id: hf_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    expected = {
        **dict(CLEAN_DOCS),
        300: generate_text(300, 90) + FOOTER,
        301: generate_text(301, 90),
    }
    assert {
        doc_id: texts[doc_id] for doc_id in texts if doc_id in range(100, 400)
    } == expected
    assert [texts.get(doc_id) for doc_id in (1, 2, 3)] == [None] * 3
    assert [texts[doc_id] for doc_id in (4, 7)] == [
        dict(make_edge_case_rows())[doc_id] for doc_id in (4, 7)
    ]


def test_line_dedup_recomputes_n_chars(spark, tables):
    documents = frame(spark, [(1, "é" + FOOTER), (2, "à" + FOOTER)]).withColumn(
        "n_chars", lit(0)
    )
    cleaned = corpus_pipeline.delete_repeated_lines(spark, documents, tables)
    assert dict(cleaned.select("doc_id", "n_chars").collect()) == {
        1: 1 + len(FOOTER),
        2: 1,
    }


def test_line_dedup_removes_duplicate_paragraph_and_entire_near_duplicate(
    spark, tables
):
    paragraph = generate_text("paragraph", 120)
    ending = generate_text("ending", 30)
    above = generate_text("above", 20)
    below = generate_text("below", 20)
    rows = [
        (1, f"{paragraph}\n{ending}"),
        (2, f"{above}\n{paragraph}\n{below}"),
        (3, f"{paragraph}\n{replace_random_words(ending, 0, 1)}"),
    ]
    cleaned = corpus_pipeline.delete_repeated_lines(spark, frame(spark, rows), tables)
    assert to_sorted_tuples(cleaned, "doc_id", "text") == [
        rows[0],
        (2, f"{above}\n{below}"),
    ]


def test_line_dedup_detects_near_duplicates_without_python_udfs(
    spark, tables, monkeypatch
):
    shared_line = " ".join(f"w{i}" for i in range(44))
    rows = [
        (None, f"{shared_line}\na b c d e"),
        (2, f"{shared_line}\nf g h i j"),
        (2, f"{shared_line}\nf g h i j"),
        (3, f"{shared_line}\nk l m n o p"),
        (4, f"{shared_line}\nA\tB  C D E q r s t u v"),
    ]
    documents = frame(spark, rows)
    for method_name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(documents), method_name, None)
    cleaned = corpus_pipeline.delete_repeated_lines(spark, documents, tables)
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        None: rows[0][1],
        3: "k l m n o p",
    }


def test_line_dedup_removes_short_duplicate_between_unique_lines(spark, tables):
    rows = [(1, "a\nShare this\nb"), (2, "c\nShare this\nd")]
    cleaned = corpus_pipeline.delete_repeated_lines(spark, frame(spark, rows), tables)
    assert to_sorted_tuples(cleaned, "doc_id", "text") == [rows[0], (2, "c\nd")]


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_preserves_schema_on_empty_table(spark, tables, name, stage):
    empty_df = spark.read.parquet(f"{tables}/documents.parquet").where(lit(False))
    result = stage(spark, empty_df, tables)
    assert result.count() == 0
    assert name == "packing" or result.dtypes == empty_df.dtypes
