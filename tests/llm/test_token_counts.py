import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gradecast.llm.support.encoding import Encoder, resolve_tokenizer_path
from gradecast.llm.support.lookup import MISSING, build_hash_index
from gradecast.llm.support.words import TextBatch
from gradecast.llm.token_counts import count_tokens
from tests.llm.corpus import frame, make_edge_case_rows, to_sorted_tuples

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0   　​",
    *"aZ9.,'é日🙂|",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return Encoder(tokenizer, cached_pieces=64)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_piecewise_encoding_matches_full_text_encoding(
    forgetful_encoder, library_ids, texts
):
    token_ids, offsets = forgetful_encoder.encode(
        TextBatch.of(pa.array(texts)), end_id=7
    )
    actual = [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]
    assert actual == [[*library_ids(text), 7] for text in texts]


def test_hash_index_resolves_collisions():
    keys = np.arange(100, dtype=np.uint64) << 32
    actual = build_hash_index(keys).get(np.concatenate([keys[::-1], keys + (1 << 50)]))
    assert actual.tolist() == [*range(99, -1, -1), *[MISSING] * 100]


@pytest.mark.parametrize("table_size", [0, 16, 1 << 17])
def test_counts_match_reference_tokenizer_for_any_lookup_table_size(
    spark, tokenizer, library_ids, table_size
):
    counts = count_tokens(frame(spark, make_edge_case_rows()), tokenizer, table_size)
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        [
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text in make_edge_case_rows()
        ]
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_fall_back_to_full_text_encoding(spark, name):
    path = resolve_tokenizer_path(name)
    texts = [text or "" for _, text in make_edge_case_rows()]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    counts = count_tokens(frame(spark, list(enumerate(texts))), path)
    assert to_sorted_tuples(counts, "doc_id", "n_tokens") == list(
        enumerate(map(len, encoded))
    )


def test_count_tokens_does_not_shuffle(spark, tokenizer, small_tables):
    counts = count_tokens(
        spark.read.parquet(f"{small_tables}/documents.parquet"), tokenizer
    )
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark, tokenizer):
    assert count_tokens(frame(spark, []), tokenizer).count() == 0
