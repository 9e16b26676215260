import random
from collections import Counter

import numpy as np
import pytest

from gradecast.llm import packing
from gradecast.llm.packing import SequencePacker, Piece, pack_documents
from tests.llm.corpus import frame, make_edge_case_rows, generate_text


def sum_of_squares(levels, capacity):
    return sum(
        count**2 for level, count in Counter(levels).items() if 0 < level < capacity
    )


def test_bin_selection_minimises_sum_of_squares():
    capacity, rng = 24, random.Random(0)
    packer, levels = SequencePacker(capacity), []
    for doc_id in range(600):
        size = rng.randint(1, capacity)
        candidates = {0: [*levels, size]}
        for index, level in enumerate(levels):
            if level + size <= capacity:
                candidates[level] = [
                    *levels[:index],
                    level + size,
                    *levels[index + 1 :],
                ]
        best_level = min(
            candidates,
            key=lambda level: (sum_of_squares(candidates[level], capacity), -level),
        )
        assert packer.best_level(size) == best_level
        list(packer.add(Piece(doc_id, size, 0, np.zeros(size))))
        levels = [level for level in candidates[best_level] if level < capacity]


def unpack_and_check_sequences(sequences, capacity):
    """Validate each sequence's layout and count (doc_id, doc_tokens, position, token ID) tuples."""
    token_counts = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            indexed_tokens = enumerate(
                token_ids[offset : offset + piece.length], piece.start
            )
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *item) for item in indexed_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens <= capacity
        assert token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [0] * (capacity - offset)
        )
    return token_counts


@pytest.mark.parametrize("top_up", [True, False])
def test_packs_every_token_exactly_once(spark, tokenizer, library_ids, top_up):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(seed, 3 + seed % 70)) for seed in range(200)
    ]
    sequences = pack_documents(
        frame(spark, rows), tokenizer, 1, 200, top_up=top_up
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 1]
        expected.update(
            (doc_id, len(token_ids), *item) for item in enumerate(token_ids)
        )
    assert unpack_and_check_sequences(sequences, 200) == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    if top_up:
        assert sum(sequence.n_tokens < 200 for sequence in sequences) <= 3
    else:
        assert all(
            piece.length == piece.doc_tokens
            for piece in pieces
            if piece.doc_tokens <= 200
        )


def test_underfilled_sequence_count_is_bounded(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "OPEN_TOKENS", 1)
    rows = [(doc_id, " a" * 1_100) for doc_id in range(2_000)]
    sequences = pack_documents(frame(spark, rows, partitions=1), tokenizer, 1).collect()
    assert sum(sequence.n_tokens for sequence in sequences) == 2_000 * 1_101
    assert 2 <= sum(sequence.n_tokens < 2048 for sequence in sequences) <= 3


def test_output_is_independent_of_row_order_within_partition(spark, tokenizer):
    rows = [(seed % 20, generate_text(seed, 5 + seed)) for seed in range(60)]
    forward_result, reversed_result = (
        pack_documents(
            frame(spark, ordered_rows, partitions=1), tokenizer, 1, 128
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_empty_table(spark, tokenizer):
    assert pack_documents(frame(spark, []), tokenizer, 1).count() == 0
