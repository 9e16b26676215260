"""Tokenize text, caching token ids so that repeated words are encoded only once.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them, so a
text can be split into pieces at guaranteed pre-token boundaries and each piece's ids cached. For
any other tokenizer, each whole text is a single piece. Token ids always come from the tokenizer
library.
"""

import json
import os
from array import array
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np

from gradecast.llm.support.lookup import MISSING, HashTable
from gradecast.llm.support.tasks import lengths_to_offsets, expand_ranges
from gradecast.llm.support.words import TextBatch, in_range, is_space

MAX_CACHED_PIECES = 1 << 21
_IDS_PER_PIECE = 4
_PIECES_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Wraps a tokenizers `.json` file or a sentencepiece `.model` file with a bounded cache.

    The file is read on the driver. The tokenizer and cache are initialized lazily in each worker.
    No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, path: str, cached_pieces: int = MAX_CACHED_PIECES):
        self._definition = Path(path).read_bytes()
        self._is_json = not path.endswith(".model")
        self._cuttable = self._is_json and _is_plain_byte_level(
            json.loads(self._definition)
        )
        self._cached_pieces = cached_pieces
        self._entries: HashTable | None = None

    def encode(self, texts: TextBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
        starts, ends, piece_offsets = self.pieces(texts)
        cache_offsets, counts = self.look_up(
            texts, starts, ends, texts.hash(starts, ends)
        )
        ids = np.frombuffer(self._ids, np.uint32)[expand_ranges(cache_offsets, counts)]
        offsets = lengths_to_offsets(counts)[piece_offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def pieces(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end byte of each piece, and per-text offsets into those arrays."""
        is_boundary = np.zeros(len(texts.data), bool)
        if self._cuttable:
            is_boundary[_find_safe_splits(texts.data)] = True
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary[: texts.offsets[-1] + 1])
        return (
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, texts.offsets),
        )

    def look_up(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache offset and token count, encoding and caching any misses."""
        self._make_room(len(hashes))
        entries = self._entries.get(hashes)
        misses = np.flatnonzero(entries == MISSING)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        n_cached = len(self._id_offsets) - 1
        content = texts.data.tobytes()
        ranges = zip(
            starts[misses[first_idx]].tolist(), ends[misses[first_idx]].tolist()
        )
        ids, counts = self._ask(
            [content[start:end].decode(errors="replace") for start, end in ranges]
        )
        self._id_offsets.frombytes(
            (lengths_to_offsets(counts)[1:] + len(self._ids)).tobytes()
        )
        self._ids.extend(ids)
        self._entries.add(new_hashes, n_cached + np.arange(len(new_hashes)))
        entries[misses] = n_cached + inverse
        id_offsets = np.frombuffer(self._id_offsets, np.int64)
        cache_offsets = id_offsets[entries]
        return cache_offsets, id_offsets[entries + 1] - cache_offsets

    @property
    def vocabulary_size(self) -> int:
        return (
            self._library.get_vocab_size()
            if self._is_json
            else self._library.vocab_size()
        )

    def _make_room(self, n_pieces: int) -> None:
        """Create the cache, or reset it if it could overflow. Frequent pieces are soon recached."""
        if (
            self._entries is None
            or len(self._id_offsets) + n_pieces > self._entries.capacity
            or len(self._ids) > _IDS_PER_PIECE * self._cached_pieces
        ):
            self._entries = None
            self._ids, self._id_offsets = array("I"), array("q", [0])
            self._entries = HashTable(max(self._cached_pieces, n_pieces))

    def _ask(self, pieces: list[str]) -> tuple[array, np.ndarray]:
        """Tokenize `pieces` and return the concatenated ids and the token count of each piece."""
        if not self._cuttable:
            id_lists = [self._ids_of(piece) for piece in pieces]
            return array("I", chain.from_iterable(id_lists)), np.array(
                [len(ids) for ids in id_lists]
            )
        ids = array("I")
        for batch in batched(pieces, _PIECES_PER_CALL):
            ids.extend(self._ids_of(batch, is_pretokenized=True))
        token_offsets = lengths_to_offsets(
            self._token_bytes[np.frombuffer(ids, np.uint32)]
        )
        piece_offsets = lengths_to_offsets(
            np.array([len(piece.encode()) for piece in pieces])
        )
        return ids, np.diff(np.searchsorted(token_offsets, piece_offsets))

    def _ids_of(self, text, **options) -> list[int]:
        if not self._is_json:
            return self._library.encode(text)
        return self._library.encode_batch_fast(
            [text], add_special_tokens=False, **options
        )[0].ids

    @cached_property
    def _library(self):
        if not self._is_json:
            from sentencepiece import SentencePieceProcessor

            return SentencePieceProcessor(model_proto=self._definition)
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._library.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._library.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a byte-level BPE tokenizer for which `_find_safe_splits` is valid."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or any(
                character.isspace() or character in ".,"
                for character in token["content"]
            )
            for token in config.get("added_tokens", ())
        )
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Find whitespace after a visible character, and commas or periods after a letter or digit."""
    candidates = np.flatnonzero(
        is_space(data) | (data == ord(",")) | (data == ord("."))
    )
    prev_bytes = data[candidates - 1]
    is_visible = prev_bytes > ord(" ")
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
    multibyte_idx = np.flatnonzero(prev_bytes >= 0x80)
    is_visible[multibyte_idx] = (
        data[candidates[multibyte_idx] - 2] != 0xC2
    ) & ~in_range(data[candidates[multibyte_idx] - 3], "\xe1", "\xe3")
    is_alphanumeric = in_range(prev_bytes | 32, "a", "z") | in_range(
        prev_bytes, "0", "9"
    )
    return candidates[np.where(is_space(data[candidates]), is_visible, is_alphanumeric)]
