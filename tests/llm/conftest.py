import pytest
from tokenizers import Tokenizer

from gradecast.llm.support.encoding import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a whole text to token IDs directly with `tokenizers`."""
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
