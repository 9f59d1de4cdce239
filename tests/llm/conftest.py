"""Reference tokenizer fixture for the encoder tests."""

import pytest
from tokenizers import Tokenizer

from leafstack.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs with the ``tokenizers`` library, treating null as empty."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
