from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from logweir.llm.plans import TOKENIZER_FILE
from logweir.llm.tokens import tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a function that encodes text to token IDs with the `tokenizers` library, treating null as empty."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
