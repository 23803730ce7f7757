"""Reference tokenizer fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from wardlight.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER))


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
