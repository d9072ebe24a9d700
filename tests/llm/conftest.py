"""Fixtures for the library's text encoder and the underlying tokenizer."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskloom.llm.tokenization import DEFAULT_VOCABULARY, TextEncoder


@pytest.fixture(scope="session")
def encoder(spark) -> TextEncoder:
    return TextEncoder.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference function that encodes a whole text to token ids and appends the EOS id."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
