"""Fixtures for the public tokenizer model used in the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from starassay.llm.tokens.codec import DEFAULT_MODEL_FILE


@pytest.fixture(scope="session")
def model_proto() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="session")
def library(model_proto) -> SentencePieceProcessor:
    """Load the default model with the reference sentencepiece library."""
    return SentencePieceProcessor(model_proto=model_proto)
