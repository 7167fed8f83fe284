"""The tokenizer that the byte-level ids are compared with."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def byte_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
