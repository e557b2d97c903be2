"""Tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from clustermill.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def job_tokenizer(tmp_path, monkeypatch):
    """Return the tokenizer the jobs load, using a minimal BPE stub if ``TOKENIZER_DIR`` is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        merges = [
            ("k", "a"),
            ("l", "o"),
            ("m", "i"),
            ("ka", "lo"),
            ("Ġ", "ka"),
            ("n", "e"),
        ]
        tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
        tokenizer = Tokenizer(
            models.BPE({token: i for i, token in enumerate(tokens)}, merges)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        tokenizer.save(str(tmp_path / TOKENIZER_FILE))
        monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
