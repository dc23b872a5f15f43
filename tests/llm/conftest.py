"""Shared fixtures for the sample corpus and tokenizer vocabularies."""

from pathlib import Path

import pytest
import tiktoken

from strata.llm import vocabulary
from strata.llm.stretches import SPLIT_PATTERN


@pytest.fixture(scope="session")
def corpus(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return vocabulary.read_ranks(vocabulary.tokenizer_file(vocabulary.RANKS))


@pytest.fixture(scope="session")
def tiktoken_ids(ranks):
    reference = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference.encode_ordinary
