"""Shared tokenizer fixtures for the corpus tests, and a check that no Python runs on executors."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from hemline.llm.tokenizer import tokenizer_path
from tests.llm.support import get_physical_plan


@pytest.fixture(scope="session")
def word_bpe_file():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_bpe_file():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids(word_bpe_file):
    tokenizer = Tokenizer.from_file(word_bpe_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that a result and its checkpoints use no Python operators, Cartesian or nested loop joins."""
    original_checkpoint = DataFrame.checkpoint

    def check_plan(df):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
        )
        return df

    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )
    return check_plan
