"""Shared fixtures for the corpus tests."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import Column
from tokenizers import Tokenizer

from dockhand.llm.queries import TOKENIZER_FILE
from dockhand.llm.vocabulary import load_vocabulary
from tests.llm.texts import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_file):
    return load_vocabulary(spark, tokenizer_file)


@pytest.fixture
def evaluate(table) -> Callable[[Column, Sequence[str | None]], list]:
    """Return a function that evaluates an expression on a `text` column, preserving input order."""

    def evaluate_expression(expression: Column, texts: Sequence[str | None]) -> list:
        df = table(DOCUMENT_SCHEMA, *enumerate(texts)).coalesce(2)
        result = df.select("doc_id", expression.alias("value")).toArrow()
        return result.sort_by("doc_id")["value"].to_pylist()

    return evaluate_expression
