"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.queries import TOKENIZER_FILE
from ledgerlake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import frame


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """A reference encoder that gets a full text's token ids directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_rows():
    """Rows with edge-case texts, a very long text, a duplicate, a null id and min/max ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(generate_words("long", 200_000))),
        (60, "a row that comes twice"),
        (60, "a row that comes twice"),
        (None, "a row without an id"),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, odd_rows))


@pytest.fixture(scope="session")
def no_documents(spark):
    return frame(spark, DOCUMENT_SCHEMA, [])
