"""Fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import write_tables


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Return a directory of empty corpus tables."""
    return write_tables(tmp_path_factory.mktemp("no-documents"))
