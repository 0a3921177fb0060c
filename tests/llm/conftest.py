"""Dataset fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus dataset with empty tables and return its path."""
    return corpora.write_tables(tmp_path_factory.mktemp("empty_corpus"), {})
