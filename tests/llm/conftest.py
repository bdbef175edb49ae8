"""Fixtures for the test corpus directories."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Run a test against the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
