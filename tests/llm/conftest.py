from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
