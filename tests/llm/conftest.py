"""Document DataFrame fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    build_edge_case_documents,
)


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame of texts, using each text's index as ``doc_id``."""
    return lambda *texts: table("doc_id bigint, text string", *enumerate(texts))


@pytest.fixture
def odd_docs(table):
    """Return the edge-case documents with added collision-prone columns, all set to 'extra'."""
    return table(DOCUMENT_SCHEMA, *build_edge_case_documents()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


@pytest.fixture
def no_docs(table):
    return table(DOCUMENT_SCHEMA)
