"""Small synthetic corpora for testing the corpus operators."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, functions as F

from tests.llm.samples import CLASHING_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus(frame) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames of ``doc_id`` and ``text``, with IDs starting at 0."""
    return lambda *texts: frame("doc_id long, text string", *enumerate(texts)).coalesce(
        2
    )


@pytest.fixture(scope="session")
def odd_documents(frame) -> DataFrame:
    """Return the edge-case rows, with extra columns that collide with operator-generated names."""
    extra_columns = {name: F.lit("mine") for name in CLASHING_NAMES}
    return (
        frame(DOCUMENTS_SCHEMA, *EDGE_CASE_ROWS).coalesce(2).withColumns(extra_columns)
    )


@pytest.fixture(scope="session")
def no_documents(frame) -> DataFrame:
    """Return an empty DataFrame with the documents schema."""
    return frame(DOCUMENTS_SCHEMA)
