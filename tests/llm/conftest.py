"""Small corpus fixtures for testing the corpus operators."""

from __future__ import annotations

import pandas as pd
import pytest

from holdfast.functions.sql import quote_identifier
from holdfast.sources.tables import table_path
from tests.llm.made_up import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, SCHEMA


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a corpus from texts, with sequential ids starting at 0."""
    return lambda texts: frame(enumerate(texts), "doc_id BIGINT, text STRING")


@pytest.fixture(scope="session")
def odd(spark, frame, tmp_path_factory):
    """Return edge-case documents with nulls in every standard column, plus extra columns that conflict with operator columns."""
    rows = [
        (
            doc_id,
            text,
            *((None, None, None) if i % 3 == 0 else ("en", "web", len(text or ""))),
        )
        for i, (doc_id, text) in enumerate(EDGE_CASE_TEXTS)
    ]
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    frame(rows, SCHEMA).selectExpr(
        "*", *(f"'mine' AS {quote_identifier(name)}" for name in CONFLICTING_COLUMNS)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("doc_id = 404")


@pytest.fixture(scope="session")
def documents(small_dir):
    """Return the input documents left-joined to their labels, indexed by ``doc_id``."""
    docs, labels = (
        pd.read_parquet(table_path(small_dir, name)) for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()
