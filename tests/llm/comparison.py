"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame

from holdfast.functions.sql import quote_identifiers
from tests.llm.made_up import CONFLICTING_COLUMNS


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, optionally projected to ``columns``."""
    return Counter(
        map(
            tuple, (df.select(*quote_identifiers(columns)) if columns else df).collect()
        )
    )


def collect_sorted_by_id(df: DataFrame) -> pd.DataFrame:
    """Collect the rows into a pandas DataFrame indexed and sorted by ``doc_id``."""
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def assert_extra_columns_preserved(rows) -> None:
    """Assert that every collected row retains its original values in the columns with conflicting names."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
