"""Tests for exact deduplication, including hash collisions."""

import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.exact import ascii_lower, exact_duplicates, md5_bytes
from holdfast.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.comparison import row_multiset, collect_sorted_by_id


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{table_path(small_dir, 'documents')}')"
        )
        expected = connection.sql(jobs.DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(jobs.duplicate_groups(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, F.length], ids=["md5", "colliding"]
)
def test_groups_only_byte_identical_normalised_texts(corpus, content_hash):
    texts = ["Été", "été", "ÉTé", "abc", "ABC", "abc ", "abd", *["hot"] * 500]
    result = collect_sorted_by_id(
        exact_duplicates(corpus(texts), ascii_lower, content_hash=content_hash)
    )
    assert result.keep_id.tolist() == [0, 1, 0, 3, 3, 5, 6, *[7] * 500]
    assert result.group_size.tolist() == [2, 1, 2, 2, 2, 1, 1, *[500] * 500]
    assert result.index[result.kept].tolist() == [0, 1, 3, 5, 6, 7]
    assert result.text_sha256[2] == hashlib.sha256("Été".encode()).hexdigest()


def test_case_sensitive_dedup_can_keep_largest_id(corpus):
    assert collect_sorted_by_id(
        exact_duplicates(corpus(["a", "A", "a"]), keep="largest")
    ).keep_id.tolist() == [2, 1, 2]


def test_handles_edge_cases_and_empty_input(odd, empty):
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (-8, 3, 4, 5)]
    null_or_empty = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicates = [
        (6, 6, 4, True),
        (7, 6, 4, False),
        (7, 6, 4, False),
        (None, 6, 4, False),
    ]
    assert row_multiset(exact_duplicates(odd).drop("text_sha256")) == Counter(
        singletons + null_or_empty + duplicates
    )
    assert exact_duplicates(empty).collect() == []
