"""Exact deduplication in pure Spark SQL, using a 128-bit content hash with byte-for-byte verification."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import to_aliased_columns
from holdfast.operators.joins import lookup_join, salted_join, shuffle_join
from holdfast.session import materialize

_KEEP_ID_AGGREGATES = {"smallest": "min(doc_id)", "largest": "max(doc_id)"}


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def md5_bytes(text: Column) -> Column:
    """Return the 16-byte MD5 digest."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are byte-identical after ``normalise``; null is treated as empty. Each group keeps its
    ``smallest`` or ``largest`` id. Rows with a unique hash need no further check. Only the remaining texts are fetched
    and compared, so a hash collision, even a deliberate one, never merges different texts.

    Repeated rows are each counted and get the same result. A row with a null id is counted too, but is kept only if no
    duplicate has an id. Texts are always compared in full, other columns are ignored, and empty input gives empty output.
    """
    if keep not in _KEEP_ID_AGGREGATES:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_ID_AGGREGATES)}")
    text = F.expr("coalesce(string(text), '')")
    normalised_text = normalise(text) if normalise else text
    # Join on the id's hash, which unlike the id is never null. Collisions only cause extra rows to be compared.
    keyed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(doc_id) AS row_key", "text"
    )

    def add_hashes(df: DataFrame) -> DataFrame:
        digests = {
            "content_hash": content_hash(F.col("text")),
            "text_sha256": F.sha2("text", 256),
        }
        return df.withColumn("text", normalised_text).withColumns(digests)

    fingerprints = materialize(add_hashes(keyed_df).drop("text"))
    duplicate_hashes = materialize(
        fingerprints.groupBy("content_hash").count().filter("count > 1").drop("count")
    )
    candidate_keys = materialize(
        lookup_join(fingerprints, duplicate_hashes, ["content_hash"], "row_key")
        .select("row_key")
        .distinct()
    )
    unique_df = shuffle_join(fingerprints, candidate_keys, ["row_key"], "anti")
    singletons = unique_df.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")

    candidates = materialize(
        add_hashes(lookup_join(keyed_df, candidate_keys, ["row_key"], "row_key"))
    )
    groups = candidates.groupBy("content_hash", "text").agg(
        *to_aliased_columns(keep_id=_KEEP_ID_AGGREGATES[keep], group_size="count(*)")
    )
    verified_df = salted_join(
        candidates, groups, ["content_hash", "text"], "row_key"
    ).drop("text")
    return singletons.unionByName(verified_df).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )
