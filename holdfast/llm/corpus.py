"""Corpus table readers and the conventions shared by all corpus operators.

A corpus is any DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they name.
Those that return the corpus pass its other columns through unchanged, regardless of their names; a column is only
overwritten if it has the same name as a result column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import quote_identifier
from holdfast.operators.joins import lookup_join
from holdfast.session import materialize
from holdfast.sources.tables import repartition_small_input, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with enough partitions to use every core."""
    return repartition_small_input(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``: 0/1 ``quality`` and ``toxic`` labels for a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``embeddings``: a ``vec_id`` and an ``embedding`` per row."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.expr(f"make_valid_utf8(coalesce(string({quote_identifier(column)}), ''))")


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the sanitised text and ``extra_columns``."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        sanitise_text().alias("text"),
        *aliased_columns,
    )


def materialise_and_release(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and clean up its shuffle files, which can far exceed the result's size."""
    copy_df = df.select("*")
    materialised_df = materialize(copy_df)
    copy_df.rdd.cleanShuffleDependencies(blocking=True)
    return materialised_df


def join_doc_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left-join ``results_df``, which has at most one row per id."""
    packed_df = docs.selectExpr("struct(*) AS doc", "bigint(doc_id) AS doc_id")
    return lookup_join(
        packed_df, materialise_and_release(results_df), ["doc_id"], "doc_id", "left"
    )


def unpack_doc_results(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``doc`` struct from ``join_doc_results`` into columns, adding or overwriting those in ``results``."""
    doc = F.col("doc")
    for name, column in results.items():
        doc = doc.withField(name, column)
    return packed_df.select(doc.alias("doc")).select("doc.*")
