"""Tests for duplicate counting with a bounded number of rows per task."""

from pyspark.sql import functions as F

from holdfast.operators import cleaning


def test_duplicate_counts_are_exact_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_COMPARED_ROWS_PER_TASK", 200)
    # 2,000 row pairs that differ only by 0.0 vs. -0.0, plus 1,000 rows containing only NULL or NaN.
    df = spark.range(0, 5000, 1, 2).selectExpr(
        "IF(id < 4000, string(id DIV 2), NULL) AS name",
        "double(IF(id < 4000, IF(id % 2 = 0, '0.0', '-0.0'), IF(id % 2 = 0, 'NaN', NULL))) AS amount",
    )
    assert tuple(cleaning.count_duplicates(df, df.columns).first()) == (
        5000,
        2001,
        2999,
        1000,
    )
    partition_counts_df = (
        cleaning._count_row_occurrences(df)
        .filter("name IS NOT NULL")
        .groupBy(F.spark_partition_id())
        .sum("_copies")
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 300
