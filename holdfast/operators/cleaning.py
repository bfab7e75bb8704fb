"""Data cleaning and data quality checks for raw tables."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from holdfast.functions.sql import (
    Scalar,
    balanced_sum,
    to_column_map,
    quote_identifier,
    quote_identifiers,
    is_in,
    literal,
    to_aliased_columns,
)
from holdfast.functions.values import nullify_missing_values, to_number
from holdfast.session import get_shuffle_partitions

# Column roles that can be used as model features or as the target.
MODELLING_ROLES = ("categorical", "numeric", "target")

# Target number of rows per task for duplicate detection, regardless of table size.
_COMPARED_ROWS_PER_TASK = 100_000
# Number of hash buckets in the preliminary count that detects heavily duplicated rows.
_DEDUP_BUCKETS = 16_384


def blank_row_condition(df: DataFrame, ignore: Collection[str] = ()) -> str:
    """Build a SQL predicate that is true when every column not in ``ignore`` is missing."""
    value_exprs = nullify_missing_values(
        df.schema, [name for name in df.columns if name not in ignore]
    )
    return "(" + " AND ".join(f"{expr} IS NULL" for expr in value_exprs.values()) + ")"


def drop_blank_rows(df: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Drop rows where every column not in ``ignore`` is missing."""
    return df.filter(f"NOT {blank_row_condition(df, ignore)}")


def drop_by_role(
    df: DataFrame, roles: Mapping[str, str], keep: Collection[str] = MODELLING_ROLES
) -> DataFrame:
    """Drop columns whose role is not in ``keep``, such as identifiers and columns that leak the target.

    Columns without a role, such as the key, are retained.
    """
    return df.drop(*(name for name, role in roles.items() if role not in keep))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers. Values that are not finite decimals become null."""
    return df.withColumns(
        to_column_map({name: to_number(quote_identifier(name)) for name in columns})
    )


def fill_constant(df: DataFrame, fill_values: Mapping[str, Scalar]) -> DataFrame:
    """Fill missing values with the constant given for each column."""
    value_exprs = nullify_missing_values(df.schema, fill_values)
    return df.withColumns(
        to_column_map(
            {
                name: f"coalesce({value_exprs[name]}, {literal(fill_values[name])})"
                for name in fill_values
            }
        )
    )


def cast_integers(
    df: DataFrame, columns: Sequence[str], kind: str = "BIGINT"
) -> DataFrame:
    """Cast whole-number columns to the integer type ``kind``."""
    return df.withColumns(
        to_column_map(
            {name: f"CAST({quote_identifier(name)} AS {kind})" for name in columns}
        )
    )


def find_coercion_failures(df: DataFrame, column: str, explained_by: str) -> DataFrame:
    """Return the rows where ``column`` is non-null but cannot be parsed as a number.

    ``explained`` flags the rows that match the ``explained_by`` predicate. ``failure_count`` and
    ``all_explained`` are aggregated over all failures and repeated on every row.
    """
    quoted_column = quote_identifier(column)
    failures_df = df.filter(
        f"{quoted_column} IS NOT NULL AND {to_number(quoted_column)} IS NULL"
    ).select("*", *to_aliased_columns(explained=f"coalesce({explained_by}, false)"))
    failure_count, all_explained = failures_df.selectExpr(
        "count(*)", "count_if(NOT explained) = 0"
    ).first()
    return failures_df.withColumns(
        to_column_map(
            failure_count=f"bigint({failure_count})",
            all_explained=literal(all_explained),
        )
    )


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates on ``columns``. All kinds of missing value compare equal."""
    return _count_row_occurrences(
        df.select(*to_aliased_columns(nullify_missing_values(df.schema, columns)))
    ).selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_count",
        "coalesce(sum(_copies), 0) - count(*) AS repeat_count",
        "coalesce(max(_copies), 0) AS largest_group",
    )


def _count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``_copies``.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory for no benefit. They are
    repartitioned first, with the partition count scaled to the row count. Only hot buckets, which contain heavily
    duplicated rows, are aggregated before the shuffle.
    """
    columns = quote_identifiers(rows.columns)
    count_aggs = to_aliased_columns(_copies="count(*)")
    bucket_expr = f"pmod(xxhash64({', '.join(columns)}), {_DEDUP_BUCKETS})"
    bucket_sizes = dict(
        rows.groupBy(*to_aliased_columns(_bucket=bucket_expr)).count().collect()
    )
    total_rows = sum(bucket_sizes.values())
    if total_rows <= _COMPARED_ROWS_PER_TASK:
        return rows.groupBy(*columns).agg(*count_aggs)
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > max(_COMPARED_ROWS_PER_TASK, 2 * total_rows / _DEDUP_BUCKETS)
    ]
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(total_rows / _COMPARED_ROWS_PER_TASK),
    )
    cold_counts_df = (
        rows.filter(f"NOT {is_in(bucket_expr, hot_buckets)}")
        .repartition(num_partitions, *columns)
        .groupBy(*columns)
        .agg(*count_aggs)
    )
    return cold_counts_df.unionByName(
        rows.filter(is_in(bucket_expr, hot_buckets)).groupBy(*columns).agg(*count_aggs)
    )


def validate_table(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return a one-row summary of the table's shape, missing values, class counts and readiness for training."""
    columns = [name for name in df.columns if name != key]
    num_string_columns = sum(
        isinstance(df.schema[name].dataType, StringType) for name in columns
    )
    missing_count_expr = balanced_sum(
        [
            f"int({expr} IS NULL)"
            for expr in nullify_missing_values(df.schema, columns).values()
        ]
    )
    return (
        df.select(
            *to_aliased_columns(gaps=missing_count_expr, label=quote_identifier(label))
        )
        .selectExpr(
            "count(*) AS row_count",
            f"{len(columns)} AS column_count",
            f"{num_string_columns} AS text_columns",
            "coalesce(sum(gaps), 0) AS missing_cells",
            "count_if(gaps > 0) AS incomplete_rows",
            "count_if(label = 0) AS negatives",
            "count_if(label = 1) AS positives",
        )
        .selectExpr(
            "*",
            "text_columns = 0 AND missing_cells = 0 AND negatives > 0 AND positives > 0 AS is_model_ready",
        )
    )
