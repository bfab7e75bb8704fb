"""Data profiling reports: table shape, completeness, cardinality and class balance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from holdfast.functions.sql import (
    to_column_map,
    quote_identifier,
    literal,
    to_aliased_columns,
)
from holdfast.functions.values import nullify_missing_values
from holdfast.operators.ordering import rank_report, running_totals, top_per_group
from holdfast.operators.reshape import aggregate_per_column, stack
from holdfast.session import materialize, get_shuffle_partitions, create_small_df

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quartiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000


def table_overview(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and the total, string and numeric column counts of each named table."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        data_types = [field.dataType for field in df.schema]
        return df.select(
            *to_aliased_columns(
                stage_name=literal(name),
                row_count="count(*)",
                column_count=literal(len(data_types)),
                text_columns=literal(
                    sum(isinstance(data_type, StringType) for data_type in data_types)
                ),
                numeric_columns=literal(
                    sum(isinstance(data_type, NumericType) for data_type in data_types)
                ),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_table(name, df) for name, df in stages.items()),
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows ordered by ``key``, tagged as head or tail in ``table_end``."""
    head = (
        df.orderBy(quote_identifier(key))
        .limit(n)
        .selectExpr("'head' AS table_end", "*")
    )
    tail = (
        df.orderBy(F.desc(quote_identifier(key)))
        .limit(n)
        .selectExpr("'tail' AS table_end", "*")
    )
    return head.unionByName(tail)


def profile_columns(
    df: DataFrame, key: str, columns: Sequence[str], num_examples: int = 4
) -> DataFrame:
    """Return each column's type, exact missing and distinct counts, mode and first few distinct values by key."""
    float_columns = {
        name
        for name in columns
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    }
    string_exprs = {
        # Adding zero normalizes -0.0 to 0.0.
        name: f"string({expr} + 0)" if name in float_columns else f"string({expr})"
        for name, expr in nullify_missing_values(df.schema, columns).items()
    }
    level_counts = materialize(
        stack(
            df.select("*", *to_aliased_columns(_key=quote_identifier(key))),
            string_exprs,
            "field_name",
            "value",
            keep=["_key"],
        )
        .groupBy("field_name", "value")
        .agg(*to_aliased_columns(rows="count(*)", first_key="min(_key)"))
    )
    column_stats = level_counts.groupBy("field_name").agg(
        *to_aliased_columns(
            row_count="sum(rows)",
            missing_count="sum(IF(value IS NULL, rows, 0))",
            distinct_count="count(value)",
            top="min(IF(value IS NULL, NULL, struct(-rows AS fewest, value)))",
        )
    )
    first_values = (
        top_per_group(
            level_counts.filter("value IS NOT NULL"),
            ["field_name"],
            ["first_key"],
            num_examples,
        )
        .groupBy("field_name")
        .agg(
            *to_aliased_columns(
                first_values="array_join(sort_array(collect_list(struct(rank_no, value))).value, '|')"
            )
        )
    )
    column_types = [(name, df.schema[name].dataType.simpleString()) for name in columns]
    return (
        create_small_df(
            df.sparkSession, column_types, "field_name STRING, field_type STRING"
        )
        .join(
            F.broadcast(column_stats.join(first_values, "field_name", "left")),
            "field_name",
            "left",
        )
        .fillna(0, ["row_count", "missing_count", "distinct_count"])
        .selectExpr(
            "field_name",
            "field_type",
            "row_count",
            "missing_count",
            "try_divide(100D * missing_count, row_count) AS missing_pct",
            "distinct_count",
            "distinct_count = 1 AS is_constant",
            "top.value AS top_value",
            "-top.fewest AS top_count",
            "first_values",
        )
    )


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-missing count, approximate distinct count and approximate quartiles.

    Scans the table once and shuffles only the sketches.
    """

    def build_aggregates(name: str, expr: str) -> dict[str, str]:
        sketch_expr = f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS})"
        quartiles_expr = f"percentile_approx(double({expr}), array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY})"
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        return {
            "value_count": f"count({expr})",
            "distinct_estimate": f"hll_sketch_estimate({sketch_expr})",
            "quartiles": (
                quartiles_expr if is_numeric else "CAST(NULL AS ARRAY<DOUBLE>)"
            ),
        }

    value_exprs = nullify_missing_values(df.schema, columns)
    # A single task merges the sketches, so coalesce to build one set per core rather than per file split.
    df = df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            get_shuffle_partitions(df.sparkSession),
        )
    )
    return (
        aggregate_per_column(
            df,
            {name: build_aggregates(name, expr) for name, expr in value_exprs.items()},
        )
        .withColumns(
            to_column_map(
                q1="quartiles[0]", median_value="quartiles[1]", q3="quartiles[2]"
            )
        )
        .drop("quartiles")
    )


def _count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        stack(
            df,
            {name: f"string({quote_identifier(name)})" for name in columns},
            "field_name",
            "level_text",
        )
        .filter("level_text IS NOT NULL")
        .groupBy("field_name", "level_text")
        .agg(*to_aliased_columns(row_count="count(*)"))
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count, mode and mode frequency, omitting all-null columns."""
    return (
        _count_levels(df, columns)
        .groupBy("field_name")
        .agg(
            *to_aliased_columns(
                value_count="sum(row_count)",
                distinct_count="count(*)",
                top_value="min(struct(-row_count, level_text)).level_text",
                top_count="max(row_count)",
            )
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and rank of every non-null level in each column, regardless of cardinality."""
    order = [F.desc("row_count"), "level_text"]
    ranked_df = running_totals(
        _count_levels(df, columns),
        ["field_name"],
        order,
        {"place": "1", "rows": "row_count"},
    )
    return ranked_df.selectExpr(
        "field_name",
        "level_text",
        "row_count",
        "row_count / rows_total AS share",
        "int(place) AS rank_no",
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a column, with their share of its non-null rows."""
    quoted_column = quote_identifier(column)
    non_null_df = df.select(quoted_column).filter(f"{quoted_column} IS NOT NULL")
    order = [F.desc("row_count"), quoted_column]
    top_k_df = (
        non_null_df.groupBy(quoted_column)
        .agg(*to_aliased_columns(row_count="count(*)"))
        .orderBy(*order)
        .limit(k)
    )
    share_expr = f"try_divide(row_count, {non_null_df.count()}) AS share"
    return rank_report(top_k_df, order).selectExpr(
        "rank_no", quoted_column, "row_count", share_expr
    )


def class_balance(
    df: DataFrame, label: str, also: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row with the class counts, positive rate, negative-to-positive ratio and any aggregates in ``also``."""
    counts = df.agg(
        *to_aliased_columns(
            also,
            negatives=f"count_if({quote_identifier(label)} = 0)",
            positives=f"count_if({quote_identifier(label)} = 1)",
        )
    )
    return counts.withColumns(
        to_column_map(
            positive_rate="try_divide(positives, negatives + positives)",
            imbalance_ratio="try_divide(negatives, positives)",
        )
    )


def find_constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the columns with exactly one distinct non-missing value, along with that value as a string."""
    aggregates = {
        name: {
            "is_constant": f"min({expr}) = max({expr})",
            "constant_value": f"string(min({expr}))",
        }
        for name, expr in nullify_missing_values(df.schema, columns).items()
    }
    return (
        aggregate_per_column(df, aggregates).filter("is_constant").drop("is_constant")
    )


def missing_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report columns with missing values by descending missing count, with percentages rounded to two decimals."""
    aggregates = {
        name: {"missing_count": f"count(*) - count({expr})", "row_count": "count(*)"}
        for name, expr in nullify_missing_values(df.schema, columns).items()
    }
    return missing_report_from_profile(aggregate_per_column(df, aggregates))


def missing_report_from_profile(profile: DataFrame) -> DataFrame:
    """Build the missing-value report from a profile that already has ``missing_count`` and ``row_count``."""
    return (
        profile.filter("missing_count > 0")
        .selectExpr(
            "field_name",
            "missing_count",
            "bround(100D * missing_count / row_count, 2) AS missing_pct",
        )
        .orderBy(F.desc("missing_count"), "field_name")
    )
