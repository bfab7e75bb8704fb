"""Unpivot columns into rows so that a single aggregation can cover any number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    array_of,
    quote_identifier,
    quote_identifiers,
    literal,
    to_aliased_columns,
)
from holdfast.session import create_small_df


def stack(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    name_column: str,
    value_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``value_exprs`` into name and value columns, retaining the ``keep`` columns as identifiers."""
    return df.unpivot(
        quote_identifiers(keep),
        to_aliased_columns(value_exprs),
        name_column,
        value_column,
    )


def class_counts(
    df: DataFrame, value_exprs: Mapping[str, str], label: str, value_column: str
) -> DataFrame:
    """Count ``negatives`` and ``positives`` per ``feature_name`` and distinct value, including null.

    Rows are partially aggregated before the shuffle, so frequent values do not cause skew.
    """
    labelled_df = df.select("*", *to_aliased_columns(_label=quote_identifier(label)))
    return (
        stack(labelled_df, value_exprs, "feature_name", value_column, keep=["_label"])
        .groupBy("feature_name", value_column)
        .agg(
            *to_aliased_columns(
                negatives="count_if(_label = 0)", positives="count_if(_label = 1)"
            )
        )
    )


def level_class_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Build a contingency table of each categorical column against the label, keyed by ``level_text``."""
    return class_counts(
        df,
        {name: f"string({quote_identifier(name)})" for name in columns},
        label,
        "level_text",
    )


def aggregate_per_column(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, str]],
    name_column: str = "field_name",
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per column, even if the input is empty."""

    def struct_expr(column: str, metric_exprs: Mapping[str, str]) -> str:
        fields = {name_column: literal(column), **metric_exprs}
        return f"named_struct({', '.join(f'{literal(field)}, {expr}' for field, expr in fields.items())})"

    rows_expr = array_of(
        struct_expr(column, metric_exprs) for column, metric_exprs in aggregates.items()
    )
    return df.agg(*to_aliased_columns(rows=rows_expr)).selectExpr("inline(rows)")


def add_missing_features(report: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add null-filled rows for features missing from ``report``, which must have at most one row per ``feature_name``."""
    features_df = create_small_df(
        report.sparkSession, ([name] for name in features), "feature_name STRING"
    )
    return features_df.join(F.broadcast(report), "feature_name", "left")
