"""Compare positive rates across segments of a labelled table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    to_column_map,
    grade_by_thresholds,
    quote_identifier,
    literal,
    to_aliased_columns,
)
from holdfast.functions.statistics import pearson
from holdfast.operators.joins import lookup_join, shuffle_join
from holdfast.operators.ordering import rank_report, running_totals
from holdfast.operators.reshape import (
    add_missing_features,
    level_class_counts,
    aggregate_per_column,
    stack,
)
from holdfast.session import materialize

# Exclusive lower bounds on the positive rate for each band and on the absolute correlation for each strength.
RATE_BANDS = {"high": 0.3, "medium": 0.2}
CORRELATION_STRENGTHS = {"STRONG": 0.2, "MODERATE": 0.1}

_POSITIVE_RATE_EXPR = "try_divide(positives, positives + negatives)"


def segment_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return the row count, positive rate, band and rank of each column's non-null levels, plus the overall rate."""
    level_stats = level_class_counts(df, columns, label).withColumns(
        to_column_map(
            row_count="positives + negatives",
            rate=_POSITIVE_RATE_EXPR,
            unnamed="level_text IS NULL",
        )
    )
    # The null level counts towards the overall rate, but sorts last so that it does not affect the ranks.
    order = ["unnamed", F.desc("rate"), "level_text"]
    ranked_df = running_totals(
        level_stats,
        ["feature_name"],
        order,
        {"place": "1", "rows": "row_count", "hits": "positives"},
    )
    return ranked_df.filter("NOT unnamed").selectExpr(
        "feature_name",
        "level_text",
        "row_count",
        "positives",
        "rate",
        "try_divide(hits_total, rows_total) AS overall_rate",
        f"{grade_by_thresholds('rate', RATE_BANDS, 'low')} AS rate_band",
        "int(place) AS rank_no",
    )


def rate_spread(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return the minimum, maximum and range of the positive rate across each column's non-null levels."""
    spreads = (
        level_class_counts(df, columns, label)
        .filter("level_text IS NOT NULL")
        .groupBy("feature_name")
        .agg(
            *to_aliased_columns(
                min_rate=f"min({_POSITIVE_RATE_EXPR})",
                max_rate=f"max({_POSITIVE_RATE_EXPR})",
                rate_spread=f"max({_POSITIVE_RATE_EXPR}) - min({_POSITIVE_RATE_EXPR})",
            )
        )
    )
    return add_missing_features(spreads, columns)


def target_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each numeric column's Pearson correlation with the label and classify its strength by absolute value."""
    aggregates = {
        name: {"correlation": pearson(quote_identifier(name), quote_identifier(label))}
        for name in columns
    }
    strength_expr = grade_by_thresholds(
        "coalesce(abs(correlation), 0D)", CORRELATION_STRENGTHS, "WEAK"
    )
    return aggregate_per_column(df, aggregates, "feature_name").withColumn(
        "strength", F.expr(strength_expr)
    )


def crosstab(df: DataFrame, columns: Sequence[str], against: str) -> DataFrame:
    """Cross-tabulate each column with ``against``, returning counts and row shares with 0 for missing combinations."""
    string_exprs = {name: f"string({quote_identifier(name)})" for name in columns}
    cell_counts = materialize(
        stack(df, string_exprs, "field_name", "level_text", keep=[against])
        .filter(f"level_text IS NOT NULL AND {quote_identifier(against)} IS NOT NULL")
        .groupBy("field_name", "level_text", quote_identifier(against))
        .agg(*to_aliased_columns(rows="count(*)"))
    )
    row_totals = cell_counts.groupBy("field_name", "level_text").agg(
        *to_aliased_columns(level_rows="sum(rows)")
    )
    column_levels = cell_counts.select(
        "field_name", quote_identifier(against)
    ).distinct()
    all_combinations = lookup_join(
        row_totals, column_levels, ["field_name"], spread_by="level_text"
    )
    return shuffle_join(
        all_combinations, cell_counts, ["field_name", "level_text", against], "left"
    ).selectExpr(
        "field_name",
        "level_text",
        quote_identifier(against),
        "coalesce(rows, 0) AS row_count",
        "coalesce(rows, 0) / level_rows AS row_share",
    )


def rate_pivot(
    df: DataFrame,
    group_column: str,
    pivot_column: str,
    levels: Mapping[str, str],
    label: str,
) -> DataFrame:
    """Build a pivot table of positive rates, with null for empty cells.

    ``levels`` maps each output column name to a level of ``pivot_column``.
    """
    rate_exprs = {
        name: f"avg(IF({quote_identifier(pivot_column)} = {literal(level)}, {quote_identifier(label)}, NULL))"
        for name, level in levels.items()
    }
    return (
        df.filter(
            f"{quote_identifier(group_column)} IS NOT NULL AND {quote_identifier(label)} IN (0, 1)"
        )
        .groupBy(quote_identifier(group_column))
        .agg(*to_aliased_columns(rate_exprs))
    )


def top_segment_rates(df: DataFrame, column: str, label: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent levels of a column, ranked by the positive rate of their labelled rows."""
    quoted_column = quote_identifier(column)
    valid_label_expr = (
        f"IF({quote_identifier(label)} IN (0, 1), {quote_identifier(label)}, NULL)"
    )
    top_segments = (
        df.filter(f"{quoted_column} IS NOT NULL")
        .groupBy(quoted_column)
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                labelled_count=f"count({valid_label_expr})",
                rate=f"avg({valid_label_expr})",
            )
        )
        .orderBy(F.desc("row_count"), quoted_column)
        .limit(k)
    )
    return rank_report(top_segments, [F.desc("rate"), quoted_column])
