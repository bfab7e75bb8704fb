"""Feature scoring and feature selection rules.

All categorical scores are computed from ``level_class_counts``, so they can share a single scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    to_column_map,
    case_when,
    quote_identifier,
    quote_identifiers,
    is_in,
    literal,
    to_aliased_columns,
)
from holdfast.functions.statistics import chi_square_tail
from holdfast.operators.distributions import correlations
from holdfast.operators.mutual_info import continuous_mutual_info, discrete_mutual_info
from holdfast.operators.ordering import rank_report
from holdfast.operators.reshape import add_missing_features, aggregate_per_column

# Feature selection thresholds.
LOW_VARIANCE_THRESHOLD = 0.05
SIGNIFICANCE_LEVEL = 0.05
LOW_MUTUAL_INFO_THRESHOLD = 0.005
WEAK_MUTUAL_INFO_THRESHOLD = 0.01
COLLINEARITY_THRESHOLD = 0.7


def variance_screen(
    df: DataFrame,
    level_counts: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute the variance of each feature.

    Only categorical features are flagged as low variance, using ``p * (1 - p)`` of the most frequent level.
    """
    top_shares = (
        level_counts.filter("level_text IS NOT NULL")
        .groupBy("feature_name")
        .agg(
            *to_aliased_columns(
                top_share="try_divide(max(negatives + positives), sum(negatives + positives))"
            )
        )
    )
    categorical_stats = (
        add_missing_features(top_shares, categorical_cols)
        .selectExpr("feature_name", "'categorical' AS feature_kind", "top_share")
        .withColumn("variance", F.expr("top_share * (1 - top_share)"))
        .withColumns(
            to_column_map(
                variation="double(NULL)",
                is_low_variance=f"coalesce(round(variance, 4) < {literal(LOW_VARIANCE_THRESHOLD)}, true)",
            )
        )
    )
    if not numeric_cols:
        return categorical_stats
    moment_exprs = {
        name: {
            "variance": f"var_samp({quote_identifier(name)})",
            "mean": f"avg(double({quote_identifier(name)}))",
        }
        for name in numeric_cols
    }
    numeric_stats = aggregate_per_column(df, moment_exprs, "feature_name").selectExpr(
        "feature_name",
        "'numeric' AS feature_kind",
        "variance",
        "IF(mean = 0, 0D, try_divide(sqrt(variance), mean)) AS variation",
        "false AS is_low_variance",
    )
    return categorical_stats.unionByName(numeric_stats, allowMissingColumns=True)


def chi_square(level_counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run Pearson's chi-square test of independence between each feature and the label.

    Yates's correction is applied when there is one degree of freedom.
    """
    observed = level_counts.filter(
        "level_text IS NOT NULL AND negatives + positives > 0"
    )
    marginals = observed.groupBy("feature_name").agg(
        *to_aliased_columns(
            rate="sum(positives) / sum(negatives + positives)",
            degrees_of_freedom="IF(sum(positives) = 0 OR sum(negatives) = 0, 0, int(count(*)) - 1)",
        )
    )
    # With two classes, both cells of a level have the same absolute residual, so their terms can be combined.
    residual_expr = "greatest(abs(positives - (negatives + positives) * rate) - IF(degrees_of_freedom = 1, 0.5D, 0D), 0D)"
    test_stats = (
        observed.join(F.broadcast(marginals), "feature_name")
        .groupBy("feature_name", "degrees_of_freedom")
        .agg(
            *to_aliased_columns(
                statistic=f"sum(try_divide(pow({residual_expr}, 2), (negatives + positives) * rate * (1 - rate)))"
            )
        )
    )
    return (
        add_missing_features(test_stats, features)
        .fillna(0)
        .withColumn("tail", F.expr(chi_square_tail("statistic", "degrees_of_freedom")))
        .selectExpr(
            "feature_name",
            "statistic",
            "degrees_of_freedom",
            "round(tail, 6) AS p_value",
            f"tail < {literal(SIGNIFICANCE_LEVEL)} AS is_significant",
        )
    )


def mutual_info_ranking(
    df: DataFrame,
    level_counts: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    label: str,
    k: int = 5,
) -> DataFrame:
    """Rank all features by mutual information with the label, in descending order."""
    scores = add_missing_features(
        discrete_mutual_info(level_counts), categorical_cols
    ).selectExpr(
        "feature_name",
        "'categorical' AS feature_kind",
        "round(mutual_info, 14) AS mutual_info",
    )
    if numeric_cols:
        numeric_scores = continuous_mutual_info(df, numeric_cols, label, k)
        scores = scores.unionByName(
            numeric_scores.selectExpr(
                "feature_name", "'numeric' AS feature_kind", "mutual_info"
            )
        )
    ranked = rank_report(scores, [F.desc("mutual_info"), "feature_name"])
    return ranked.withColumn(
        "is_low",
        F.expr(f"round(mutual_info, 4) < {literal(LOW_MUTUAL_INFO_THRESHOLD)}"),
    )


def collinear_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the column pairs whose absolute correlation exceeds ``threshold``."""
    return (
        correlations(df, columns)
        .filter(f"abs(correlation) > {literal(threshold)}")
        .selectExpr("field_a AS feature_a", "field_b AS feature_b", "correlation")
    )


def build_selection_decisions(
    variances: DataFrame,
    chi_square_results: DataFrame,
    mutual_info_ranking: DataFrame,
    redundant: Collection[str] = (),
    doubtful: Collection[str] = (),
) -> DataFrame:
    """Return a keep or drop decision per feature, with its rounded variance, p-value and mutual information.

    Features in ``redundant`` are always dropped. Those in ``doubtful`` are additionally dropped when their
    mutual information is below ``LOW_MUTUAL_INFO_THRESHOLD``.
    """
    is_categorical = "feature_kind = 'categorical'"
    drop_rules = {
        "drop_low_variance": "is_low_variance",
        "drop_redundant": is_in("feature_name", redundant),
        "drop_not_significant": (
            f"{is_categorical} AND p_value > {literal(SIGNIFICANCE_LEVEL)} AND mutual_info < {literal(WEAK_MUTUAL_INFO_THRESHOLD)}"
        ),
        "drop_no_power": f"{is_in('feature_name', doubtful)} AND mutual_info < {literal(LOW_MUTUAL_INFO_THRESHOLD)}",
    }
    return (
        mutual_info_ranking.drop("feature_kind")
        .join(F.broadcast(variances), "feature_name")
        .join(F.broadcast(chi_square_results), "feature_name", "left")
        .withColumns(
            to_column_map(
                variance="round(variance, 4)", mutual_info="round(mutual_info, 4)"
            )
        )
        .withColumn("decision", F.expr(case_when(drop_rules, "keep")))
        .select(
            "feature_name",
            "feature_kind",
            "variance",
            "p_value",
            "mutual_info",
            "rank_no",
            "decision",
        )
    )


def apply_selection(
    df: DataFrame, decisions: DataFrame, key: str, label: str
) -> DataFrame:
    """Select the key, the retained features in mutual information rank order, and the label."""
    selected_features = sorted(
        decisions.filter("decision = 'keep'")
        .select("rank_no", "feature_name")
        .collect()
    )
    return df.select(
        *quote_identifiers([key, *(name for _, name in selected_features), label])
    )
