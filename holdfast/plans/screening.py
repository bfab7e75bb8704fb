"""Standalone reports for each screening step in feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import telecom
from holdfast.functions.features import ordinal_encode
from holdfast.functions.sql import grade_by_thresholds, is_in
from holdfast.operators import selection
from holdfast.operators.encoding import Encoder, fit_codebook
from holdfast.operators.mutual_info import continuous_mutual_info
from holdfast.operators.ordering import rank_report
from holdfast.operators.reshape import level_class_counts
from holdfast.plans.datasets import load_cleaned_subscribers, engineer, with_segments
from holdfast.sources.model_store import load_stored_features
from holdfast.sources.tables import repartition_small_input
from holdfast.sources.workspace import Workspace
from holdfast.telecom import KEY, LABEL, NUMERIC_CANDIDATES, CATEGORICAL_CANDIDATES

# Mutual information threshold that a model feature must exceed for each strength level.
MUTUAL_INFO_STRENGTHS = {"high": 0.02, "medium": 0.005}


def variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low-variance categorical candidates, and report the dispersion of the numeric candidates."""
    df = engineer(load_cleaned_subscribers(spark, data_dir))
    level_counts = level_class_counts(df, CATEGORICAL_CANDIDATES, LABEL)
    return selection.variance_screen(
        df, level_counts, CATEGORICAL_CANDIDATES, NUMERIC_CANDIDATES
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical candidate and churn."""
    df = with_segments(load_cleaned_subscribers(spark, data_dir))
    return selection.chi_square(
        level_class_counts(df, CATEGORICAL_CANDIDATES, LABEL), CATEGORICAL_CANDIDATES
    )


def mutual_info_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate features by mutual information with churn."""
    df = engineer(load_cleaned_subscribers(spark, data_dir))
    level_counts = level_class_counts(df, CATEGORICAL_CANDIDATES, LABEL)
    return selection.mutual_info_ranking(
        df, level_counts, CATEGORICAL_CANDIDATES, NUMERIC_CANDIDATES, LABEL
    )


def encoded_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded model features by mutual information with churn, as a final check before training."""
    features = load_stored_features(spark, data_dir)
    encoded_df = features.transform(
        repartition_small_input(load_cleaned_subscribers(spark, data_dir), KEY),
        [LABEL],
        scaled=False,
    )
    scores = continuous_mutual_info(encoded_df, features.names, LABEL, k=3)
    strength_expr = grade_by_thresholds(
        "coalesce(mutual_info, 0D)", MUTUAL_INFO_STRENGTHS, "low"
    )
    sort_cols = [
        F.desc("mutual_info"),
        F.expr(ordinal_encode("feature_name", features.names)),
    ]
    return rank_report(scores.withColumn("strength", F.expr(strength_expr)), sort_cols)


def find_collinear_candidates(
    engineered: DataFrame, candidates: Sequence[str] = NUMERIC_CANDIDATES
) -> DataFrame:
    """Find highly correlated pairs of numeric candidates, and flag those where both features are retained."""
    both_retained_expr = f"{is_in('feature_a', telecom.RETAINED_NUMERIC_FEATURES)} AND {is_in('feature_b', telecom.RETAINED_NUMERIC_FEATURES)}"
    return selection.collinear_pairs(engineered, candidates).withColumn(
        "both_kept", F.expr(both_retained_expr)
    )


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collinear pairs of numeric candidate features."""
    return find_collinear_candidates(
        engineer(load_cleaned_subscribers(spark, data_dir))
    )


def encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a codebook for the categorical candidates, and return the encoded values in sparse format."""
    df = with_segments(load_cleaned_subscribers(spark, data_dir))
    fitted_codebook = fit_codebook(df, CATEGORICAL_CANDIDATES, telecom.ORDINAL_LEVELS)
    codebook = Workspace(spark, output_dir).publish("codebook", fitted_codebook)
    return Encoder.of(codebook, CATEGORICAL_CANDIDATES).sparse(
        repartition_small_input(df, KEY), KEY
    )
