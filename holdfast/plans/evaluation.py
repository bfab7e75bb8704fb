"""Evaluate stored models on the test set, and earlier candidate models from their logged scores.

Given a ``model_dir``, a job instead evaluates the bundle published there on the test set, using that bundle's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import telecom
from holdfast.functions.sql import (
    case_when,
    quote_identifier,
    literal,
    lookup,
    to_aliased_columns,
)
from holdfast.learning.search import SHORTLIST
from holdfast.models.bundle import ModelBundle
from holdfast.operators import audits, metrics
from holdfast.operators.ordering import rank_report
from holdfast.operators.reshape import stack
from holdfast.plans.datasets import (
    load_serving_model,
    load_serving_model_and_split,
    split_subscribers,
)
from holdfast.plans.training import build_prediction_table
from holdfast.session import run_concurrently, materialize
from holdfast.sources.model_store import load_bundle, save_bundle, load_stored_bundles
from holdfast.sources.tables import read_table, repartition_small_input
from holdfast.sources.workspace import Workspace
from holdfast.telecom import KEY, LABEL

MODEL_KEYS = ["model_name"]
CURVE_KEYS = ["model_name", "split_name"]


def _read_logged_scores(
    spark: SparkSession, data_dir: str, split_name: str | None = None
) -> DataFrame:
    """Return the valid, deduplicated rows of the score log with ``label`` and ``score`` columns."""
    score_log = read_table(spark, data_dir, "score_log").filter(
        "actual_churn IN (0, 1) AND logged_score BETWEEN 0 AND 1"
    )
    if split_name:
        score_log = score_log.filter(f"split_name = {literal(split_name)}")
    return score_log.withColumnsRenamed(
        {"actual_churn": "label", "logged_score": "score"}
    ).distinct()


def _load_scores_and_threshold(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    split_name: str | None = None,
) -> tuple[DataFrame, float]:
    """Return the logged scores and serving threshold, or the test scores and threshold of the bundle in ``model_dir``."""
    if not model_dir:
        return (
            _read_logged_scores(spark, data_dir, split_name),
            telecom.SERVING_THRESHOLD,
        )
    bundle, split = load_serving_model_and_split(spark, data_dir, model_dir)
    base_cols = to_aliased_columns(
        model_name=literal(bundle.name), split_name="'test'", label=LABEL
    )
    return (
        repartition_small_input(split.test, KEY).select(
            *base_cols, bundle.probability().alias("score")
        ),
        bundle.threshold,
    )


def model_performance_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rescore the test set with every stored model, and report its confusion counts and seven metrics."""

    def load_models() -> dict[str, ModelBundle]:
        if not model_dir:
            return load_stored_bundles(spark, data_dir)
        bundle = load_serving_model(spark, data_dir, model_dir)
        return {bundle.name: bundle}

    bundles, split = run_concurrently(
        spark, load_models, lambda: split_subscribers(spark, data_dir)
    )
    score_cols = [bundle.probability().alias(name) for name, bundle in bundles.items()]
    wide_df = repartition_small_input(split.test, KEY).select(
        *to_aliased_columns(label=LABEL), *score_cols
    )
    scored_df = stack(
        wide_df,
        {name: quote_identifier(name) for name in bundles},
        "model_name",
        "score",
        keep=["label"],
    )
    thresholds = {name: bundle.threshold for name, bundle in bundles.items()}
    return metrics.performance(scored_df, MODEL_KEYS, lookup("model_name", thresholds))


def export_test_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save the serving model as a bundle, score the test set with the reloaded copy, and export the predictions as CSV."""
    workspace = Workspace(spark, output_dir)
    bundle, split = load_serving_model_and_split(spark, data_dir, model_dir)
    save_bundle(workspace, bundle)
    return workspace.publish_csv(
        "test_predictions",
        build_prediction_table(
            repartition_small_input(split.test, KEY), load_bundle(workspace)
        ),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged candidates by pooled out-of-fold average precision, and shortlist three baselines for tuning."""
    stage_conditions = {
        "tuned": "endswith(model_name, '_tuned')",
        "ensemble": "model_name IN ('soft_voting', 'stacking')",
    }
    cv_metrics = metrics.evaluate_scores(
        _read_logged_scores(spark, data_dir, "cv"), MODEL_KEYS
    )
    metrics_with_stage = cv_metrics.select(
        "model_name",
        *to_aliased_columns(stage_name=case_when(stage_conditions, "baseline")),
        *cv_metrics.columns[1:],
    )
    baseline_rank_expr = "count_if(stage_name = 'baseline') OVER (ORDER BY rank_no)"
    return rank_report(
        metrics_with_stage,
        [F.expr("round(average_precision, 12)").desc(), "model_name"],
    ).withColumn(
        "is_shortlisted",
        F.expr(f"stage_name = 'baseline' AND {baseline_rank_expr} <= {SHORTLIST}"),
    )


def classification_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report per-class precision, recall and F1 for each logged candidate on the test set, at the serving threshold."""
    scored_df, threshold = _load_scores_and_threshold(
        spark, data_dir, model_dir, "test"
    )
    return metrics.classification_report(
        scored_df, MODEL_KEYS, threshold, telecom.CLASS_NAMES
    )


def confusion_matrices(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of each logged candidate on the test set, at the serving threshold."""
    scored_df, threshold = _load_scores_and_threshold(
        spark, data_dir, model_dir, "test"
    )
    return metrics.binary_metrics(scored_df, MODEL_KEYS, threshold)


def roc_curve_points(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the full ROC curve of each logged candidate, for both out-of-fold and test scores."""
    scored_df, _ = _load_scores_and_threshold(spark, data_dir, model_dir)
    return metrics.roc_curve(scored_df, CURVE_KEYS)


def precision_recall_points(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the full precision-recall curve of each logged candidate, with its cumulative average precision."""
    scored_df, _ = _load_scores_and_threshold(spark, data_dir, model_dir)
    return metrics.precision_recall_curve(scored_df, CURVE_KEYS)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision of a very large score log without sorting it."""
    estimates = metrics.approx_ranking_metrics(
        materialize(_read_logged_scores(spark, data_dir)), CURVE_KEYS, key="case_id"
    )
    return estimates.withColumnRenamed("positive_count", "churner_count")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F0.5, F1 and F2 across decision thresholds, and flag the threshold that maximizes each candidate's F2."""
    return metrics.threshold_sweep(
        _read_logged_scores(spark, data_dir, "cv"), MODEL_KEYS
    )


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each candidate's threshold on out-of-fold scores, and compare it with 0.5 on the test set."""
    cv_scores = _read_logged_scores(spark, data_dir, "cv")
    test_scores = _read_logged_scores(spark, data_dir, "test")
    return metrics.compare_thresholds(cv_scores, test_scores, MODEL_KEYS)


def cv_sanity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag candidates whose cross-validation metrics are suspiciously high, unstable, or far from their test metrics."""
    scored_df = (
        _read_logged_scores(spark, data_dir)
        .filter("split_name = 'test' OR (split_name = 'cv' AND fold_no IS NOT NULL)")
        .withColumn("fold_no", F.expr("IF(split_name = 'cv', fold_no, NULL)"))
    )
    fold_metrics = metrics.accuracy_and_auc(scored_df, [*CURVE_KEYS, "fold_no"])
    results = Workspace(spark, output_dir).publish("fold_scores", fold_metrics)
    return audits.audit_cv_scores(
        results.filter("split_name = 'cv'"),
        results.filter("split_name = 'test'"),
        MODEL_KEYS,
    )
