"""Train, compare and publish models. All models are fitted on the scaled training set only."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import to_column_map, literal, to_aliased_columns
from holdfast.learning import search
from holdfast.learning.boosting import AdaBoost, Boosting, regularized_boosting
from holdfast.learning.fitting import (
    Fit,
    Learner,
    Stacking,
    cross_validate,
    fit,
    fit_many,
)
from holdfast.learning.forests import Forest, decision_tree, extra_trees
from holdfast.learning.logistic import FittedLogistic, Logistic
from holdfast.models.bundle import ModelBundle
from holdfast.models.trees import leaf_expression
from holdfast.operators import explanation, metrics
from holdfast.plans.datasets import ModelInput, prepare_model_input
from holdfast.session import run_concurrently, materialize, create_small_df
from holdfast.sources.model_store import load_bundle, save_bundle
from holdfast.sources.tables import repartition_small_input
from holdfast.sources.workspace import Workspace
from holdfast.telecom import KEY, LABEL

TREES = 200
REGULARIZATION_PATH = (0.001, 0.01, 0.1, 1.0, 10.0)


def fit_and_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    learner: Learner,
    folds: int = 0,
    threshold: float = metrics.DEFAULT_THRESHOLD,
) -> tuple[ModelBundle, ModelInput]:
    """Fit a learner on the training set, publish it as a bundle, and return the bundle and its model input."""
    model_input = prepare_model_input(spark, data_dir).stored()
    with model_input.training_set(folds) as training_set:
        model = fit(training_set, learner)
    metadata = {"settings": asdict(learner)}
    if isinstance(model, FittedLogistic):
        metadata |= {
            "converged": model.converged,
            "passes": model.passes,
            "objective": model.objective,
        }
    bundle = ModelBundle(
        name, model, model_input.features, threshold, metadata
    ).with_background(model_input.split.train)
    save_bundle(Workspace(spark, output_dir), bundle)
    return bundle, model_input


def _score_test_rows(bundle: ModelBundle, model_input: ModelInput) -> DataFrame:
    return repartition_small_input(model_input.split.test, KEY).select(
        KEY, LABEL, bundle.probability().alias("churn_probability")
    )


def _coefficient_rows(
    names: list[str], model: FittedLogistic
) -> list[tuple[str, float, float]]:
    coefficients = {
        **dict(zip(names, model.coefficients)),
        "intercept": model.intercept,
    }
    return [
        (name, coefficient, model.objective)
        for name, coefficient in coefficients.items()
    ]


def fit_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the class-balanced logistic regression baseline, and return its coefficients.

    The saved bundle records whether the fit converged, and a warning is logged if it did not.
    """
    bundle, _ = fit_and_save(
        spark, data_dir, output_dir, "logistic_regression", Logistic()
    )
    terms = _coefficient_rows(bundle.features.names, bundle.model)
    return create_small_df(
        spark, terms, "term_name STRING, coefficient DOUBLE, objective DOUBLE"
    )


def fit_sparse_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic models along an L1 regularization path to show which coefficients stay non-zero."""
    fit_specs = [Fit(Logistic(c, penalty="l1")) for c in REGULARIZATION_PATH]
    with prepare_model_input(spark, data_dir).training_set() as training_set:
        models = fit_many(training_set, fit_specs)
    terms = [
        (spec.learner.c, *term)
        for spec in fit_specs
        for term in _coefficient_rows(training_set.features, models[spec])
    ]
    return create_small_df(
        spark,
        terms,
        "c_value DOUBLE, term_name STRING, coefficient DOUBLE, objective DOUBLE",
    )


def fit_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a class-balanced decision tree of depth six, and return each cleaned subscriber's leaf assignment."""
    bundle, model_input = fit_and_save(
        spark, data_dir, output_dir, "decision_tree", decision_tree()
    )
    leaf_expr = leaf_expression(bundle.model.trees, bundle.features.names)
    return model_input.rows.withColumn("leaf", F.expr(leaf_expr)).selectExpr(
        KEY,
        "split_name",
        LABEL,
        "leaf.path AS leaf_path",
        "leaf.value AS churn_probability",
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Fit and save a class-balanced random forest, and score the test set."""
    return _score_test_rows(
        *fit_and_save(spark, data_dir, output_dir, "random_forest", Forest(trees))
    )


def fit_extra_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Fit and save a class-balanced extra-trees model (random split thresholds), and score the test set."""
    return _score_test_rows(
        *fit_and_save(spark, data_dir, output_dir, "extra_trees", extra_trees(trees))
    )


def fit_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Fit and save unweighted gradient-boosted trees (the model type used for serving), and score the test set."""
    return _score_test_rows(
        *fit_and_save(spark, data_dir, output_dir, "gradient_boosting", Boosting(trees))
    )


def fit_regularized_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Fit and save regularized second-order boosted trees with churners upweighted, and score the test set."""
    learner = regularized_boosting(trees)
    return _score_test_rows(
        *fit_and_save(spark, data_dir, output_dir, "regularized_boosting", learner)
    )


def fit_adaboost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Fit and save an AdaBoost model of decision stumps, and return the split from each boosting round."""
    bundle, _ = fit_and_save(spark, data_dir, output_dir, "adaboost", AdaBoost(trees))
    stumps, rows = bundle.model.trees, []
    for round_no, root in enumerate(stumps.roots, start=1):
        left_value = stumps.value[stumps.left[root]]
        right_value = stumps.value[stumps.left[root] + 1]
        alpha = float(abs(left_value))
        split = bundle.features.names[stumps.feature[root]], float(stumps.cut[root])
        rows.append(
            (
                round_no,
                *split,
                int(left_value > 0),
                int(right_value > 0),
                1 / (1 + math.exp(alpha)),
                alpha,
            )
        )
    schema = """round_no INT, feature_name STRING, cut_value DOUBLE, left_class INT, right_class INT,
                weighted_error DOUBLE, alpha DOUBLE"""
    return create_small_df(spark, rows, schema)


def fit_stacked_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Stack a forest and two boosting models with a logistic meta-learner, save the ensemble and score the test set."""
    learner = Stacking(search.ensemble_bases(trees))
    bundle, model_input = fit_and_save(
        spark, data_dir, output_dir, "stacking", learner, search.FOLDS
    )
    column_names = [
        "forest_probability",
        "regularized_probability",
        "boosting_probability",
    ]
    base_probabilities = [
        replace(bundle, model=base).probability().alias(name)
        for name, base in zip(column_names, bundle.model.bases)
    ]
    return (
        repartition_small_input(model_input.split.test, KEY)
        .select(
            KEY,
            LABEL,
            *to_aliased_columns(tree_count=literal(trees)),
            *base_probabilities,
        )
        .withColumn(
            "churn_probability", bundle.model.combiner.probability(column_names)
        )
    )


def out_of_fold_baselines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Return out-of-fold probabilities for every training row from each of the seven baseline model families."""
    with prepare_model_input(spark, data_dir).stored().training_set(
        search.FOLDS
    ) as training_set:
        scores = cross_validate(training_set, search.baselines(trees))
    probabilities = scores.selectExpr(
        "model_name",
        KEY,
        "fold_no",
        f"IF(model_name IN ('logistic_regression', 'decision_tree'), NULL, {trees}) AS tree_count",
        f"label AS {LABEL}",
        "score AS churn_probability",
    )
    outputs = {
        "out_of_fold": lambda: probabilities,
        "baseline_metrics": lambda: metrics.evaluate_scores(scores, ["model_name"]),
    }
    return Workspace(spark, output_dir).publish_all(outputs)["out_of_fold"]


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: search.Budget = search.Budget(),
) -> DataFrame:
    """Tune the hyperparameters of the top three model families to maximise out-of-fold average precision."""
    with prepare_model_input(spark, data_dir).stored().training_set(
        search.FOLDS
    ) as training_set:
        trials = search.tune(
            training_set,
            search.evaluate(training_set, search.baselines(budget.trees)),
            budget,
        )
    best_trials = search.best_trials(trials)
    workspace = Workspace(spark, output_dir)
    settings = {family: trial.settings for family, trial in best_trials.items()}
    workspace.publish_document(
        "best_settings", {"budget": asdict(budget), "settings": settings}
    )
    rows = [
        (
            trial.name,
            trial.trial_no,
            json.dumps(trial.settings),
            trial.average_precision,
            trial is best_trials[trial.name],
        )
        for trial in trials
    ]
    schema = "model_name STRING, trial_no INT, settings STRING, average_precision DOUBLE, is_best BOOLEAN"
    return workspace.publish("trials", create_small_df(spark, rows, schema))


def build_prediction_table(test: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return each row's scaled features, actual label, predicted label and churn probability."""
    return test.withColumn("churn_probability", bundle.probability()).select(
        KEY,
        *to_aliased_columns(
            bundle.features.scaled(),
            actual_churn=LABEL,
            predicted_churn=f"int(churn_probability >= {literal(bundle.threshold)})",
        ),
        "churn_probability",
    )


def train_and_publish_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: search.Budget = search.Budget(),
) -> DataFrame:
    """Compare baseline, tuned and ensemble models, then refit, evaluate, explain and publish the best one.

    The model and its threshold are selected from out-of-fold predictions, so the test set is evaluated only once.
    """
    workspace = Workspace(spark, output_dir)
    model_input = prepare_model_input(spark, data_dir).stored()
    baselines = search.baselines(budget.trees)
    ensembles = search.ensembles(budget.trees)
    with model_input.training_set(search.FOLDS, nested=True) as training_set:
        untuned = search.evaluate(training_set, baselines | ensembles)
        trials = search.tune(
            training_set,
            [candidate for candidate in untuned if candidate.name in baselines],
            budget,
        )
        tuned = [
            replace(trial, name=f"{trial.name}_tuned")
            for trial in search.best_trials(trials).values()
        ]
        ranked_candidates = search.ranked(untuned + tuned)
        best_candidate = ranked_candidates[0]
        # Exact attributions are not available for ensembles, so use the best tuned single model as a proxy.
        attribution_candidate = (
            search.ranked(tuned)[0]
            if best_candidate.name in ensembles
            else best_candidate
        )
        models = fit_many(
            training_set,
            [Fit(best_candidate.learner), Fit(attribution_candidate.learner)],
        )

    threshold = (
        metrics.best_threshold(best_candidate.scores, ["model_name"])
        .first()
        .best_threshold
    )
    bundle = ModelBundle(
        best_candidate.name,
        models[Fit(best_candidate.learner)],
        model_input.features,
        threshold,
    )
    if attribution_candidate is not best_candidate:
        bundle = replace(
            bundle, explained_by=models[Fit(attribution_candidate.learner)]
        )
    bundle = bundle.with_background(model_input.split.train)
    test_metrics, _ = run_concurrently(
        spark,
        lambda: _publish_best_model(bundle, model_input, workspace),
        lambda: _publish_attributions(
            bundle, attribution_candidate.name, model_input, workspace
        ),
    )
    stage_by_model = dict.fromkeys(baselines, "baseline") | dict.fromkeys(
        ensembles, "ensemble"
    )
    results_by_rank = {
        1: (
            threshold,
            test_metrics["average_precision"],
            test_metrics["roc_auc"],
            test_metrics["f2_score"],
        )
    }
    rows = [
        (
            candidate.name,
            stage_by_model.get(candidate.name, "tuned"),
            candidate.average_precision,
            rank,
            *results_by_rank.get(rank, [None] * 4),
        )
        for rank, candidate in enumerate(ranked_candidates, start=1)
    ]
    schema = """model_name STRING, stage_name STRING, cv_average_precision DOUBLE, rank_no INT, threshold DOUBLE,
                test_average_precision DOUBLE, test_roc_auc DOUBLE, test_f2 DOUBLE"""
    leaderboard = create_small_df(spark, rows, schema).withColumns(
        to_column_map(budget=literal(json.dumps(asdict(budget))))
    )
    return workspace.publish("leaderboard", leaderboard).drop("budget")


def _publish_best_model(
    bundle: ModelBundle, model_input: ModelInput, workspace: Workspace
) -> dict[str, float]:
    """Write the test predictions, save the bundle with the test metrics, and verify the save/load round trip."""
    predictions = workspace.publish(
        "predictions",
        build_prediction_table(
            repartition_small_input(model_input.split.test, KEY), bundle
        ),
    )
    scored_df = predictions.selectExpr(
        "actual_churn AS label", "churn_probability AS score"
    )
    test_metrics = (
        metrics.performance(scored_df, [], literal(bundle.threshold)).first().asDict()
    )
    bundle = replace(bundle, metrics=test_metrics)
    save_bundle(workspace, bundle)
    if load_bundle(workspace).to_document() != bundle.to_document():
        raise OSError(
            f"the bundle in {workspace.root} does not load back as it was saved"
        )
    return test_metrics


def _publish_attributions(
    bundle: ModelBundle, model_name: str, model_input: ModelInput, workspace: Workspace
) -> None:
    explainer = bundle.explainer()
    feature_names = bundle.features.names
    attributions_df = explanation.explain(
        repartition_small_input(model_input.split.test, KEY), bundle.features, explainer
    )
    attributions_df = materialize(attributions_df.select(KEY, "attributions"))
    metadata_cols = to_aliased_columns(
        model_name=literal(model_name), base_value=literal(explainer.base_value)
    )
    workspace.publish_all(
        {
            "attributions": lambda: attributions_df.select(
                KEY,
                *metadata_cols,
                *to_aliased_columns(explanation.attribution_columns(feature_names)),
            ),
            "feature_importance": lambda: explanation.importance(
                attributions_df, feature_names
            ),
        }
    )
