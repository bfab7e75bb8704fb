"""End-to-end tests for the training jobs, covering held-out accuracy and saved artifacts."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from holdfast.models.base import sigmoid
from holdfast.plans import training
from holdfast.sources.model_store import load_bundle
from tests import brute_force


def get_feature_matrix(df):
    return (
        df.drop(columns=["split_name", "churn_value"], errors="ignore")
        .to_numpy(float)
        .T
    )


@pytest.fixture(scope="module")
def larger_splits(run, small_dir):
    return run("split_and_scale", small_dir).rows.set_index("row_id").sort_index()


@pytest.fixture(scope="module", autouse=True)
def start_ahead(start, selected_jobs, small_dir):
    for name in selected_jobs(test_held_out_accuracy_and_saved_model):
        start(name, small_dir)


def test_adaboost_stumps_reproduce_reported_errors(run, train):
    weights = np.ones(len(train))
    stumps = run("fit_adaboost", trees=20).rows.sort_values("round_no")
    assert stumps.round_no.tolist() == list(range(1, 21))
    for stump in stumps.itertuples():
        predictions = np.where(
            train[stump.feature_name] <= stump.cut_value,
            stump.left_class,
            stump.right_class,
        )
        misclassified = predictions != train.churn_value.to_numpy()
        assert stump.weighted_error == pytest.approx(
            weights[misclassified].sum() / weights.sum(), abs=1e-10
        )
        weights[misclassified] *= np.exp(stump.alpha)


def compute_loss_and_gradient(terms, train):
    coefficients = terms.set_index("term_name").coefficient
    design = train.drop(columns="churn_value").assign(intercept=1.0)[coefficients.index]
    labels = train.churn_value.to_numpy()
    probs = sigmoid(design.to_numpy() @ coefficients.to_numpy())
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    return (
        coefficients,
        -weights @ np.log(np.where(labels, probs, 1 - probs)),
        (weights * (probs - labels)) @ design,
    )


def test_logistic_coefficients_minimise_the_objective(run, train):
    job = run("fit_logistic")
    coefficients, loss, gradient = compute_loss_and_gradient(job.rows, train)
    penalised = coefficients.mask(coefficients.index == "intercept", 0)
    assert job.rows.objective.tolist() == pytest.approx(
        [loss + penalised @ penalised / 2] * 39
    )
    assert (gradient + penalised).abs().max() < 0.01
    assert load_bundle(job.workspace).metrics["converged"]


def test_stronger_l1_penalty_selects_fewer_features(run, train):
    nonzero_counts = []
    for c, terms in run("fit_sparse_logistic").rows.groupby("c_value"):
        coefficients, loss, gradient = compute_loss_and_gradient(terms, train)
        coefficients = coefficients.drop("intercept")
        assert terms.objective.tolist() == pytest.approx(
            [c * loss + coefficients.abs().sum()] * 39
        )
        assert (c * gradient).abs().max() < 1.01
        assert (
            (c * gradient + np.sign(coefficients))[
                coefficients.index[coefficients != 0]
            ].abs()
            < 0.01
        ).all()
        nonzero_counts.append((coefficients != 0).sum())
    assert (
        nonzero_counts == sorted(nonzero_counts)
        and nonzero_counts[0] < 3 < 20 < nonzero_counts[-1]
    )


def test_leaf_probabilities_match_weighted_training_churn_rate(run, splits):
    scores = run("fit_decision_tree").rows.set_index("row_id").sort_index()
    assert scores.split_name.tolist() == splits.split_name.tolist()
    assert scores.leaf_path.str.fullmatch("[LR]{1,6}").all()
    train = scores.query("split_name == 'train'")
    weights = 1 / train.churn_value.map(train.churn_value.value_counts())
    churn_rates = (weights * train.churn_value).groupby(
        train.leaf_path
    ).sum() / weights.groupby(train.leaf_path).sum()
    np.testing.assert_allclose(
        scores.churn_probability, scores.leaf_path.map(churn_rates)
    )


def test_stacked_ensemble_applies_linear_model_to_base_predictions(run):
    job = run("fit_stacked_ensemble", trees=5)
    model = load_bundle(job.workspace).model
    scores = job.rows
    base_probs = (
        scores[
            ["forest_probability", "regularized_probability", "boosting_probability"]
        ]
        .to_numpy()
        .T
    )
    np.testing.assert_allclose(
        scores.churn_probability, model.combiner.predict(base_probs)
    )
    assert [len(base.trees.roots) for base in model.bases] == [5] * 3 and set(
        scores.tree_count
    ) == {5}


@pytest.mark.parametrize(
    ("name", "floor"),
    [
        ("fit_random_forest", 0.82),
        ("fit_extra_trees", 0.82),
        ("fit_gradient_boosting", 0.82),
        ("fit_regularized_boosting", 0.81),
    ],
)
def test_held_out_accuracy_and_saved_model(run, small_dir, larger_splits, name, floor):
    job = run(name, small_dir)
    test = larger_splits.query("split_name == 'test'")
    scores = job.rows.set_index("row_id").sort_index()
    model = load_bundle(job.workspace).model
    assert scores.churn_value.equals(test.churn_value) and len(model.trees.roots) == 200
    assert brute_force.roc_auc(scores.churn_value, scores.churn_probability) >= floor
    np.testing.assert_allclose(
        model.predict(get_feature_matrix(test)), scores.churn_probability
    )
    prediction_bias = scores.churn_probability.mean() - larger_splits.churn_value.mean()
    assert (
        abs(prediction_bias) < 0.03
        if name == "fit_gradient_boosting"
        else prediction_bias > 0.03
    )
