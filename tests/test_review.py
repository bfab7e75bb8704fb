"""Tests for evaluating and explaining a newly published model."""

import shutil

import numpy as np
import pandas as pd
import pytest

from holdfast.models.base import sigmoid
from holdfast.sources.model_store import load_bundle
from tests import brute_force

TREES = 12


@pytest.fixture(scope="module")
def evaluated(run):
    return run("evaluate_published_model", trees=TREES)


def test_evaluation_metrics_are_consistent_with_probabilities(run, evaluated):
    rows = evaluated.rows.sort_values("row_id")
    labels = rows.churn_value.to_numpy()
    scores = rows.churn_probability.to_numpy()
    standalone_predictions = run("fit_gradient_boosting", trees=TREES).rows.sort_values(
        "row_id"
    )
    assert scores.tolist() == standalone_predictions.churn_probability.tolist()
    predicted_positive = scores >= scores[:, None]
    np.testing.assert_allclose(
        rows.point_precision,
        predicted_positive @ labels / predicted_positive.sum(axis=1),
    )
    np.testing.assert_allclose(
        rows.true_positive_rate, predicted_positive @ labels / labels.sum()
    )
    np.testing.assert_allclose(
        rows.false_positive_rate, predicted_positive @ (1 - labels) / (1 - labels).sum()
    )
    np.testing.assert_array_equal(rows.predicted_churn, scores >= 0.16)
    np.testing.assert_allclose(
        rows.recall_score, rows.predicted_churn[labels == 1].mean()
    )
    np.testing.assert_allclose(rows.roc_auc, brute_force.roc_auc(labels, scores))
    np.testing.assert_allclose(
        rows.average_precision, brute_force.average_precision(labels, scores)
    )
    assert (
        len(evaluated.output("roc_curve"))
        == len(evaluated.output("precision_recall_curve"))
        == len(set(scores)) + 1
    )
    assert sorted(evaluated.output("threshold_comparison").threshold) == [0.16, 0.5]


def test_attributions_sum_to_published_predictions(run, evaluated, train):
    job = run("explain_published_model", model_dir=evaluated.workspace.root)
    rows = job.rows
    by_row = job.rows.groupby("row_id")
    probabilities = evaluated.rows.sort_values("row_id").churn_probability
    np.testing.assert_allclose(
        sigmoid(by_row.base_value.first() + by_row.attribution.sum()), probabilities
    )
    log_odds = load_bundle(evaluated.workspace).model.raw_output(
        train.drop(columns="churn_value").to_numpy(float).T
    )
    np.testing.assert_allclose(rows.base_value, log_odds.mean())
    abs_attributions = rows.attribution.abs().groupby(rows.feature_name)
    np.testing.assert_allclose(
        rows.mean_abs_attribution, abs_attributions.transform("mean")
    )
    assert (
        set(by_row.size()) == {38}
        and rows.sort_values("rank_no").mean_abs_attribution.is_monotonic_decreasing
    )
    assert (
        len(job.output("attribution_summary")) == 20
        and job.output("attribution_dependence").rank_no.max() == 4
    )
    assert job.workspace.latest("model_bundle") is None


def test_standalone_reports_accept_published_model(run, evaluated):
    def run_report(job_name):
        return run(job_name, model_dir=evaluated.workspace.root).rows

    expected = evaluated.rows.iloc[0]
    assert run_report("model_performance_report").roc_auc.item() == pytest.approx(
        expected.roc_auc
    )
    assert run_report("confusion_matrices").f2_score.item() == pytest.approx(
        expected.f2_score
    )
    assert run_report("precision_recall_points").step_area.max() == pytest.approx(
        expected.average_precision
    )
    reports = map(run_report, ("feature_insights", "explain_published_model"))
    ranks = (report.groupby("feature_name").rank_no.max() for report in reports)
    pd.testing.assert_series_equal(*ranks)
