"""Check evaluation metrics against known values, and approximate metrics against exact ones."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import metrics


def test_binary_metrics_match_known_confusion_matrix(frame):
    rows = [(1, 0.16)] * 331 + [(0, 0.9)] * 360 + [(1, 0.15)] * 43 + [(0, 0.0)] * 675
    actual = metrics.binary_metrics(
        frame(rows, "label INT, score DOUBLE"), [], 0.16
    ).first()
    assert tuple(actual) == pytest.approx(
        (675, 360, 43, 331, 0.713982, 0.479016, 0.885027, 0.621596, 0.756744), abs=1e-6
    )


def test_auc_counts_ties_as_half_and_average_precision_is_not_interpolated(frame):
    scored_df = frame(
        zip([0, 0, 1, 0, 1, 1], [0.1, 0.4, 0.4, 0.6, 0.7, 0.9]),
        "label INT, score DOUBLE",
    )
    assert tuple(metrics.ranking_metrics(scored_df, []).first()) == pytest.approx(
        (0.833333, 0.866667), abs=1e-6
    )


def test_score_just_below_threshold_is_classified_negative(frame):
    thresholds = np.arange(30, 170) / 200
    rows = [(1, score) for score in thresholds] + [
        (0, score) for score in np.nextafter(thresholds, 0)
    ]
    sweep = (
        metrics.threshold_sweep(frame(rows, "label INT, score DOUBLE"), [])
        .toPandas()
        .sort_values("step_no")
    )
    assert sweep.true_positives.tolist() == list(range(140, 0, -1))
    assert sweep.false_positives.tolist() == list(range(139, -1, -1))


def test_approx_metrics_handle_ties_clustered_scores_and_class_imbalance(frame):
    rng = np.random.default_rng(0)
    probabilities = rng.beta(2, 3, 40_000)
    labels = (rng.random(len(probabilities)) < probabilities).astype(int)
    groups = {
        "smooth": (labels, probabilities),
        "tied": (labels, probabilities.round(1)),
        "half_tied": (labels, np.maximum(probabilities, 0.4)),
        "crowded": (labels, 0.5 + probabilities * 1e-11),
        "rare": (
            labels * (rng.random(len(probabilities)) < probabilities**6),
            probabilities,
        ),
        "one_class": (0 * labels, probabilities),
    }
    pdf = pd.concat(
        pd.DataFrame({"group": name, "label": y, "score": p})
        for name, (y, p) in groups.items()
    )
    scored_df = frame(pdf.reset_index(names="id"))
    estimated = (
        metrics.approx_ranking_metrics(scored_df, ["group"], "id")
        .toPandas()
        .set_index("group")
        .sort_index()
    )
    exact = (
        metrics.ranking_metrics(scored_df, ["group"])
        .toPandas()
        .set_index("group")
        .sort_index()
    )
    np.testing.assert_allclose(estimated[exact.columns], exact, rtol=0, atol=0.001)
    assert estimated.positive_count.equals(pdf.groupby("group").label.sum()) and set(
        estimated.row_count
    ) == {40_000}


def test_approx_metrics_on_score_log_match_leaderboard(run):
    estimated = (
        run("approx_ranking_metrics")
        .rows.query("split_name == 'cv'")
        .set_index("model_name")
        .sort_index()
    )
    exact = run("model_leaderboard").rows.set_index("model_name").sort_index()
    np.testing.assert_allclose(estimated.roc_auc, exact.roc_auc, atol=1e-9)
    np.testing.assert_allclose(
        estimated.average_precision,
        exact.average_precision.where(exact.roc_auc.notna()),
    )
