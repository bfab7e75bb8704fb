"""Tests for report operators against values computed by hand or in pandas, independently of the SQL statements."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import audits, metrics, resampling, segments

NAMES = ["x", "y", "z"]


def collect_approx_rows(df, *order_by):
    return [pytest.approx(tuple(row)) for row in df.orderBy(*order_by).collect()]


@pytest.fixture(scope="module")
def customers(frame):
    rows = [
        ("a", "web", 1, 1),
        ("a", "web", 2, 1),
        ("a", "shop", 3, 0),
        ("b", "web", 4, 1),
        (None, "web", 5, 0),
    ]
    rows += [("b", "web", 6, 0)] * 3 + [("c", "shop", 7, 0)] * 2
    return frame(rows, "plan STRING, channel STRING, months INT, label INT")


def test_segment_rates_and_rate_spread(customers):
    assert collect_approx_rows(
        segments.segment_rates(customers, ["plan"], "label"), "rank_no"
    ) == [
        ("plan", "a", 3, 2, 2 / 3, 0.3, "high", 1),
        ("plan", "b", 4, 1, 0.25, 0.3, "medium", 2),
        ("plan", "c", 2, 0, 0, 0.3, "low", 3),
    ]
    spread_df = segments.rate_spread(customers, ["plan", "channel"], "label")
    assert collect_approx_rows(spread_df, "feature_name") == [
        ("channel", 0, 3 / 7, 3 / 7),
        ("plan", 0, 2 / 3, 2 / 3),
    ]
    top_segments_df = segments.top_segment_rates(customers, "plan", "label", k=2)
    assert collect_approx_rows(top_segments_df, "rank_no") == [
        ("a", 3, 3, 2 / 3, 1),
        ("b", 4, 4, 0.25, 2),
    ]


def test_crosstab_pivot_and_correlation(customers):
    pdf = customers.toPandas()
    actual = (
        segments.crosstab(customers, ["plan"], "label")
        .toPandas()
        .pivot(index="level_text", columns="label")
    )
    np.testing.assert_array_equal(actual.row_count, pd.crosstab(pdf.plan, pdf.label))
    np.testing.assert_allclose(
        actual.row_share, pd.crosstab(pdf.plan, pdf.label, normalize="index")
    )
    pivot_df = segments.rate_pivot(
        customers, "plan", "channel", {"shop": "shop", "web": "web"}, "label"
    )
    assert collect_approx_rows(pivot_df, "plan") == [
        ("a", 0, 1),
        ("b", None, 0.25),
        ("c", 0, None),
    ]
    correlation_df = segments.target_correlation(customers, ["months"], "label")
    assert collect_approx_rows(correlation_df, "strength") == [
        ("months", pdf.months.corr(pdf.label), "STRONG")
    ]


@pytest.fixture(scope="module")
def scored(frame):
    return frame(
        zip("mmmmm", [1, 0, 1, 1, 0], [0.9, 0.6, 0.6, 0.3, 0.2]),
        "model STRING, label INT, score DOUBLE",
    )


def test_roc_and_pr_curves_have_one_point_per_distinct_score(scored):
    assert collect_approx_rows(metrics.roc_curve(scored, []), "point_no") == [
        (0, None, 0, 0, 0, 0),
        (1, 0.9, 1, 0, 1 / 3, 0),
        (2, 0.6, 2, 1, 2 / 3, 0.5),
        (3, 0.3, 3, 1, 1, 0.5),
        (4, 0.2, 3, 2, 1, 1),
    ]
    assert collect_approx_rows(
        metrics.precision_recall_curve(scored, []), "point_no"
    ) == [
        (0, None, 1, 0, 0),
        (1, 0.9, 1, 1 / 3, 1 / 3),
        (2, 0.6, 2 / 3, 2 / 3, 5 / 9),
        (3, 0.3, 0.75, 1, 29 / 36),
        (4, 0.2, 0.6, 1, 29 / 36),
    ]


def test_classification_report_and_threshold_comparison(scored):
    assert collect_approx_rows(
        metrics.classification_report(scored, [], 0.3), "row_name"
    ) == [
        ("macro_avg", 0.875, 0.75, 16 / 21, 5, 0.8),
        ("negative", 1, 0.5, 2 / 3, 2, 0.8),
        ("positive", 0.75, 1, 6 / 7, 3, 0.8),
        ("weighted_avg", 0.85, 0.8, 82 / 105, 5, 0.8),
    ]
    tuned_metrics = {"f1": 6 / 7, "f2": 15 / 16, "precision": 0.75, "recall": 1}
    expected = [
        ("m", name, 0.205, 2 / 3, value, value - 2 / 3)
        for name, value in tuned_metrics.items()
    ]
    assert (
        collect_approx_rows(
            metrics.compare_thresholds(scored, scored, ["model"]), "metric_name"
        )
        == expected
    )


def test_cv_audit_grades_scores_and_checks_test_auc_gap(frame):
    schema = "model STRING, roc_auc DOUBLE, accuracy DOUBLE"
    cv_df = frame(
        [("leaky", 0.98, 0.9), ("leaky", 0.96, 0.7), ("sound", 0.85, 0.8)], schema
    )
    report_df = audits.audit_cv_scores(
        cv_df, frame([("leaky", 0.8, 0.5), ("sound", 0.84, 0.5)], schema), ["model"]
    )
    leaky, sound = report_df.orderBy("model").collect()
    assert (
        leaky.mean_auc,
        leaky.std_auc,
        leaky.mean_accuracy,
        leaky.auc_gap,
    ) == pytest.approx((0.97, 0.01, 0.8, 0.17))
    assert (
        "too_good" in tuple(leaky)
        and "realistic" in tuple(sound)
        and (leaky.gap_ok, sound.gap_ok) == (False, True)
    )


@pytest.fixture(scope="module")
def explained(frame):
    """Return rows where x's attribution increases with x (and with y at fixed x) and y's decreases with y."""
    rows = [
        (1, [0.0, 0.0, 5.0], [-3.0, 1.0, 0.5]),
        (2, [0.0, 1.0, 5.0], [-1.0, -1.0, 0.5]),
        (3, [1.0, 0.0, 5.0], [1.0, 2.0, 0.5]),
        (4, [1.0, 1.0, 5.0], [3.0, -2.0, 0.5]),
    ]
    return frame(
        rows, "id INT, feature_values ARRAY<DOUBLE>, attributions ARRAY<DOUBLE>"
    )


def test_resampling_summary(frame):
    summary_df = resampling.resampling_summary(
        frame([(0,)] * 12 + [(1,)] * 4, "label INT"), "label"
    ).where("label = 1")
    assert collect_approx_rows(summary_df.drop("label"), "method_name") == [
        ("class_weights", 4, 16, 0.25, 0, 2, 3),
        ("original", 4, 16, 0.25, 0, 1, 3),
        ("oversample", 12, 24, 0.5, 8, 1, 1),
        ("synthetic", 4, 16, 0.25, 0, 1, 3),
        ("undersample", 4, 8, 0.5, 0, 1, 1),
    ]


def test_variances_and_collinear_pairs(run):
    engineered = run("engineer_features").output("engineered")
    variances = run("variance_screen").rows
    for row in variances.itertuples():
        column = engineered[row.feature_name]
        mode_frequency = column.value_counts(normalize=True).max()
        expected = (
            column.var()
            if row.feature_kind == "numeric"
            else mode_frequency * (1 - mode_frequency)
        )
        assert row.variance == pytest.approx(expected)
    correlations = (
        engineered[variances.feature_name[variances.feature_kind == "numeric"]]
        .corr()
        .stack()
    )
    collinear = {
        frozenset(pair): r
        for pair, r in correlations.items()
        if abs(r) > 0.7 and len(set(pair)) == 2
    }
    pairs = run("collinear_pairs").rows
    assert dict(
        zip(map(frozenset, zip(pairs.feature_a, pairs.feature_b)), pairs.correlation)
    ) == pytest.approx(collinear)
