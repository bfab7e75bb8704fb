"""Tests for profiling, distributions and cleaning, covering known values, edge cases and approximate reports."""

import math

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import cleaning, distributions, profiling
from tests.comparison import run_sql

SPECIAL_COLUMN_NAME = "Total (a.b)"


@pytest.fixture
def five(frame):
    return frame(
        zip([1.0, 2.0, 3.0, 4.0, 10.0, math.nan, math.inf, None]),
        f"`{SPECIAL_COLUMN_NAME}` DOUBLE",
    )


def test_summary_of_known_values(five):
    row = distributions.describe_numeric(five, [SPECIAL_COLUMN_NAME]).first()
    assert (row.value_count, row.q1, row.median_value, row.q3) == (5, 2, 3, 4)
    assert (row.std_value, row.skewness) == pytest.approx(
        (3.535534, 1.697056), abs=1e-6
    )


def test_box_stats_of_known_values(five):
    row = distributions.box_stats(five, [SPECIAL_COLUMN_NAME]).first()
    assert (row.lower_fence, row.upper_fence, row.upper_whisker, row.high_outliers) == (
        -1,
        7,
        4,
        1,
    )


def test_histogram_of_known_values(five):
    bins = (
        distributions.histogram(five, [SPECIAL_COLUMN_NAME], 3)
        .orderBy("bin_no")
        .collect()
    )
    assert [(row.lower_edge, row.upper_edge, row.row_count) for row in bins] == [
        (1, 4, 3),
        (4, 7, 1),
        (7, 10, 1),
    ]


def test_constant_and_all_null_columns(frame):
    df = frame([(0.1, None)] * 7, "flat DOUBLE, none DOUBLE")
    columns = ["flat", "none"]
    summary = {
        row.field_name: row
        for row in distributions.describe_numeric(df, columns).collect()
    }
    assert (summary["flat"].std_value, summary["flat"].skewness) == (0, 0)
    assert (summary["none"].value_count, summary["none"].q1) == (0, None)
    bins = distributions.histogram(df, columns, 2).orderBy("bin_no").collect()
    assert [(row.field_name, row.lower_edge) for row in bins] == [
        ("flat", -0.4),
        ("flat", pytest.approx(0.1)),
    ]
    assert distributions.kde(df, columns).count() == 0
    assert (
        distributions.correlations(df.selectExpr("flat", "rand(1) AS x"), ["flat", "x"])
        .first()
        .correlation
        is None
    )


def test_empty_table_profile_has_one_row_per_column(frame):
    empty_df = frame([], "id INT, a STRING, b DOUBLE")
    assert [
        row.row_count
        for row in profiling.profile_columns(empty_df, "id", ["a", "b"]).collect()
    ] == [0, 0]
    assert [row[1:] for row in profiling.approx_profile(empty_df, ["b"]).collect()] == [
        (0, 0, None, None, None)
    ]
    assert tuple(cleaning.count_duplicates(empty_df, ["a"]).first()) == (0, 0, 0, 0)


def test_kde_matches_exact_gaussian_kde(frame):
    rng = np.random.default_rng(0)
    samples = {
        "smooth": rng.lognormal(size=3000),
        "tied": rng.integers(0, 4, 3000).astype(float),
        "one_outlier": np.append(rng.normal(size=2999), 1e7),
    }
    curves = (
        distributions.kde(frame(pd.DataFrame(samples)), list(samples))
        .toPandas()
        .sort_values("point_no")
    )
    for name, values in samples.items():
        curve = curves[curves.field_name == name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1000
        )
        kernels = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
            / bandwidth
            / math.sqrt(math.tau)
        )
        expected = kernels.mean(axis=1)
        np.testing.assert_allclose(curve.x_value, grid, atol=1e-8)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(
            curve.density, expected, rtol=0, atol=1e-5 * expected.max()
        )


def test_density_curves_integrate_to_one(run):
    curves = (
        run("density_curves")
        .rows.sort_values("point_no")
        .groupby(["field_name", "group_name"])
    )
    assert [
        np.trapezoid(curve.density, curve.x_value) for _, curve in curves
    ] == pytest.approx([1] * 9, abs=1e-4)


def test_approx_profile_is_within_tolerance(run, small_dir):
    raw = (
        run_sql("SELECT * FROM subscribers", small_dir)
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )
    raw["total_charges"] = pd.to_numeric(raw.total_charges, errors="coerce")
    profile = run("approx_column_profile", small_dir).rows
    assert len(profile) == 33
    for row in profile.itertuples():
        values = raw[row.field_name].dropna()
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
        if values.dtype == object:
            assert math.isnan(row.median_value)
            continue
        for quantile, estimate in {
            0.25: row.q1,
            0.5: row.median_value,
            0.75: row.q3,
        }.items():
            assert (values == estimate).any()
            assert (
                (values < estimate).mean() - 0.001
                <= quantile
                <= (values <= estimate).mean() + 0.001
            )


def test_exploration_job_publishes_reports(run):
    job = run("explore_subscribers")
    assert set(job.output("field_profile").field_type) == {"string", "bigint", "double"}
    missing = job.output("missing_values")
    assert (
        missing.missing_count.is_monotonic_decreasing
        and missing.missing_count.min() > 0
    )
    assert len(job.output("first_and_last_rows")) == 10
    assert job.output("class_balance").blank_rows.item() >= 2
    assert (
        len(job.output("numeric_summary")) == 9
        and len(job.output("segment_churn_rates")) > 50
    )


def test_cleaning_row_counts_reconcile(run):
    job = run("clean_subscribers")
    counts = job.output("cleaning_tally").iloc[0]
    assert (
        counts.kept_rows + counts.rejected_rows + counts.blank_rows == counts.input_rows
    )
    assert (counts.kept_rows, counts.rejected_rows) == (
        len(job.table),
        len(job.output("rejected_rows")),
    )
    reasons = set(job.output("rejected_rows").reject_reason)
    assert reasons == {"invalid_label", "missing_tenure", "missing_monthly_charges"}
    assert job.output("repeated_rows").largest_group.item() >= 520
    assert (
        len(job.output("outliers")) == 3
        and job.output("cleaned_validation").column_count.item() == 20
    )


def test_cleaning_operators_are_schema_agnostic(frame):
    df = frame(
        [(1, "a", math.nan, "late"), (2, None, math.nan, "late")],
        "id INT, name STRING, x DOUBLE, why STRING",
    )
    assert [
        row.id for row in cleaning.drop_blank_rows(df, ignore=["id", "why"]).collect()
    ] == [1]
    assert cleaning.drop_by_role(
        df, {"name": "identifier", "x": "numeric", "why": "leakage"}
    ).columns == ["id", "x"]
    assert cleaning.fill_constant(df, {"x": 0.0}).first().x == 0
