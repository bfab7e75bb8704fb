"""Tests for feature screening, mutual information, encoding and the feature selection job."""

import numpy as np
import pandas as pd
import pytest

from holdfast import telecom
from holdfast.operators import encoding, mutual_info, selection
from tests import brute_force


def make_level_counts(frame, contingency_table):
    rows = [
        ("x", str(level), *counts) for level, counts in enumerate(contingency_table)
    ]
    return frame(
        rows,
        "feature_name STRING, level_text STRING, negatives BIGINT, positives BIGINT",
    )


@pytest.mark.parametrize(
    ("table", "statistic", "degrees", "p_value", "information"),
    [
        ([[10, 20], [30, 15]], 6.752232, 1, 0.009363, 0.054409),
        ([[10, 20], [30, 15], [5, 5]], 8.067130, 2, 0.017711, 0.048239),
        ([[10, 20]], 0, 0, 1, 0),
        ([[10, 0], [5, 0]], 0, 0, 1, 0),
    ],
)
def test_known_contingency_tables(
    frame, table, statistic, degrees, p_value, information
):
    chi_square_row = selection.chi_square(
        make_level_counts(frame, table), ["x"]
    ).first()
    assert chi_square_row[1:4] == pytest.approx((statistic, degrees, p_value), abs=1e-6)
    mutual_info_row = mutual_info.discrete_mutual_info(
        make_level_counts(frame, table)
    ).first()
    assert mutual_info_row.mutual_info == pytest.approx(information, abs=1e-6)


@pytest.fixture(scope="module")
def engineered(run):
    return run("engineer_features").output("engineered")


def test_chi_square_for_all_categorical_candidates(run, engineered):
    results = run("chi_square_tests").rows
    assert set(results.feature_name) == set(telecom.CATEGORICAL_CANDIDATES)
    for row in results.itertuples():
        observed = pd.crosstab(
            engineered[row.feature_name], engineered.churn_value
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        diff = np.maximum(np.abs(observed - expected) - 0.5 * (len(observed) == 2), 0)
        assert (row.statistic, row.degrees_of_freedom) == (
            pytest.approx((diff**2 / expected).sum()),
            len(observed) - 1,
        )


def test_continuous_mutual_info_matches_mean_over_tie_breaking_noise(frame):
    rng = np.random.default_rng(0)
    labels = (rng.random(400) < 0.3).astype(int)
    continuous = rng.normal(size=400) + 1.5 * labels
    columns = {
        "no_ties": continuous,
        "few_ties": (continuous * 30).round(),
        "many_ties": (continuous * 3).round(),
        "flag": (continuous > 1).astype(float),
        "one_hot_value": np.where(continuous < 0, 0, continuous),
    }
    df = frame(pd.DataFrame({**columns, "label": labels}))
    actual = mutual_info.continuous_mutual_info(
        df, list(columns), "label", k=3, run_length=7
    ).toPandas()
    for row in actual.itertuples():
        estimates = [
            brute_force.noisy_mutual_info(columns[row.feature_name], labels, 3, rng)
            for _ in range(300)
        ]
        tolerance = (
            1e-9
            if row.feature_name == "no_ties"
            else 0.001 + 3 * np.std(estimates) / np.sqrt(len(estimates))
        )
        assert (row.row_count, row.mutual_info) == (
            400,
            pytest.approx(np.mean(estimates), abs=tolerance),
        ), row


def test_continuous_mutual_info_is_null_without_enough_rows_per_class(frame):
    df = frame(
        [(float(x), None, int(x < 3)) for x in range(20)],
        "x DOUBLE, none DOUBLE, label INT",
    )
    actual = (
        mutual_info.continuous_mutual_info(df, ["x", "none"], "label", k=3)
        .orderBy("feature_name")
        .collect()
    )
    assert list(map(tuple, actual)) == [("none", 0, None), ("x", 20, None)]


def test_mutual_info_ranking_of_candidate_features(run, engineered):
    ranking = run("mutual_info_ranking").rows.sort_values("rank_no")
    assert (
        ranking.rank_no.tolist() == list(range(1, 26))
        and ranking.mutual_info.is_monotonic_decreasing
    )
    labels = engineered.churn_value.to_numpy()
    rng = np.random.default_rng(0)
    for row in ranking.itertuples():
        values = engineered[row.feature_name]
        if row.feature_kind == "numeric":
            expected = np.mean(
                [
                    brute_force.noisy_mutual_info(values.to_numpy(), labels, 5, rng)
                    for _ in range(3)
                ]
            )
            assert row.mutual_info == pytest.approx(max(expected, 0), abs=0.015)
        else:
            joint = pd.crosstab(
                values.fillna("<null>"), labels, normalize=True
            ).to_numpy()
            independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
            mask = joint > 0
            assert row.mutual_info == pytest.approx(
                (joint[mask] * np.log(joint[mask] / independent[mask])).sum()
            )


def test_mutual_info_ranking_of_encoded_features(run, splits):
    ranking = run("encoded_mutual_info").rows.sort_values("rank_no")
    assert len(ranking) == 38 and set(ranking.row_count) == {len(splits)}
    assert (
        ranking.mutual_info.is_monotonic_decreasing and ranking.mutual_info.min() >= 0
    )
    assert (ranking.strength == "high").tolist() == (
        ranking.mutual_info > 0.02
    ).tolist()


def test_selection_applies_first_matching_rule(frame):
    cases_df = frame(
        [
            ("flat", "categorical", 0.01, True, 0.9, 0.0, "drop_low_variance"),
            ("copy", "numeric", 9.0, False, None, 0.5, "drop_redundant"),
            ("noise", "categorical", 0.2, False, 0.06, 0.0099, "drop_not_significant"),
            ("rounds_up", "categorical", 0.2, False, 0.06, 0.00996, "keep"),
            ("doubted", "categorical", 0.2, False, 0.01, 0.004, "drop_no_power"),
            ("weak_number", "numeric", 0.0, False, None, 0.0, "keep"),
        ],
        """feature_name STRING, feature_kind STRING, variance DOUBLE, is_low_variance BOOLEAN, p_value DOUBLE,
           mutual_info DOUBLE, wanted STRING""",
    )
    result_df = selection.build_selection_decisions(
        cases_df.select("feature_name", "feature_kind", "variance", "is_low_variance"),
        cases_df.select("feature_name", "p_value"),
        cases_df.selectExpr("feature_name", "mutual_info", "1 AS rank_no"),
        redundant=["copy"],
        doubtful=["doubted"],
    )
    assert dict(result_df["feature_name", "decision"].collect()) == dict(
        cases_df["feature_name", "wanted"].collect()
    )


def test_selection_writes_retained_features_as_numeric_columns(run, engineered):
    job = run("select_and_encode_features")
    decisions = job.rows.set_index("feature_name")
    selected = job.output("selected").set_index("row_id")
    kept = decisions[decisions.decision == "keep"]
    assert len(decisions) == 25 and decisions.encoding.notna().sum() == len(kept)
    assert set(decisions.decision[list(telecom.REDUNDANT_NUMERIC_FEATURES)]) == {
        "drop_redundant"
    }
    assert selected.shape == (len(engineered), len(kept) + 1)
    assert job.output("selected_validation").text_columns.item() == 0
    ranked_features = (
        job.output("selection_scores")
        .query("decision == 'keep'")
        .sort_values("rank_no")
        .feature_name
    )
    assert (
        job.workspace.read_document("feature_order")["features"]
        == ranked_features.tolist()
    )

    wide = expand_one_hot_columns(selected, job.output("codebook"))
    assert wide.shape[1] == kept.encoded_width.sum() + 1
    sparse_entries = run("encode_categoricals").rows.query(
        "feature_name in @kept.index"
    )
    assert_same_cells(
        wide.drop(columns=[*telecom.RETAINED_NUMERIC_FEATURES, "churn_value"]),
        sparse_entries,
    )


def expand_one_hot_columns(encoded, codebook):
    """Expand the one-hot vectors in an encoded table into one column per indicator."""
    columns = {}
    for name, values in encoded.items():
        levels = codebook.query(
            "feature_name == @name and encoding == 'one_hot' and code > 0"
        )
        if levels.empty:
            columns[name] = values
        else:
            assert {vector["size"] for vector in values} == {len(levels)}
        for level, code in zip(levels.level_text, levels.code):
            columns[f"{name}_{level}"] = values.map(
                lambda vector: vector["values"] @ (vector["indices"] == code - 1)
            )
    return pd.DataFrame(columns).sort_index()


def assert_same_cells(wide, sparse_entries):
    stacked = wide.fillna(-1).stack()
    expected = sparse_entries.set_index(
        [wide.index.name, "encoded_name"]
    ).encoded_value.fillna(-1)
    assert stacked[stacked != 0].to_dict() == expected.to_dict()


def test_one_hot_encodes_200_levels_as_199_indicators(frame):
    df = frame(((i, f"level {i % 200}") for i in range(300)), "id INT, plan STRING")
    encoder = encoding.Encoder.of(encoding.fit_codebook(df, ["plan"], {}), ["plan"])
    wide = expand_one_hot_columns(
        encoder.transform(df, "id").toArrow().to_pandas().set_index("id"),
        encoder.codebook.toPandas(),
    )
    dummies = pd.get_dummies(
        df.toPandas().set_index("id"), drop_first=True, dtype=float
    )
    assert wide.shape == (300, 199) and wide[dummies.columns].equals(dummies)
    assert_same_cells(wide, encoder.sparse(df, "id").toPandas())


def test_preview_matches_transposed_head_of_selected_table(run):
    job = run("select_and_encode_features")
    head = expand_one_hot_columns(
        job.output("selected").set_index("row_id").sort_index().head(),
        job.output("codebook"),
    )
    preview = (
        run("preview_selected_features")
        .rows.set_index("encoded_name")
        .drop(columns="feature_name")
    )
    assert sorted(preview.index) == sorted(head.columns)
    np.testing.assert_array_equal(preview.loc[head.columns], head.T)


def test_fitted_codebook_encodes_new_rows_consistently(frame, monkeypatch):
    schema = "id INT, plan STRING, yes STRING, size STRING"
    train_df = frame(
        [(1, "A", "No", "S"), (2, "B", "Yes", "L"), (3, "b", None, "L")], schema
    )
    new_df = frame([(1, "b", "Yes", "S"), (2, "unseen", "unseen", "unseen")], schema)
    columns = ["plan", "yes", "size"]
    encoder = encoding.Encoder.of(
        encoding.fit_codebook(train_df, columns, {"size": ["S", "L"]}), columns
    )
    assert encoder.encodings == {"plan": "one_hot", "yes": "binary", "size": "ordinal"}

    expected = [(1, (2, [1], [1.0]), 1, 0), (2, (2, [], []), None, None)]
    assert encoder.transform(new_df, "id").orderBy("id").collect() == expected
    monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", 0)
    assert encoder.transform(new_df, "id").orderBy("id").collect() == expected

    assert sorted(
        encoder.transposed(
            new_df.selectExpr("*", "id / 2 AS x"), "id", rows=3
        ).collect()
    ) == [
        ("plan", "plan_B", 0, 0, None),
        ("plan", "plan_b", 1, 0, None),
        ("size", "size", 0, None, None),
        ("x", "x", 0.5, 1, None),
        ("yes", "yes", 1, None, None),
    ]
