"""Tests that feature selection processes most values without a second sort and computes level counts only once."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import mutual_info
from holdfast.operators.encoding import fit_codebook
from holdfast.operators.reshape import level_class_counts


def test_second_sort_only_includes_run_boundary_values(frame, monkeypatch):
    rng, num_rows = np.random.default_rng(0), 6000
    labels = (rng.random(num_rows) < 0.3).astype(int)
    columns = {
        "no_ties": rng.normal(labels),
        "even_steps": rng.integers(0, 1500, num_rows) + 300.0 * labels,
        "cents": rng.normal(2 * labels, 6).round(2),
    }
    df = frame(pd.DataFrame({**columns, "label": labels}))
    original_reaches = mutual_info._reaches
    second_sort_counts = []

    def record_row_count(values, *args):
        second_sort_counts.append(values.rows.count())
        return original_reaches(values, *args)

    def estimate_mutual_info(run_length):
        rows = mutual_info.continuous_mutual_info(
            df, list(columns), "label", 3, run_length
        ).collect()
        assert {row.row_count for row in rows} == {num_rows}
        return {row.feature_name: row.mutual_info for row in rows}

    monkeypatch.setattr(mutual_info, "_reaches", record_row_count)
    # With a run length of 1, every value is a boundary value.
    assert estimate_mutual_info(4096) == pytest.approx(
        estimate_mutual_info(1), abs=1e-11
    )
    assert second_sort_counts[0] < second_sort_counts[1] / 5


def test_fit_codebook_from_precomputed_level_counts(frame):
    rows = [
        ("b", "x", None, "low", 0),
        ("a", "y", None, "high", 1),
        ("c", None, None, "low", None),
    ]
    df = frame(rows, "three STRING, two STRING, none STRING, size STRING, label INT")
    columns = df.columns[:-1]
    ordinals = {"size": ["low", "high"]}
    codebook_df = fit_codebook(
        df.limit(0), columns, ordinals, level_class_counts(df, columns, "label")
    )
    assert sorted(codebook_df.collect()) == sorted(
        fit_codebook(df, columns, ordinals).collect()
    )
