"""Verify that each audit detects a deliberately injected fault."""

import numpy as np
import pandas as pd
import pytest

from holdfast.models.linear import LinearModel
from holdfast.operators import audits


def test_matching_totals_alone_do_not_imply_missingness_leakage(frame):
    rows = [
        (1, "", "x"),
        (1, " ", None),
        (0, None, "x"),
        (0, None, None),
        (2, "x", None),
    ]
    result_df = audits.detect_missingness_leakage(
        frame(rows, "y INT, leak STRING, chance STRING"), ["leak", "chance"], "y"
    )
    assert dict(result_df["field_name", "is_leak"].collect()) == {
        "leak": True,
        "chance": False,
    }


def test_single_feature_auc_is_oriented_by_covariance_sign(frame):
    columns = {
        "leak": [9, 8, 7, 1, 2],
        "outlier": [1, 2, 100, 3, 4],
        "flat": [5] * 5,
        "inverse": [1, 1, 1, 2, 2],
    }
    result_df = audits.single_feature_auc(
        frame(pd.DataFrame({**columns, "y": [1, 1, 1, 0, 0]})), list(columns), "y"
    )
    assert {
        row.feature_name: (round(row.roc_auc, 3), row.status)
        for row in result_df.collect()
    } == {
        "leak": (1, "suspicious"),
        "outlier": (0.333, "weak"),
        "flat": (0.5, "weak"),
        "inverse": (1, "suspicious"),
    }


def test_permutation_importance_flags_dominant_feature(spark):
    df = spark.range(4000).selectExpr(
        "id", "int(id < 1000) AS y", "int(id < 1000) AS leak", "id % 7 AS unused"
    )
    result_df = audits.permutation_importance(
        df, LinearModel((10.0, 0.0), -5.0), "id", "y", ["leak", "unused"]
    )
    leak, unused = result_df.orderBy("feature_name").collect()
    assert (leak.base_accuracy, leak.status) == (1, "dominates")
    assert (
        leak.mean_drop == pytest.approx(2 * 0.25 * 0.75, abs=0.008)
        and 0 < leak.std_drop < 0.015
    )
    assert (unused.mean_drop, unused.std_drop, unused.status) == (0, 0, "minor")


def test_scaler_audit_identifies_data_used_for_fitting(frame):
    df = frame(
        [("train", 1, 7), ("train", 3, 7), ("test", 8, 7)],
        "split_name STRING, x INT, z INT",
    )
    scalers = {
        "train_only": {"x": 2.0},
        "fit_on_full": {"x": 4.0},
        "mismatch": {"x": 3.0},
        "inconclusive": {"z": 7.0},
    }
    statuses = dict(
        audits.audit_scalers(df, scalers)["scaler_name", "status"].collect()
    )
    assert statuses == {name: name for name in scalers}


def test_overlap_counts_distinct_tuples(frame):
    rows = [
        ("train", 1),
        ("train", 1),
        ("train", 2),
        ("test", 1),
        ("test", 1),
        ("test", 3),
        ("test", 4),
    ]
    synthetic_df = frame(zip([1.0, 3.0, 3.0, 2.5]), "x DOUBLE")
    actual = audits.count_split_overlap(
        frame(rows, "split_name STRING, x INT"), synthetic_df, ["x"]
    ).first()
    assert tuple(actual) == pytest.approx((2, 3, 1, 100 / 3, 4, 1))


def test_class_range_audit_fails_on_truncated_and_disjoint_ranges(frame):
    df = frame(
        [(0, 0, 10.0), (0, 9, 30.0), (1, 5, 40.0), (1, 9, 90.0)],
        "y INT, age INT, amount DOUBLE",
    )
    actual = audits.audit_class_ranges(df, "y", "age", "amount").first()
    assert (actual.age_ok, actual.amount_overlap, actual.amount_ok) == (
        False,
        -10,
        False,
    )
    single_class = audits.audit_class_ranges(
        df.where("y = 0"), "y", "age", "amount"
    ).first()
    assert (
        single_class.age_ok,
        single_class.amount_overlap,
        single_class.amount_ok,
    ) == (False, None, False)


def test_lineage_audit_detects_retained_leaks_missing_fields_and_derived_leaks(frame):
    roles = {
        "id": "identifier",
        "age": "numeric",
        "plan": "categorical",
        "score": "leakage",
        "exit_reason": "leakage",
    }
    actual = audits.audit_column_lineage(
        frame([], "age INT, score INT"), roles, ["age", "Has Exit Reason"]
    ).toPandas()
    assert set(actual.field_name[actual.is_wrong]) == {"plan", "score"}
    assert actual.set_index("field_name").echoed_in.dropna().to_dict() == {
        "exit_reason": "Has Exit Reason"
    }
