"""Tests for logistic regression on unmerged rows, which are packed into blocks within their existing partitions."""

import numpy as np
import pytest

from holdfast.learning.fitting import fit
from holdfast.learning.logistic import Logistic
from holdfast.learning.training_set import TrainingSet


def test_merged_and_unmerged_rows_produce_same_model(spark):
    df = spark.range(0, 900, 1, 4).filter("id < 600")
    df = df.selectExpr(
        "id", "id % 7 / 3 AS x", "id % 2 AS flag", "int(id % 7 + id % 5 > 6) AS label"
    )
    models, counts = [], []
    for merge in (True, False):
        with TrainingSet(df, "id", "label", ["x", "flag"], merge=merge) as data:
            models.append(fit(data, Logistic()))
            counts.append(data.exact.row_counts)
    assert counts[0] == counts[1] and sum(counts[1].values()) == 600
    np.testing.assert_allclose(
        models[1].coefficients, models[0].coefficients, atol=1e-10
    )


def test_unmerged_training_raises_on_null_labels(spark):
    df = spark.range(0, 9, 1, 1).selectExpr(
        "id", "id AS x", "nullif(id % 3, 2) AS label"
    )
    with pytest.raises(ValueError, match="both classes"):
        fit(TrainingSet(df, "id", "label", ["x"], merge=False), Logistic())
