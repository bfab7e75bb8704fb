"""Tests that operators passing wide rows to Python workers limit the batch size on any Spark session."""

import pytest

from holdfast.models.linear import LinearModel
from holdfast.operators import audits
from holdfast.session import BATCH_BYTES, BATCH_SETTING


@pytest.mark.parametrize("own", [None, "1000000"])
def test_permutation_importance_sets_batch_limit_unless_configured(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(BATCH_SETTING, own)
    df = session.range(0, 20, 1, 1).selectExpr("id", "id % 2 AS label", "id % 2 AS x")
    audits.permutation_importance(
        df, LinearModel((2.0,), -1.0), "id", "label", ["x"], repeats=1
    )
    assert session.conf.get(BATCH_SETTING) == (own or str(BATCH_BYTES))
