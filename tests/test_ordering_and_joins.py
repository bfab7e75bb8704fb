"""Tests for the ordering and join operators that distribute skewed keys across tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins, ordering


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with half the rows in one group, some in the null group and the rest in many small groups."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", None, "small"], 4000, p=[0.5, 0.2, 0.3])
    groups = [
        f"small-{rng.integers(200)}" if group == "small" else group for group in groups
    ]
    return pd.DataFrame(
        {
            "the group": groups,
            "id": rng.permutation(4000),
            "amount": rng.integers(-5, 50, 4000),
        }
    )


def test_running_totals_match_pandas(frame, skewed):
    totals = ordering.running_totals(
        frame(skewed), ["the group"], [F.desc("id")], {"so_far": "amount"}
    ).toPandas()
    totals = totals.sort_values("id", ascending=False)
    amounts = totals.groupby("the group", dropna=False).amount
    assert len(totals) == len(skewed)
    assert totals.so_far.tolist() == amounts.cumsum().tolist()
    assert totals.so_far_total.tolist() == amounts.transform("sum").tolist()


def test_range_partitioning_balances_skewed_groups(frame, skewed):
    partitioned = ordering.RangePartitions.cut(
        frame(skewed), ["the group"], ["id"]
    ).sliced.toPandas()
    assert partitioned.groupby("_slice").size().max() < len(skewed) / 5


def test_ranks_globally_without_group_columns(frame, skewed):
    ranked = ordering.rank_within(frame(skewed), [], ["id"]).toPandas()
    assert (ranked.rank_no == ranked.id + 1).all()


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group(frame, skewed, k):
    top_k = ordering.top_per_group(frame(skewed), ["the group"], ["id"], k).toPandas()
    assert (
        sorted(top_k.id)
        == skewed.sort_values("id")
        .groupby("the group", dropna=False)
        .head(k)
        .id.tolist()
    )


def test_exact_quantiles_interpolate(frame, skewed):
    quantiles = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    actual = ordering.exact_quantiles(
        frame(skewed.fillna("none")), ["the group"], "amount", quantiles
    ).toPandas()
    expected = (
        skewed.fillna("none")
        .groupby("the group")
        .amount.quantile(list(quantiles.values()))
        .unstack()
    )
    np.testing.assert_allclose(
        actual.set_index("the group").sort_index(), expected, atol=1e-12
    )


@pytest.mark.parametrize("limit", [None, 0], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_returns_all_matches(frame, skewed, how, limit):
    lookup = pd.DataFrame(
        {"the group": ["hot", "hot", "small-1", "unused"], "tag": [1, 2, 3, 4]}
    )
    joined = joins.lookup_join(
        frame(skewed), frame(lookup), ["the group"], "id", how, limit
    ).toPandas()
    expected = skewed.merge(lookup, how=how)
    assert sorted(zip(joined.id, joined.tag.fillna(0))) == sorted(
        zip(expected.id, expected.tag.fillna(0))
    )


def test_salted_join_distributes_hot_key_across_partitions(frame, skewed):
    lookup_df = frame(skewed[["the group"]].drop_duplicates())
    joined_df = joins.salted_join(
        frame(skewed), lookup_df, ["the group"], "id"
    ).withColumn("task", F.spark_partition_id())
    assert joined_df.toPandas().query("`the group` == 'hot'").task.nunique() > 3


def test_salted_join_matches_int_and_bigint_keys(spark, frame):
    fact_df = spark.range(1000).selectExpr("id", "id % 2 AS key")
    assert (
        joins.salted_join(
            fact_df, frame([(0,), (1,)], "key INT"), ["key"], "id"
        ).count()
        == 1000
    )
