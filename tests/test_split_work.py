"""Tests that shuffled fold assignment hashes each key only once per scan."""

import hashlib

from holdfast.operators import splitting


def test_fold_boundary_lookup_uses_only_hash_digests(spark, monkeypatch):
    original_collect = splitting.collect_bounded
    plans = []

    def collect_spy(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df, *args)

    monkeypatch.setattr(splitting, "collect_bounded", collect_spy)
    # Use wide buckets so that fold boundaries fall inside them.
    monkeypatch.setattr(splitting, "_RESOLUTION", 0.1)
    df = spark.range(3000).selectExpr("id", "int(id % 3 = 0) AS label")
    folds = splitting.assign_shuffled_folds(
        df, "id", "label", folds=5, seed=1
    ).collect()
    folds.sort(key=lambda row: hashlib.md5(f"folds-1:{row.id}".encode()).hexdigest())
    for label, size in enumerate((2000, 1000)):
        assert [row.fold_no for row in folds if row.label == label] == [
            5 * rank // size for rank in range(size)
        ]
    assert [(plan.count("md5("), plan.count("conv(")) for plan in plans] == [(1, 0)]
