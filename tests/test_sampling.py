"""Tests for train/test splits, fold assignment, resampling and nearest-neighbour search."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import resampling, splitting
from tests import brute_force


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).selectExpr(
        "id", f"int(id >= {num_negatives}) AS label"
    )


@pytest.mark.parametrize(
    "resolution", [1024, 2], ids=["fine buckets", "cuts inside buckets"]
)
def test_stratified_split_holds_out_lowest_hashes_per_class(
    spark, monkeypatch, resolution
):
    monkeypatch.setattr(splitting, "_RESOLUTION", resolution)
    split = splitting.stratified_split(
        make_labelled_df(spark, 5174, 1869).repartition(5), "id", "label"
    )
    assert (split.train_sizes, split.test_sizes) == (
        {0: 4139, 1: 1495},
        {0: 1035, 1: 374},
    )

    def take_by_hash(ids, count):
        return sorted(
            ids, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
        )[:count]

    assert set(split.test.toPandas().id) == {
        *take_by_hash(range(5174), 1035),
        *take_by_hash(range(5174, 7043), 374),
    }


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [((0, 0), (0, 0)), ((1, 1), (1, 0)), ((0, 7), (0, 2)), ((9, 1), (2, 0))],
)
def test_stratified_split_handles_tiny_tables(spark, sizes, held_out):
    split = splitting.stratified_split(make_labelled_df(spark, *sizes), "id", "label")
    assert (
        tuple(split.test_sizes.values())
        == held_out
        == tuple(resampling.class_sizes(split.test, "label").values())
    )


def test_split_with_unequal_class_rates_raises(spark):
    with pytest.raises(ValueError, match="rates differ"):
        splitting.stratified_split(
            make_labelled_df(spark, 9, 1), "id", "label"
        ).require_equal_rates(0.01)


def test_split_partition_is_independently_readable(run, splits):
    job = run("split_and_scale")
    test_rows = pd.read_parquet(f"{job.workspace.path('splits')}/split_name=test")
    assert (
        set(test_rows.row_id) == set(splits.index[splits.split_name == "test"])
        and "churn_value" in test_rows
    )
    assert (
        sum(feature["is_scaled"] for feature in job.workspace.read_document("scaler"))
        == 5
    )


def test_folds_are_balanced_within_each_class(run, train):
    folds = run("stratified_folds").rows.sort_values("row_id")
    assert folds.row_id.tolist() == train.index.tolist()
    for _, rows in folds.groupby("churn_value"):
        assert rows.ordered_fold.tolist() == [
            5 * i // len(rows) for i in range(len(rows))
        ]
        assert (
            set(rows.shuffled_fold) == set(range(5))
            and np.ptp(rows.shuffled_fold.value_counts()) <= 1
        )
        assert abs(rows.shuffled_fold.corr(rows.ordered_fold)) < 0.15


def test_sampling_is_independent_of_partitioning(spark):
    labelled_df = make_labelled_df(spark, 700, 300)
    samplers = [
        lambda df: splitting.assign_shuffled_folds(df, "id", "label"),
        lambda df: resampling.random_undersample(df, "id", "label"),
        lambda df: resampling.random_oversample(df, "id", "label"),
        lambda df: resampling.sample_per_class(df, "id", "label", 50),
    ]
    for sampler in samplers:
        assert sorted(sampler(labelled_df).collect()) == sorted(
            sampler(labelled_df.repartition(3)).collect()
        )


def test_scatter_sample_is_capped_at_1000_rows_per_class(run):
    sample = run("scatter_sample").rows
    assert sample.row_id.is_unique and sample.notna().all().all()
    assert (sample.churn_value == 0).sum() == 1000 and 600 < (
        sample.churn_value == 1
    ).sum() < 1000


def test_undersampling_preserves_minority_class(run, train):
    sample = run("random_undersample").rows
    assert sample.row_id.is_unique and set(sample.row_id) <= set(train.index)
    assert sample.churn_value.value_counts().tolist() == [train.churn_value.sum()] * 2


def assert_balanced_by_numbered_copies(resampled, train):
    assert sorted(resampled.row_id[resampled.copy_no == 0]) == train.index.tolist()
    assert (
        resampled.churn_value.value_counts().tolist()
        == [(train.churn_value == 0).sum()] * 2
    )
    ordered = resampled.sort_values(["row_id", "copy_no"])
    assert ordered.copy_no.tolist() == ordered.groupby("row_id").cumcount().tolist()
    # Sampling with replacement gives roughly Poisson copy counts, so the variance is close to the mean.
    copy_counts = resampled[resampled.churn_value == 1].groupby("row_id").copy_no.max()
    assert copy_counts.var() == pytest.approx(copy_counts.mean(), rel=0.3)


def test_oversampling_duplicates_minority_rows(run, train):
    assert_balanced_by_numbered_copies(run("random_oversample").rows, train)


def test_oversampling_extreme_imbalance_yields_contiguous_copy_numbers(spark):
    minority_df = resampling.random_oversample(
        make_labelled_df(spark, 250_001, 1), "id", "label"
    ).where("label = 1")
    assert tuple(
        minority_df.selectExpr("count(DISTINCT copy_no)", "max(copy_no)").first()
    ) == (250_001, 250_000)


@pytest.mark.parametrize("sizes", [(20, 0), (20, 5), (8, 8)])
def test_smote_adds_no_rows_when_minority_is_too_small_or_classes_are_balanced(
    spark, sizes
):
    df = make_labelled_df(spark, *sizes).selectExpr("*", "id * 2 AS x")
    assert resampling.smote(df, "id", "label", ["x"]).count() == sum(sizes)


def test_class_weights():
    assert resampling.class_weights({0: 4139, 1: 1495}) == pytest.approx(
        {0: 0.6806, 1: 1.8843}, abs=1e-4
    )


def test_smote_interpolates_between_nearest_neighbours(run, train):
    job = run("rebalance_training_set")
    assert_balanced_by_numbered_copies(job.rows, train)
    features = train.drop(columns="churn_value")
    synthetic = job.rows.query("copy_no > 0")
    originals = job.rows.query("copy_no == 0").set_index("row_id")
    start = features.loc[synthetic.row_id].to_numpy()
    end = features.loc[synthetic.neighbour_id].to_numpy()
    interpolated = start + synthetic[["gap"]].to_numpy() * (end - start)
    np.testing.assert_allclose(synthetic[features.columns], interpolated, atol=1e-9)
    np.testing.assert_allclose(
        originals.loc[features.index, features.columns], features, atol=1e-9
    )
    assert synthetic.gap.between(
        0, 1, inclusive="left"
    ).all() and synthetic.gap.mean() == pytest.approx(0.5, abs=0.05)
    ranks = synthetic.merge(
        run("minority_neighbours").rows, on=["row_id", "neighbour_id"]
    ).rank_no
    assert len(ranks) == len(synthetic) and set(ranks) == {1, 2, 3, 4, 5}
    counts, weights = (
        job.output(name).set_index("churn_value")
        for name in ("class_counts", "class_weights")
    )
    assert (counts.rows_before * weights.class_weight).tolist() == pytest.approx(
        [len(train) / 2] * 2
    )


def assert_exact_neighbours(actual, ids, points, k):
    expected = np.array(brute_force.nearest_neighbours(ids, points, k)).reshape(-1, 4)
    np.testing.assert_allclose(
        actual.sort_values(list(actual.columns)).to_numpy(float),
        expected,
        rtol=0,
        atol=1e-9,
    )


def test_minority_neighbours_match_brute_force(run, train):
    minority = train[train.churn_value == 1].drop(columns="churn_value")
    assert_exact_neighbours(
        run("minority_neighbours").rows,
        minority.index.to_numpy(),
        minority.to_numpy(),
        5,
    )
