"""Compare the distributed learners with single-process reference implementations and verify their invariants."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler

from holdfast.learning import blocks, boosting, fitting
from holdfast.learning.boosting import AdaBoost, Boosting, regularized_boosting
from holdfast.learning.fitting import (
    Fit,
    SoftVote,
    Stacking,
    cross_validate,
    fit,
    fit_many,
)
from holdfast.learning.forests import Forest, decision_tree, extra_trees
from holdfast.learning.logistic import Logistic
from holdfast.learning.mllib import MLlib, from_mllib
from holdfast.learning.row_draws import resample, subsample
from holdfast.learning.training_set import TrainingSet
from holdfast.models.base import sigmoid
from holdfast.models.shapley import TreeExplainer
from tests import brute_force

FEATURES = ["age (years)", "price", "flag", "same flag", "constant", "noise"]


@pytest.fixture(scope="module")
def cases():
    """Return rows with an interaction, a duplicate feature and a constant feature; a third have identical features."""
    rng = np.random.default_rng(0)
    age = rng.integers(0, 20, 900) / 10
    price = rng.integers(0, 12, 900) / 4
    flag = rng.integers(0, 2, 900)
    pdf = pd.DataFrame(
        dict(
            zip(
                FEATURES,
                [age, price, flag, flag, np.ones(900), rng.integers(0, 9, 900)],
            )
        )
    )
    pdf.iloc[:300] = pdf.iloc[0]
    log_odds = pdf.price * (2 * pdf.flag - 1) - 1.5 * pdf["age (years)"]
    return pdf.assign(
        id=np.arange(900), label=(rng.random(900) < sigmoid(log_odds)).astype(int)
    )


@pytest.fixture(scope="module")
def points(cases):
    return cases[FEATURES].to_numpy(float)


@pytest.fixture(scope="module")
def labels(cases):
    return cases.label.to_numpy()


@pytest.fixture(scope="module")
def data(frame, cases):
    with TrainingSet(frame(cases), "id", "label", FEATURES, folds=3) as training_set:
        yield training_set


def balanced(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def test_logistic_fit_matches_mllib(data, points):
    native_fit = Fit(Logistic(c=0.5))
    mllib_fit = Fit(
        MLlib(
            LogisticRegression(
                regParam=2 / len(points), standardization=False, tol=1e-10
            )
        )
    )
    models = fit_many(data, [native_fit, mllib_fit])
    assert models[native_fit].converged and models[native_fit].passes < 10
    np.testing.assert_allclose(
        models[native_fit].predict(points.T),
        models[mllib_fit].predict(points.T),
        atol=1e-4,
    )


@pytest.mark.parametrize(
    ("estimator", "settings"),
    [
        (DecisionTreeClassifier, {}),
        (RandomForestClassifier, {"numTrees": 4}),
        (GBTClassifier, {"maxIter": 3}),
    ],
)
def test_mllib_trees_can_be_scored_and_explained(
    spark, frame, cases, points, estimator, settings
):
    assembled_df = (
        VectorAssembler(inputCols=FEATURES, outputCol="features")
        .transform(frame(cases))
        .coalesce(1)
    )
    mllib_model = estimator(maxDepth=3, **settings).fit(assembled_df)
    model = from_mllib(spark, mllib_model)
    expected = [
        row.probability[1] for row in mllib_model.transform(assembled_df).collect()
    ]
    np.testing.assert_allclose(model.predict(points.T), expected)
    explainer = TreeExplainer(model)
    reconstructed_output = explainer.base_value + explainer.attribute(points.T).sum(
        axis=0
    )
    np.testing.assert_allclose(
        reconstructed_output, model.raw_output(points.T), atol=1e-12
    )


def test_l1_fits_satisfy_optimality_conditions(data, points, labels):
    fits = [Fit(Logistic(c, "l1")) for c in (0.001, 0.05, 10)]
    models = fit_many(data, fits)
    for fit_spec in fits:
        coefficients = np.array(models[fit_spec].coefficients)
        probabilities = models[fit_spec].predict(points.T)
        residual = fit_spec.learner.c * balanced(labels) * (probabilities - labels)
        gradient = residual @ points
        assert abs(residual.sum()) < 1e-3 and np.abs(gradient).max() < 1 + 1e-3
        np.testing.assert_allclose(
            gradient[coefficients != 0],
            -np.sign(coefficients[coefficients != 0]),
            atol=1e-3,
        )
        loss = -balanced(labels) @ np.log(
            np.where(labels, probabilities, 1 - probabilities)
        )
        assert models[fit_spec].objective == pytest.approx(
            fit_spec.learner.c * loss + np.abs(coefficients).sum()
        )
    assert not any(models[fits[0]].coefficients)


def test_fit_logs_non_convergence_at_max_passes(data, caplog):
    assert not fit(data, Logistic(max_passes=2)).converged
    assert "did not converge" in caplog.text


def test_decision_tree_selects_best_gini_splits(data, points, labels):
    weights = np.column_stack(
        [
            balanced(labels) * (1 - labels),
            balanced(labels) * labels,
            np.ones(len(labels)),
        ]
    )
    expected = brute_force.greedy_tree(
        points,
        weights,
        depth=4,
        quality=lambda sums: (sums[0] ** 2 + sums[1] ** 2) / (sums[0] + sums[1]),
        leaf_value=lambda sums: sums[1] / (sums[0] + sums[1]),
        allowed=lambda sums: sums[2] >= 25,
    )
    np.testing.assert_allclose(
        fit(data, replace(decision_tree(4), min_leaf=25)).predict(points.T), expected
    )


def test_adaboost_matches_reference_at_each_round(data, points, labels):
    stumps = fit(data, AdaBoost(trees=20)).trees
    weights = np.ones(len(labels))
    assert len(stumps.roots) == 20
    for votes in stumps.value[stumps.leaves(points.T)]:
        predictions = brute_force.greedy_tree(
            points,
            np.column_stack([weights * (1 - labels), weights * labels]),
            depth=1,
            quality=lambda sums: (sums**2).sum() / sums.sum(),
            leaf_value=lambda sums: sums[1] > sums[0],
        )
        error = weights[predictions != labels].sum() / weights.sum()
        np.testing.assert_allclose(
            votes, np.where(predictions, 1, -1) * np.log((1 - error) / error), atol=1e-9
        )
        weights[predictions != labels] *= (1 - error) / error


def test_adaboost_stops_at_a_perfect_split(frame):
    with TrainingSet(
        frame([(i, i % 2, i % 2) for i in range(20)], "id INT, x INT, y INT"),
        "id",
        "y",
        ["x"],
    ) as data:
        assert len(fit(data, AdaBoost()).trees.roots) == 0


def test_forests_respect_depth_feature_and_leaf_size_constraints(data, points, labels):
    constrained_forest = Forest(trees=30, depth=3, excluded=("price",))
    unweighted_forest = replace(extra_trees(30), balanced=False, min_leaf=7)
    models = fit_many(data, [Fit(constrained_forest), Fit(unweighted_forest)])
    trees = models[Fit(constrained_forest)].trees
    assert (
        trees.depth == 3
        and FEATURES.index("price") not in trees.feature[~trees.is_leaf]
    )
    assert len(set(trees.cover[trees.roots])) > 20

    trees = models[Fit(unweighted_forest)].trees
    labels_by_leaf = (
        pd.DataFrame(
            {"leaf": trees.leaves(points.T).ravel(), "label": np.tile(labels, 30)}
        )
        .groupby("leaf")
        .label
    )
    np.testing.assert_allclose(trees.value[trees.is_leaf], labels_by_leaf.mean())
    assert (
        trees.cover[trees.is_leaf].tolist() == labels_by_leaf.size().tolist()
        and labels_by_leaf.size().min() >= 7
    )
    assert len(set(zip(trees.feature[trees.roots], trees.cut[trees.roots]))) > 8


def test_deep_forest_is_limited_only_by_max_depth(frame):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, 32, (8000, 4)), columns=list("abcd"))
    df = frame(pdf.assign(id=np.arange(8000), label=rng.integers(0, 2, 8000)))
    with TrainingSet(df, "id", "label", list("abcd")) as data:
        models = fit_many(
            data, [Fit(replace(extra_trees(1), depth=depth)) for depth in (16, 20)]
        )
        deepest = fit(data, decision_tree(30)).trees
    shallower, deeper = (model.trees for model in models.values())
    assert (shallower.depth, deeper.depth, deepest.depth) == (16, 20, 30)
    assert (
        1024 < shallower.is_leaf.sum() < deeper.is_leaf.sum()
        and deepest.is_leaf.sum() > 1024
    )


def test_random_thresholds_are_uniform_over_node_value_range(frame):
    rng = np.random.default_rng(0)
    values = rng.random(2000) ** 4
    df = frame(
        pd.DataFrame(
            {"id": np.arange(2000), "x": values, "label": rng.integers(0, 2, 2000)}
        )
    )
    with TrainingSet(df, "id", "label", ["x"], max_bins=2) as data:
        trees = fit(data, replace(extra_trees(100), depth=3)).trees
    scaled_thresholds = []
    queue = [(root, values) for root in trees.roots]
    for node, node_values in queue:
        if not trees.is_leaf[node]:
            threshold = trees.cut[node]
            left = trees.left[node]
            scaled_thresholds.append(
                (threshold - node_values.min()) / np.ptp(node_values)
            )
            queue += [
                (left, node_values[node_values <= threshold]),
                (left + 1, node_values[node_values > threshold]),
            ]
    assert (
        0 <= min(scaled_thresholds)
        and max(scaled_thresholds) < 1
        and len(set(scaled_thresholds)) == len(scaled_thresholds) > 600
    )
    assert np.quantile(scaled_thresholds, [0.25, 0.5, 0.75]) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.06
    )


def test_row_sampling_follows_expected_distributions():
    rng = np.random.default_rng(0)
    row_counts = np.tile([1, 50, 0], 1000)
    bootstrap_counts = resample(rng, row_counts, trees=40).reshape(-1, 3)
    assert (
        bootstrap_counts.mean(axis=0)
        == pytest.approx([1, 50, 0], rel=0.03)
        == bootstrap_counts.var(axis=0)
    )
    assert subsample(rng, row_counts, 0.7).reshape(-1, 3).mean(axis=0) == pytest.approx(
        [0.7, 35, 0], rel=0.06
    )


RANDOMISED_FITS = [
    Fit(Forest(trees=30, depth=4)),
    Fit(replace(extra_trees(5), depth=3)),
    Fit(Boosting(trees=3, depth=2, row_share=0.7, feature_share=0.6)),
    Fit(AdaBoost(trees=3)),
]


def serialize_models(models):
    return {fit_spec: model.to_document() for fit_spec, model in models.items()}


def test_trees_are_independent_of_partitioning_and_aggregation_strategy(
    data, frame, cases, monkeypatch
):
    expected = serialize_models(fit_many(data, RANDOMISED_FITS))
    monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)
    monkeypatch.setattr(blocks, "FAN_IN", 1)
    with TrainingSet(
        frame(cases[::-1]).repartition(3), "id", "label", FEATURES, folds=3
    ) as repartitioned_data:
        assert (
            serialize_models(fit_many(repartitioned_data, RANDOMISED_FITS)) == expected
        )


def test_models_are_independent_of_task_and_pass_batching(data, monkeypatch):
    fits = [*RANDOMISED_FITS, Fit(regularized_boosting(9, 2), frozenset([1]))]
    monkeypatch.setattr(blocks.Blocks, "group_count", lambda _, steps: len(steps))
    expected = serialize_models(fit_many(data, fits))
    monkeypatch.setattr(blocks.Blocks, "group_count", lambda *_: 1)
    monkeypatch.setattr(blocks, "PASS_BYTES", 0)
    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 5)
    assert serialize_models(fit_many(data, fits)) == expected


@pytest.mark.parametrize("collect_bytes", [blocks.COLLECT_BYTES, 0])
def test_training_is_parallelized_across_models_and_blocks(
    data, spark, monkeypatch, collect_bytes
):
    class TaskRecorder:
        """Stub training step that records the IDs of the Spark tasks that run it."""

        done, measurement_bytes, merge = False, 8, staticmethod(np.union1d)

        def measure(self, *_):
            return np.array([TaskContext.get().taskAttemptId()])

        def decide(self, task_ids):
            return set(task_ids)

        def apply(self, task_ids):
            self.tasks, self.done = task_ids, True

    monkeypatch.setattr(blocks, "COLLECT_BYTES", collect_bytes)
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_step = [
        step.tasks
        for step in data.binned.finish([TaskRecorder() for _ in range(2 * num_cores)])
    ]
    assert (
        set(map(len, tasks_per_step)) == {data.binned.tasks}
        and len(set().union(*tasks_per_step)) > num_cores / 2
    )


def test_cross_validated_stacking_has_five_inner_folds(frame, cases, data):
    nested_data = TrainingSet(
        frame(cases), "id", "label", FEATURES, folds=5, nested=True
    )
    pdf = nested_data.rows.toPandas()
    outer_fold = nested_data.folds_within()[2]
    assert pdf.fold_no.equals(
        TrainingSet(frame(cases), "id", "label", FEATURES, folds=5)
        .rows.toPandas()
        .fold_no
    )
    refit, *inner_fits = fitting._expand_base_fits(
        nested_data, Fit(Stacking((Logistic(),)), outer_fold)
    )
    assert pdf[pdf._part_no.isin(refit.held_out)].equals(pdf[pdf.fold_no == 2])
    inner_holdouts = [
        pdf[pdf._part_no.isin(fit_spec.held_out) & (pdf.fold_no != 2)]
        for fit_spec in inner_fits
    ]
    assert sorted(pd.concat(inner_holdouts).id) == sorted(pdf.id[pdf.fold_no != 2])
    assert list(map(len, inner_holdouts)) == pytest.approx([144] * 5, abs=5)
    with pytest.raises(ValueError, match="nested"):
        cross_validate(data, {"stack": Stacking((Logistic(),))})


def test_training_recovers_from_cache_eviction(data, spark, monkeypatch):
    learner = Boosting(trees=6, depth=2)
    expected = fit(data, learner).to_document()
    original_advance = blocks.Blocks.advance

    def advance_and_evict_cache(self, steps):
        original_advance(self, steps)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 3)
    monkeypatch.setattr(blocks.Blocks, "advance", advance_and_evict_cache)
    assert fit(data, learner).to_document() == expected


def test_holdout_fold_does_not_affect_training(data, frame, points):
    learners = [
        Logistic(),
        Boosting(trees=3, depth=2),
        AdaBoost(trees=3),
        decision_tree(3),
    ]
    models = fit_many(data, [Fit(learner, frozenset([1])) for learner in learners])
    with TrainingSet(
        data.rows.where("fold_no != 1"), "id", "label", FEATURES
    ) as train_data:
        expected = fit_many(train_data, map(Fit, learners))
    for learner in learners:
        actual = models[Fit(learner, frozenset([1]))].predict(points.T)
        np.testing.assert_allclose(
            actual, expected[Fit(learner)].predict(points.T), atol=1e-8
        )


def test_out_of_fold_auc_is_at_chance_for_shuffled_labels(frame, cases):
    shuffled = cases.assign(label=np.random.default_rng(3).permutation(cases.label))[
        300:
    ]
    overfit_forest = Forest(trees=10, depth=12, features_per_split="all")
    base_learners = (overfit_forest, Logistic())
    learners = {
        "forest": overfit_forest,
        "vote": SoftVote(base_learners),
        "stack": Stacking(base_learners),
    }
    with TrainingSet(
        frame(shuffled), "id", "label", FEATURES, folds=3, nested=True
    ) as data:
        oof_scores = cross_validate(data, learners).toPandas()
        train_scores = fit(data, overfit_forest).predict(
            shuffled[FEATURES].to_numpy(float).T
        )
    assert brute_force.roc_auc(shuffled.label, train_scores) > 0.9
    for _, model_scores in oof_scores.groupby("model_name"):
        assert sorted(model_scores.id) == shuffled.id.tolist()
        assert brute_force.roc_auc(
            model_scores.label, model_scores.score
        ) == pytest.approx(0.5, abs=0.09)


def test_rejects_single_class_training_data(frame):
    with pytest.raises(ValueError, match="both classes"):
        fit(
            TrainingSet(
                frame([(1, 1.0, 0), (2, 2.0, 0)], "id INT, x DOUBLE, y INT"),
                "id",
                "y",
                ["x"],
            ),
            Logistic(),
        )
