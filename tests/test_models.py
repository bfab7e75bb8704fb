"""Tests for tree evaluation, Shapley values, feature scaling and model bundles."""

import json

import numpy as np
import pytest

from holdfast.models.bundle import ModelBundle
from holdfast.models.ensemble import Ensemble
from holdfast.models.features import Feature, FeatureSet
from holdfast.models.linear import LinearModel
from holdfast.models.shapley import TreeExplainer
from holdfast.models.trees import TreeModel, Trees
from tests import brute_force


def random_trees(seed, num_trees, depth, features):
    """Build unbalanced trees that split on the same features repeatedly, making some leaves unreachable."""
    rng = np.random.default_rng(seed)
    trees = Trees.seedlings(num_trees)
    nodes = trees.roots[1:]
    for _ in range(depth):
        nodes = rng.permutation(nodes)[:8]
        left = trees.split(
            nodes,
            rng.integers(features, size=len(nodes)),
            rng.integers(1, 6, len(nodes)),
        )
        nodes = np.concatenate([left, left + 1])
    trees.value, trees.cover = rng.random(len(trees.left)), rng.integers(
        1, 50, len(trees.left)
    ).astype(float)
    trees.fold_up(trees.cover, np.add)
    return trees


@pytest.mark.parametrize("kind", ["boosting", "forest"])
@pytest.mark.parametrize("depth", [0, 1, 4, 13])
def test_attributions_match_brute_force_shapley_values(kind, depth):
    model = TreeModel(kind, random_trees(depth, 4, depth, features=5), intercept=0.25)
    values = np.random.default_rng(1).integers(0, 7, (6, 8)).astype(float)
    explainer = TreeExplainer(model)
    attributions = explainer.attribute(values)
    for row, actual in zip(values.T, attributions.T):
        base_value, expected = brute_force.shapley_values(model.trees, row)
        np.testing.assert_allclose(actual, expected / model.divisor, atol=1e-12)
        assert explainer.base_value == pytest.approx(0.25 + base_value / model.divisor)
    np.testing.assert_allclose(
        explainer.base_value + attributions.sum(axis=0), model.raw_output(values)
    )
    assert not attributions[5].any()


@pytest.mark.parametrize("depth", [0, 7, 12])
def test_predictions_and_attributions_are_independent_of_batch_size(depth):
    model = TreeModel("boosting", random_trees(0, 30, depth, features=4))
    explainer = TreeExplainer(model)
    values = np.random.default_rng(1).integers(0, 7, (4, 3000)).astype(float)
    for num_rows in (0, 1, 50):
        assert (
            model.predict(values[:, :num_rows]).tolist()
            == model.predict(values)[:num_rows].tolist()
        )
        assert (
            explainer.attribute(values[:, :num_rows]).tolist()
            == explainer.attribute(values)[:, :num_rows].tolist()
        )


def test_scaler_uses_population_stddev_of_training_set(frame):
    train_df = frame([(x, 0.1) for x in (1, 2, 3, 4, 10)], "x INT, flat DOUBLE")
    features = FeatureSet(
        (Feature("x", "x", True), Feature("flat", "flat", True), Feature("raw", "x"))
    )
    fitted = features.fit_scaler(train_df)
    assert [(feat.mean, feat.scale) for feat in fitted.features] == [
        (4, pytest.approx(3.162278)),
        (0.1, 1),
        (0, 1),
    ]
    assert tuple(
        fitted.transform(frame([(4, 1.1)], "x INT, flat DOUBLE"), []).first()
    ) == pytest.approx((0, 1, 4))


def test_bundle_json_round_trip_preserves_scores(frame):
    linear = LinearModel((0.1, -0.7), 1 / 3)
    forest = TreeModel("forest", random_trees(1, 5, 3, 2))
    boosted = TreeModel("boosting", random_trees(2, 5, 3, 2), -2)
    base_models = (forest, boosted, linear)
    features = FeatureSet((Feature("a", "a", True, 0.1, 0.7), Feature("b", "b")))
    df = frame([(1.0, 2), (3.5, 6), (None, 1)], "a DOUBLE, b INT")
    bundles = [
        ModelBundle("any", model, features, 0.3, {"roc_auc": 0.8})
        for model in (
            *base_models,
            Ensemble(base_models),
            Ensemble(base_models[:2], linear),
        )
    ]
    reloaded = [
        ModelBundle.from_document(
            json.loads(json.dumps(b.to_document(), allow_nan=False))
        )
        for b in bundles
    ]
    scores, reloaded_scores = (
        df.select(*(b.probability() for b in group)).collect()
        for group in (bundles, reloaded)
    )
    assert scores == reloaded_scores and reloaded[0].threshold == 0.3
    assert scores[0][3] == pytest.approx(np.mean(scores[0][:3]))
    assert set(scores[2]) == {None}
