"""Learner adapters for MLlib classifiers, so their models can also be compared, bundled, explained and served."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from holdfast.functions.sql import (
    quote_identifier,
    quote_identifiers,
    is_in,
    lookup,
    to_aliased_columns,
    literal_at,
)
from holdfast.learning.training_set import PART, TrainingSet
from holdfast.models.base import Model, to_feature_array
from holdfast.models.linear import LinearModel
from holdfast.models.node_table import collect_nodes, rebuild_trees
from holdfast.models.trees import TreeModel
from holdfast.operators.resampling import class_sizes, class_weights
from holdfast.session import shared_folder


@dataclass(frozen=True)
class MLlib:
    """Settings for an MLlib logistic regression, decision tree, random forest or gradient-boosted trees estimator.

    ``balanced`` gives both classes the same total weight.
    """

    estimator: ProbabilisticClassifier
    balanced: bool = True


def fit_mllib_models(
    data: TrainingSet, fits: Sequence[tuple[MLlib, Collection[int]]]
) -> list[Model]:
    """Fit each ``(settings, held-out folds)`` pair sequentially. Unlike other learners, fits share no data passes."""
    models = []
    for settings, held_out in fits:
        train_df = data.rows.filter(f"NOT {is_in(PART, sorted(held_out))}")
        weight = (
            lookup(
                quote_identifier(data.label),
                class_weights(class_sizes(train_df, data.label)),
            )
            if settings.balanced
            else "1D"
        )
        features = array_to_vector(
            to_feature_array(quote_identifiers(data.features))
        ).alias("features")
        estimator = (
            settings.estimator.copy()
            .setFeaturesCol("features")
            .setLabelCol("label")
            .setWeightCol("weight")
        )
        fitted = estimator.fit(
            train_df.select(
                features,
                *to_aliased_columns(label=quote_identifier(data.label), weight=weight),
            )
        )
        models.append(from_mllib(train_df.sparkSession, fitted))
    return models


def from_mllib(spark: SparkSession, model: ProbabilisticClassificationModel) -> Model:
    """Convert a fitted binary MLlib classifier on numeric features to a ``Model`` with the same probabilities."""
    if model.numClasses != 2:
        raise ValueError("only models of two classes can be converted")
    if isinstance(model, LogisticRegressionModel):
        return LinearModel(
            tuple(model.coefficients.toArray().tolist()), model.intercept
        )
    if isinstance(model, GBTClassificationModel):
        # MLlib's boosted trees predict half the log-odds.
        kind, cover_expr = "boosting", "impurityStats[0]"
        leaf_value_expr = f"2 * {literal_at(model.treeWeights, 'treeID')} * prediction"
    elif isinstance(
        model, DecisionTreeClassificationModel | RandomForestClassificationModel
    ):
        kind = "forest"
        cover_expr = "(impurityStats[0] + impurityStats[1])"
        leaf_value_expr = f"impurityStats[1] / {cover_expr}"
    else:
        raise TypeError(f"cannot convert a {type(model).__name__}")

    # MLlib only exposes tree nodes through the saved model files.
    path = f"{shared_folder(spark)}/holdfast-{uuid.uuid4().hex}"
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data")
    nodes_df = (
        nodes_df.selectExpr("treeID", "nodeData.*")
        if "treeID" in nodes_df.columns
        else nodes_df.selectExpr("0 treeID", "*")
    )
    threshold_expr = "IF(split.numCategories < 0, get(split.leftCategoriesOrThreshold, 0), raise_error('categorical split'))"
    node_columns = to_aliased_columns(
        tree_no="treeID",
        node_no="id",
        is_leaf="leftChild < 0",
        feature_name="string(split.featureIndex)",
        split_value=threshold_expr,
        left_no="leftChild",
        right_no="rightChild",
        leaf_value=leaf_value_expr,
        cover=cover_expr,
    )
    return TreeModel(
        kind,
        rebuild_trees(
            collect_nodes(nodes_df.select(*node_columns)),
            list(map(str, range(model.numFeatures))),
        ),
    )
