"""Load stored models from the three model tables, and save and load model bundles."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Row, SparkSession

from holdfast.functions.features import flag
from holdfast.functions.sql import quote_identifier, is_in
from holdfast.models.bundle import ModelBundle
from holdfast.models.features import Feature, FeatureSet
from holdfast.models.linear import LinearModel
from holdfast.models.node_table import collect_nodes, rebuild_trees
from holdfast.models.trees import TreeModel
from holdfast.session import collect_bounded, run_concurrently
from holdfast.sources.tables import MAX_CATALOGUE_ROWS, read_table
from holdfast.sources.workspace import Workspace
from holdfast.telecom import MODEL_SOURCES

BUNDLE_OUTPUT = "model_bundle"


def save_bundle(workspace: Workspace, bundle: ModelBundle) -> None:
    """Save a model bundle to a job's workspace."""
    workspace.publish_document(BUNDLE_OUTPUT, bundle.to_document())


def load_bundle(workspace: Workspace) -> ModelBundle:
    """Load the model bundle from a job's workspace."""
    return ModelBundle.from_document(workspace.read_document(BUNDLE_OUTPUT))


def load_stored_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Load the stored feature definitions and their scaler parameters."""
    return _build_feature_set(_read_feature_rows(spark, data_dir))


def load_stored_bundles(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> dict[str, ModelBundle]:
    """Load the named models (all by default), each bundled with the stored features and its own threshold."""
    name_filter = "true" if names is None else is_in("model_name", names)
    models_df = read_table(spark, data_dir, "model_bundles").filter(name_filter)
    feature_rows, model_rows, nodes = run_concurrently(
        spark,
        lambda: _read_feature_rows(spark, data_dir),
        lambda: collect_bounded(models_df, MAX_CATALOGUE_ROWS, "stored models"),
        lambda: collect_nodes(
            read_table(spark, data_dir, "model_nodes").filter(name_filter)
        ),
    )
    if missing := set(names or ()) - {row.model_name for row in model_rows}:
        raise ValueError(f"no stored model is called {', '.join(sorted(missing))}")

    features = _build_feature_set(feature_rows)
    bundles = {}
    for row in model_rows:
        if row.model_kind == "linear":
            model = LinearModel(
                tuple(feature.linear_coef for feature in feature_rows), row.intercept
            )
        else:
            trees = rebuild_trees(
                nodes.filter(pc.field("model_name") == row.model_name), features.names
            )
            model = TreeModel(
                row.model_kind,
                trees,
                row.intercept if row.model_kind == "boosting" else 0.0,
            )
        bundles[row.model_name] = ModelBundle(
            row.model_name, model, features, row.threshold
        )
    return bundles


def _read_feature_rows(spark: SparkSession, data_dir: str) -> list[Row]:
    rows = collect_bounded(
        read_table(spark, data_dir, "model_features"), MAX_CATALOGUE_ROWS, "features"
    )
    return sorted(rows, key=lambda row: row.feature_no)


def _build_feature_set(rows: Sequence[Row]) -> FeatureSet:
    def build_feature(row: Row) -> Feature:
        source_expr = MODEL_SOURCES.get(
            row.source_field, quote_identifier(row.source_field)
        )
        if row.is_scaled:
            return Feature(
                row.feature_name, source_expr, True, row.scaler_mean, row.scaler_scale
            )
        return Feature(row.feature_name, flag(source_expr, row.level_text))

    return FeatureSet(tuple(map(build_feature, rows)))
