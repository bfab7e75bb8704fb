"""Explain test predictions with Shapley values.

The jobs explain the stored models or, when given a ``model_dir``, the bundle that a training job published there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast import telecom
from holdfast.functions.sql import quote_identifiers, literal, to_aliased_columns
from holdfast.models.bundle import ModelBundle
from holdfast.operators import explanation
from holdfast.operators.scoring import score
from holdfast.plans.datasets import (
    load_serving_model_and_split,
    load_stored_model_and_split,
)
from holdfast.session import materialize
from holdfast.sources.tables import repartition_small_input
from holdfast.sources.workspace import Workspace
from holdfast.telecom import KEY


def _build_attribution_table(
    spark: SparkSession, data_dir: str, model_name: str, output: str
) -> DataFrame:
    """Return the base value, model output and per-feature attributions for each test row."""
    bundle, split = load_stored_model_and_split(spark, data_dir, model_name)
    explainer = bundle.with_background(split.train).explainer()
    feature_names = bundle.features.names
    features_df = bundle.features.transform(
        repartition_small_input(split.test, KEY), [KEY]
    )
    return features_df.withColumn(
        "attributions", explainer.attributions(quote_identifiers(feature_names))
    ).select(
        KEY,
        *to_aliased_columns(base_value=literal(explainer.base_value)),
        bundle.model.output(quote_identifiers(feature_names)).alias(output),
        *to_aliased_columns(explanation.attribution_columns(feature_names)),
    )


def _explain_test_rows(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, list[str]]:
    bundle, split = load_serving_model_and_split(spark, data_dir, model_dir)
    attributions_df = explanation.explain(
        repartition_small_input(split.test, KEY), bundle.features, bundle.explainer()
    )
    return (
        attributions_df.select("feature_values", "attributions"),
        bundle.features.names,
    )


def boosting_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-feature Shapley values, in log-odds, for each test prediction of the serving boosted tree model."""
    attributions_df = _build_attribution_table(
        spark, data_dir, telecom.SERVING_MODEL, "log_odds"
    )
    return Workspace(spark, output_dir).publish(
        "boosting_attributions", attributions_df
    )


def forest_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-feature Shapley values, in probability units, for each test prediction of the stored random forest."""
    attributions_df = _build_attribution_table(
        spark, data_dir, "random_forest", "churn_probability"
    )
    return Workspace(spark, output_dir).publish("forest_attributions", attributions_df)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each test prediction of the stored logistic regression model, using the training mean as the baseline."""
    return _build_attribution_table(spark, data_dir, "logistic_regression", "log_odds")


def feature_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the serving model's features by mean absolute attribution, and export the ranking as CSV."""
    ranking = explanation.importance(
        *_explain_test_rows(spark, data_dir, model_dir)
    ).selectExpr(
        "feature_name",
        "replace(feature_name, '_', ' ') AS display_name",
        "mean_abs_attribution",
        "share",
        "rank_no",
        "rank_no <= 10 AS in_top_ten",
    )
    return Workspace(spark, output_dir).publish_csv(
        "feature_insights", ranking.orderBy("rank_no")
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarize the attribution distributions of the top 20 features, and whether high values raise or lower churn risk."""
    attributions_df, feature_names = _explain_test_rows(spark, data_dir, model_dir)
    return explanation.attribution_summary(materialize(attributions_df), feature_names)


def attribution_dependence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report how attribution varies with feature value for the top four features."""
    attributions_df, feature_names = _explain_test_rows(spark, data_dir, model_dir)
    return explanation.attribution_dependence(
        materialize(attributions_df), feature_names
    )


def attribution_interactions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the interaction strength between each of the top four features and every other feature."""
    attributions_df, feature_names = _explain_test_rows(spark, data_dir, model_dir)
    return explanation.attribution_interactions(
        materialize(attributions_df), feature_names
    )


def confident_example_waterfalls(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build waterfalls from the base value to the serving model's prediction for one high-confidence example per class."""
    bundle, split = load_serving_model_and_split(spark, data_dir, model_dir)
    return example_waterfalls(repartition_small_input(split.test, KEY), bundle)


def example_waterfalls(test: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Build attribution waterfalls for the first high-confidence example of each class in ``test``."""
    explainer = bundle.explainer()
    examples = explanation.confident_examples(score(test, bundle), KEY)
    attributions_df = explanation.explain(examples, bundle.features, explainer)
    passthrough_cols = ["example_name", KEY, "churn_probability"]
    steps = explanation.waterfall(
        attributions_df, bundle.features.names, explainer.base_value, passthrough_cols
    )
    return steps.select(
        "example_name", "step_no", *steps.drop("example_name", "step_no").columns
    )
