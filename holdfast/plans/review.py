"""Evaluate a published model on the test set and explain its predictions.

Both jobs accept any bundle in ``model_dir``, in which case they skip training. Otherwise they first train and publish
a gradient-boosted tree model with the serving threshold.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast import telecom
from holdfast.functions.sql import literal, to_aliased_columns, literal_at
from holdfast.learning.boosting import Boosting
from holdfast.models.bundle import ModelBundle
from holdfast.operators import explanation, metrics
from holdfast.operators.joins import lookup_join
from holdfast.plans.datasets import load_serving_model_and_split
from holdfast.plans.insights import example_waterfalls
from holdfast.plans.training import TREES, fit_and_save
from holdfast.session import materialize
from holdfast.sources.model_store import load_bundle
from holdfast.sources.tables import repartition_small_input
from holdfast.sources.workspace import Workspace
from holdfast.telecom import KEY, LABEL, SERVING_MODEL, SERVING_THRESHOLD


def _load_bundle_and_test_rows(
    workspace: Workspace, data_dir: str, model_dir: str | None, trees: int
) -> tuple[ModelBundle, DataFrame]:
    spark = workspace.spark
    if model_dir:
        bundle, split = load_serving_model_and_split(spark, data_dir, model_dir)
        return bundle, repartition_small_input(split.test, KEY)
    learner = Boosting(trees)
    _, model_input = fit_and_save(
        spark,
        data_dir,
        workspace.root,
        SERVING_MODEL,
        learner,
        threshold=SERVING_THRESHOLD,
    )
    return load_bundle(workspace), repartition_small_input(model_input.split.test, KEY)


def evaluate_published_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Return each test row with its prediction, its ROC and precision-recall curve points, and the overall metrics.

    Also writes the full curves, the classification report and a comparison of metrics at the bundle's threshold and 0.5.
    """
    workspace = Workspace(spark, output_dir)
    bundle, test_df = _load_bundle_and_test_rows(workspace, data_dir, model_dir, trees)
    scored_df = materialize(
        test_df.select(
            KEY, *to_aliased_columns(label=LABEL), bundle.probability().alias("score")
        )
    )

    def compute_metrics_at(threshold: float) -> DataFrame:
        return metrics.binary_metrics(scored_df, [], threshold).select(
            *to_aliased_columns(threshold=literal(threshold)), "*"
        )

    published = workspace.publish_all(
        {
            "performance": partial(
                metrics.performance, scored_df, [], literal(bundle.threshold)
            ),
            "class_report": partial(
                metrics.classification_report,
                scored_df,
                [],
                bundle.threshold,
                telecom.CLASS_NAMES,
            ),
            "roc_curve": partial(metrics.roc_curve, scored_df, []),
            "precision_recall_curve": partial(
                metrics.precision_recall_curve, scored_df, []
            ),
            "threshold_comparison": lambda: compute_metrics_at(bundle.threshold).union(
                compute_metrics_at(metrics.DEFAULT_THRESHOLD)
            ),
        }
    )
    curve_points = published["roc_curve"].selectExpr(
        "threshold AS score",
        "try_divide(true_positives, true_positives + false_positives) AS point_precision",
        "true_positive_rate",
        "false_positive_rate",
    )
    overall_metrics = (
        published["performance"]
        .select(*metrics.THRESHOLD_METRICS, "roc_auc", "average_precision")
        .first()
    )
    return lookup_join(scored_df, curve_points, ["score"], spread_by=KEY).select(
        KEY,
        *to_aliased_columns({LABEL: "label"}, churn_probability="score"),
        *to_aliased_columns(
            predicted_churn=f"int(score >= {literal(bundle.threshold)})"
        ),
        *curve_points.columns[1:],
        *to_aliased_columns(
            {
                name: f"double({literal(value)})"
                for name, value in overall_metrics.asDict().items()
            }
        ),
    )


def explain_published_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Return the Shapley value for each test row and feature, with the resulting feature importance ranking.

    Also writes attribution distribution and dependence reports for the top features, and two example waterfalls.
    For an ensemble, attributions come from the single proxy model specified in its bundle.
    """
    workspace = Workspace(spark, output_dir)
    bundle, test_df = _load_bundle_and_test_rows(workspace, data_dir, model_dir, trees)
    explainer = bundle.explainer()
    feature_names = bundle.features.names
    attributions_df = explanation.explain(
        test_df, bundle.features, explainer
    ).withColumn("probability", bundle.probability())
    base_value_cols = to_aliased_columns(base_value=literal(explainer.base_value))
    attributions_df = materialize(
        attributions_df.select(KEY, "probability", "feature_values", "attributions")
    )
    published = workspace.publish_all(
        {
            "attributions": partial(
                attributions_df.select,
                KEY,
                *base_value_cols,
                *to_aliased_columns(explanation.attribution_columns(feature_names)),
            ),
            "feature_importance": partial(
                explanation.importance, attributions_df, feature_names
            ),
            "attribution_summary": partial(
                explanation.attribution_summary, attributions_df, feature_names
            ),
            "attribution_dependence": partial(
                explanation.attribution_dependence, attributions_df, feature_names
            ),
            "waterfalls": partial(example_waterfalls, test_df, bundle),
        }
    )
    importance_df = published["feature_importance"].select(
        "feature_no", "mean_abs_attribution", "rank_no"
    )
    _, means, ranks = zip(*sorted(importance_df.collect()))
    return attributions_df.selectExpr(
        "*", "posexplode(attributions) AS (place, attribution)"
    ).select(
        KEY,
        *to_aliased_columns(
            feature_name=literal_at(feature_names, "place"),
            feature_value="feature_values[place]",
        ),
        "attribution",
        *base_value_cols,
        *to_aliased_columns(
            churn_probability="probability",
            mean_abs_attribution=f"double({literal_at(means, 'place')})",
        ),
        *to_aliased_columns(rank_no=literal_at(ranks, "place")),
    )
