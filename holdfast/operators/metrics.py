"""Binary classification metrics for scores against a 0/1 label.

Every operator takes a DataFrame with ``label`` and ``score`` columns, plus grouping columns ``by``, so that many
models, folds or regions are evaluated in one pass. A row is predicted positive when its score is at or above the
threshold. Scores are never rounded or binned, except by ``approx_ranking_metrics``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    array_of,
    to_column_map,
    quote_identifiers,
    literal,
    to_aliased_columns,
)
from holdfast.functions.values import ratio_or_zero
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import RangePartitions
from holdfast.session import materialize


@dataclass(frozen=True)
class ThresholdGrid:
    """Thresholds ``k / divisor`` for integer ``k`` in ``[first, last]``. Integer steps avoid floating-point drift."""

    first: int
    last: int
    divisor: int


# 0.150 to 0.845 in steps of 0.005 for threshold tuning; 0.20 to 0.80 in steps of 0.01 for model selection.
FINE_GRID = ThresholdGrid(30, 169, 200)
COARSE_GRID = ThresholdGrid(20, 80, 100)
DEFAULT_THRESHOLD = 0.5

_CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}
_RANKING_METRICS = {
    "roc_auc": "try_divide(sum(negatives * (hits - positives / 2)), double(sum(positives)) * sum(negatives))",
    "average_precision": "try_divide(sum(positives * (hits / (hits + alarms))), sum(positives))",
}
# Approximate metrics use 2**_SKETCH_DEPTH - 1 quantiles of each group's positive-class scores as bin edges.
_SKETCH_DEPTH = 12


def f_beta(
    beta: float,
    tp: str = "true_positives",
    fn: str = "false_negatives",
    fp: str = "false_positives",
) -> str:
    """Build the F-beta expression, weighting recall ``beta`` times as much as precision. A zero denominator gives 0."""
    weighted_tp = f"{literal(1.0 + beta**2)} * {tp}"
    return ratio_or_zero(
        weighted_tp, f"{weighted_tp} + {literal(float(beta**2))} * {fn} + {fp}"
    )


THRESHOLD_METRICS = {
    "accuracy": ratio_or_zero(
        "true_positives + true_negatives",
        "true_positives + true_negatives + false_positives + false_negatives",
    ),
    "precision_score": ratio_or_zero(
        "true_positives", "true_positives + false_positives"
    ),
    "recall_score": ratio_or_zero("true_positives", "true_positives + false_negatives"),
    "f1_score": f_beta(1),
    "f2_score": f_beta(2),
}


def confusion_count_exprs(predicted_positive: str) -> dict[str, str]:
    """Build the four confusion matrix aggregates over the ``positives`` and ``negatives`` columns."""
    return {
        "true_negatives": f"sum(IF({predicted_positive}, 0L, negatives))",
        "false_positives": f"sum(IF({predicted_positive}, negatives, 0L))",
        "false_negatives": f"sum(IF({predicted_positive}, 0L, positives))",
        "true_positives": f"sum(IF({predicted_positive}, positives, 0L))",
    }


def _to_class_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.selectExpr(
        *quote_identifiers(by),
        "score",
        "int(label = 1) AS positives",
        "int(label = 0) AS negatives",
    )


def confusion_matrix(
    scored: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the confusion matrix counts for each group."""
    return (
        _to_class_counts(scored, by)
        .groupBy(*quote_identifiers(by))
        .agg(
            *to_aliased_columns(confusion_count_exprs(f"score >= {literal(threshold)}"))
        )
    )


def binary_metrics(scored: DataFrame, by: Sequence[str], threshold: float) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and F2 for each group."""
    return confusion_matrix(scored, by, threshold).withColumns(
        to_column_map(THRESHOLD_METRICS)
    )


def classification_report(
    scored: DataFrame,
    by: Sequence[str],
    threshold: float,
    class_names: tuple[str, str] = ("negative", "positive"),
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""

    def build_class_struct(tp: str, fn: str, fp: str) -> str:
        precision_expr = ratio_or_zero(tp, f"{tp} + {fp}")
        recall_expr = ratio_or_zero(tp, f"{tp} + {fn}")
        return (
            f"struct({precision_expr} AS precision_score, {recall_expr} AS recall_score, "
            f"{f_beta(1, tp, fn, fp)} AS f1_score, {tp} + {fn} AS support)"
        )

    def build_average_struct(negative_weight: str, positive_weight: str) -> str:
        average_fields = ", ".join(
            f"({negative_weight} * negative.{name} + {positive_weight} * positive.{name})"
            f" / ({negative_weight} + {positive_weight}) AS {name}"
            for name in ("precision_score", "recall_score", "f1_score")
        )
        return (
            f"struct({average_fields}, negative.support + positive.support AS support)"
        )

    row_exprs = {
        class_names[0]: "negative",
        class_names[1]: "positive",
        "macro_avg": build_average_struct("1", "1"),
        "weighted_avg": build_average_struct("negative.support", "positive.support"),
    }
    report_expr = array_of(
        f"struct({literal(name)} AS row_name, {expr} AS scores)"
        for name, expr in row_exprs.items()
    )
    return (
        binary_metrics(scored, by, threshold)
        .withColumns(
            to_column_map(
                negative=build_class_struct(
                    "true_negatives", "false_positives", "false_negatives"
                ),
                positive=build_class_struct(
                    "true_positives", "false_negatives", "false_positives"
                ),
            )
        )
        .selectExpr(*quote_identifiers(by), "accuracy", f"inline({report_expr})")
        .selectExpr(*quote_identifiers(by), "row_name", "scores.*", "accuracy")
    )


def _cumulative_class_counts(scored: DataFrame, by: Sequence[str]) -> RangePartitions:
    """Compute class counts per group and distinct score, with running totals in descending score order."""
    counts_df = scored.groupBy(*quote_identifiers(by), "score").agg(
        *to_aliased_columns(_CLASS_COUNTS)
    )
    return RangePartitions.cut(counts_df, by, [F.desc("score")]).accumulate(
        {"point_no": "1", "hits": "positives", "alarms": "negatives"}
    )


def _prepend_curve_origin(
    curve_df: DataFrame,
    by: Sequence[str],
    origin_exprs: Mapping[str, str],
    point_exprs: Mapping[str, str],
) -> DataFrame:
    """Project each row using ``point_exprs`` and prepend ``origin_exprs`` as point 0 of each group."""

    def build_point_struct(
        point_no: str, threshold: str, field_exprs: Mapping[str, str]
    ) -> str:
        aliased_fields = ", ".join(
            f"{expr} AS {name}" for name, expr in field_exprs.items()
        )
        return f"struct({point_no} AS point_no, {threshold} AS threshold, {aliased_fields})"

    origin_struct = build_point_struct("0L", "double(NULL)", origin_exprs)
    point_struct = build_point_struct("point_no", "score", point_exprs)
    return curve_df.selectExpr(
        *quote_identifiers(by),
        f"inline(IF(point_no = 1, array({origin_struct}, {point_struct}), array({point_struct})))",
    )


def roc_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates at every distinct score."""

    def build_point_exprs(tp: str, fp: str) -> dict[str, str]:
        return {
            "true_positives": tp,
            "false_positives": fp,
            "true_positive_rate": f"try_divide({tp}, hits_total)",
            "false_positive_rate": f"try_divide({fp}, alarms_total)",
        }

    return _prepend_curve_origin(
        _cumulative_class_counts(scored, by).rows,
        by,
        build_point_exprs("0L", "0L"),
        build_point_exprs("hits", "alarms"),
    )


def precision_recall_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and cumulative average precision at every distinct score.

    Groups with no positive labels are omitted.
    """
    curve_df = (
        _cumulative_class_counts(scored, by)
        .accumulate({"area": "positives * (hits / (hits + alarms))"})
        .rows.filter("hits_total > 0")
    )
    origin_exprs = {"precision_score": "1D", "recall_score": "0D", "step_area": "0D"}
    point_exprs = {
        "precision_score": "hits / (hits + alarms)",
        "recall_score": "hits / hits_total",
        "step_area": "area / hits_total",
    }
    return _prepend_curve_origin(curve_df, by, origin_exprs, point_exprs)


def ranking_metrics(
    scored: DataFrame, by: Sequence[str], extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute exact ROC-AUC (ties count as half) and step-wise average precision for each group.

    ``extra_aggs`` adds aggregates over the ``score``, ``positives`` and ``negatives`` of the distinct scores, which
    avoids scoring the rows a second time.
    """
    return (
        _cumulative_class_counts(scored, by)
        .rows.groupBy(*quote_identifiers(by))
        .agg(*to_aliased_columns(extra_aggs, **_RANKING_METRICS))
    )


def performance(scored: DataFrame, by: Sequence[str], threshold: str) -> DataFrame:
    """Compute confusion counts and all seven metrics. ``threshold`` is a SQL expression, so it may vary by group."""
    count_exprs = confusion_count_exprs(f"score >= {threshold}")
    return (
        ranking_metrics(scored, by, count_exprs)
        .withColumns(to_column_map(THRESHOLD_METRICS, threshold=threshold))
        .select(
            *quote_identifiers(by),
            "threshold",
            *count_exprs,
            *THRESHOLD_METRICS,
            "roc_auc",
            "average_precision",
        )
    )


def accuracy_and_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row count, ROC-AUC and accuracy of the most probable class. A score of exactly 0.5 predicts negative."""
    correct_count_expr = (
        f"sum(IF(score > {literal(DEFAULT_THRESHOLD)}, positives, negatives))"
    )
    extra_aggs = {
        "row_count": "sum(positives + negatives)",
        "accuracy": f"{correct_count_expr} / sum(positives + negatives)",
    }
    return ranking_metrics(scored, by, extra_aggs).drop("average_precision")


def approx_ranking_metrics(scored: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Approximate ROC-AUC and average precision to within about 0.001, without shuffling or sorting the scores.

    Bin edges come from a quantile sketch of each group's positives, so the bins adapt to the score distribution.
    Each edge gets its own bin, so heavily tied scores stay exact. ``by`` must not be empty, and its columns must
    not contain nulls.
    """
    num_intervals = 2**_SKETCH_DEPTH - 2
    quantiles_expr = array_of(
        literal(i / num_intervals) for i in range(num_intervals + 1)
    )
    edges_expr = f"array_distinct(percentile_approx(score, {quantiles_expr}, {4 * num_intervals}))"
    edges_df = materialize(
        scored.filter("label = 1")
        .groupBy(*quote_identifiers(by))
        .agg(*to_aliased_columns(edges=edges_expr))
    )

    indexed_df = lookup_join(
        scored, edges_df, by, spread_by=key, how="left"
    ).withColumn("passed", F.lit(0))
    for stride in (2**power for power in reversed(range(_SKETCH_DEPTH))):
        increment_expr = f"IF(get(edges, passed + {stride - 1}) <= score, {stride}, 0)"
        indexed_df = indexed_df.withColumn(
            "passed", F.expr(f"passed + {increment_expr}")
        )
    bin_counts_df = indexed_df.groupBy(
        *quote_identifiers(by),
        *to_aliased_columns(bin="2 * passed - int(get(edges, passed - 1) <=> score)"),
    ).agg(*to_aliased_columns(_CLASS_COUNTS))
    descending_window = Window.partitionBy(*quote_identifiers(by)).orderBy(
        F.desc("bin")
    )
    # In a bin between two edges, assume each positive ranks above half of the bin's other rows.
    tp = "(hits - IF(bin % 2 = 0, (positives - 1) / 2, 0))"
    fp = "(alarms - IF(bin % 2 = 0, negatives / 2, 0))"
    weighted_precision_expr = f"IF(positives > 0, positives * {tp} / ({tp} + {fp}), 0D)"
    pair_count_expr = "double(sum(positives)) * sum(negatives)"
    return (
        bin_counts_df.withColumns(
            {
                "hits": F.sum("positives").over(descending_window),
                "alarms": F.sum("negatives").over(descending_window),
            }
        )
        .groupBy(*quote_identifiers(by))
        .agg(
            *to_aliased_columns(
                row_count="sum(positives + negatives)",
                positive_count="sum(positives)",
                roc_auc=f"try_divide(sum(negatives * (hits - positives / 2)), {pair_count_expr})",
                average_precision=f"IF({pair_count_expr} > 0, sum({weighted_precision_expr}) / sum(positives), NULL)",
            )
        )
    )


def threshold_sweep(
    scored: DataFrame, by: Sequence[str], grid: ThresholdGrid = FINE_GRID
) -> DataFrame:
    """Compute confusion counts, F0.5, F1 and F2 at every grid threshold from a single aggregation of the scores.

    ``is_best`` flags each group's highest F2, with ties broken by the lowest threshold.
    """
    return _sweep(_to_class_counts(scored, by), by, grid)


def _sweep(
    class_counts_df: DataFrame, by: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    divisor = literal(float(grid.divisor))
    # Floating-point rounding can make the floor off by one, so correct it by comparing with the actual thresholds.
    approx_step_expr = f"floor(score * {divisor})"
    exact_step_expr = f"{approx_step_expr} + int(score >= ({approx_step_expr} + 1) / {divisor}) - int(score < {approx_step_expr} / {divisor})"
    clamped_step_expr = (
        f"int(least(greatest({exact_step_expr}, {grid.first - 1}), {grid.last}))"
    )
    count_aggs = to_aliased_columns(
        positives="sum(positives)", negatives="sum(negatives)"
    )
    step_counts_df = class_counts_df.groupBy(
        *quote_identifiers(by), *to_aliased_columns(k=clamped_step_expr)
    ).agg(*count_aggs)
    counts_map_expr = (
        "map_from_entries(collect_list(struct(k, struct(positives, negatives))))"
    )
    full_grid_df = (
        step_counts_df.groupBy(*quote_identifiers(by))
        .agg(
            *to_aliased_columns(counts=counts_map_expr, all_positives="sum(positives)")
        )
        .selectExpr("*", f"explode(sequence({grid.first}, {grid.last})) AS k")
        .selectExpr(
            *quote_identifiers(by),
            "k",
            "all_positives",
            "try_element_at(counts, k) AS here",
        )
    )
    group_window = Window.partitionBy(*quote_identifiers(by))
    descending_window = group_window.orderBy(F.desc("k"))
    return (
        full_grid_df.withColumns(
            {
                "true_positives": F.expr("sum(coalesce(here.positives, 0))").over(
                    descending_window
                ),
                "false_positives": F.expr("sum(coalesce(here.negatives, 0))").over(
                    descending_window
                ),
            }
        )
        .selectExpr(
            *quote_identifiers(by),
            f"k - {grid.first} AS step_no",
            f"k / {divisor} AS threshold",
            "true_positives",
            "false_positives",
            "all_positives - true_positives AS false_negatives",
        )
        .withColumns(
            to_column_map(
                f_half_score=f_beta(0.5), f1_score=f_beta(1), f2_score=f_beta(2)
            )
        )
        .withColumn(
            "is_best",
            F.row_number().over(group_window.orderBy(F.desc("f2_score"), "step_no"))
            == 1,
        )
    )


def best_threshold(
    scored: DataFrame, by: Sequence[str], grid: ThresholdGrid = FINE_GRID
) -> DataFrame:
    """Return the threshold that maximizes F2 for each group, along with that F2 score."""
    best_df = threshold_sweep(scored, by, grid).filter("is_best")
    return best_df.selectExpr(
        *quote_identifiers(by), "f2_score AS best_f2", "threshold AS best_threshold"
    )


def evaluate_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute model selection metrics: average precision, ROC-AUC and the best F2 on the coarse grid."""
    curve_df = _cumulative_class_counts(scored, by).rows
    best_df = _sweep(curve_df, by, COARSE_GRID).filter("is_best")
    threshold = f"IF(f2_score > 0, threshold, {literal(DEFAULT_THRESHOLD)})"
    best_df = best_df.select(
        *quote_identifiers(by),
        *to_aliased_columns(best_f2="f2_score", best_threshold=threshold),
    )
    metric_columns = ("average_precision", "roc_auc", "best_f2", "best_threshold")
    combined_df = (
        curve_df.groupBy(*quote_identifiers(by))
        .agg(*to_aliased_columns(_RANKING_METRICS))
        .unionByName(best_df, allowMissingColumns=True)
    )
    return combined_df.groupBy(*quote_identifiers(by)).agg(
        *to_aliased_columns({name: f"max({name})" for name in metric_columns})
    )


def compare_thresholds(
    tuning_df: DataFrame, holdout_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Tune each group's threshold on ``tuning_df`` and compare it with the default of 0.5 on ``holdout_df``."""
    metrics = {
        "recall": "recall_score",
        "precision": "precision_score",
        "f1": "f1_score",
        "f2": "f2_score",
    }

    def build_metric_expr(threshold: str, metric: str) -> str:
        return f"max(IF(threshold = {threshold}, {THRESHOLD_METRICS[metric]}, NULL))"

    comparisons_expr = array_of(
        f"""struct({literal(name)} AS metric_name, {build_metric_expr(literal(DEFAULT_THRESHOLD), metric)} AS default_value,
                   {build_metric_expr("best_threshold", metric)} AS tuned_value)"""
        for name, metric in metrics.items()
    )
    return (
        threshold_sweep(holdout_df, by)
        .join(best_threshold(tuning_df, by), list(by))
        .groupBy(*quote_identifiers(by), "best_threshold")
        .agg(*to_aliased_columns(rows=comparisons_expr))
        .selectExpr("*", "inline(rows)")
        .selectExpr(
            *quote_identifiers(by),
            "metric_name",
            "best_threshold AS tuned_threshold",
            "default_value",
            "tuned_value",
            "tuned_value - default_value AS value_change",
        )
    )
