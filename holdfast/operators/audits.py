"""Audits for target leakage and train/test contamination."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, random_bits
from holdfast.functions.sql import (
    array_of,
    to_column_map,
    case_when,
    grade_by_thresholds,
    quote_identifier,
    quote_identifiers,
    literal,
    to_aliased_columns,
    literal_at,
)
from holdfast.functions.values import finite_or_null, nullify_missing_values
from holdfast.models.base import Model
from holdfast.models.batches import as_matrix
from holdfast.operators.cleaning import MODELLING_ROLES
from holdfast.operators.joins import shuffle_join
from holdfast.operators.metrics import DEFAULT_THRESHOLD
from holdfast.operators.ordering import exact_quantiles, rank_within, running_totals
from holdfast.operators.reshape import (
    class_counts,
    add_missing_features,
    aggregate_per_column,
)
from holdfast.session import prepare_tasks, get_shuffle_partitions, create_small_df

# Exclusive lower bound for each grade.
SINGLE_AUC_GRADES = {"suspicious": 0.90, "strong": 0.75, "moderate": 0.60}
ACCURACY_DROP_GRADES = {"dominates": 0.15, "important": 0.05, "moderate": 0.01}
CV_AUC_GRADES = {"too_good": 0.95, "realistic": 0.80, "moderate": 0.70}

# Thresholds for the remaining checks.
SCALER_MEAN_TOLERANCE = 0.001
RATE_TOLERANCE = 0.01
ABLATION_TOLERANCE = 0.10
CV_GAP_TOLERANCE = 0.05
MIN_CLASS_OVERLAP = 20.0

_PERTURBATIONS_PER_BATCH = 20_000


def detect_missingness_leakage(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Flag columns that leak the label by being populated for every positive and missing for every negative."""
    is_positive = f"{quote_identifier(label)} = 1"
    aggregates = {
        name: {
            "present_count": f"count({value})",
            "positive_count": f"count_if({is_positive})",
            "present_positives": f"count_if({is_positive} AND {value} IS NOT NULL)",
        }
        for name, value in nullify_missing_values(df.schema, columns).items()
    }
    return (
        aggregate_per_column(
            df.filter(f"{quote_identifier(label)} IN (0, 1)"), aggregates
        )
        .withColumns(
            to_column_map(
                present_negatives="present_count - present_positives",
                absent_positives="positive_count - present_positives",
            )
        )
        .withColumn(
            "is_leak",
            F.expr(
                "present_negatives = 0 AND absent_positives = 0 AND positive_count > 0"
            ),
        )
        .drop("present_positives")
    )


def single_feature_auc(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the in-sample ROC-AUC of a univariate logistic regression on each column.

    No fitting is needed: such a model ranks rows by the column, in the direction of its covariance with the label.
    """
    counts_df = class_counts(
        df,
        {name: finite_or_null(f"double({quote_identifier(name)})") for name in columns},
        label,
        "value",
    )
    cumulative_df = running_totals(
        counts_df.filter("value IS NOT NULL"),
        ["feature_name"],
        ["value"],
        {"beaten": "negatives"},
    )
    stats_df = cumulative_df.groupBy("feature_name").agg(
        *to_aliased_columns(
            row_count="sum(positives + negatives)",
            rising="try_divide(sum(positives * (beaten - negatives / 2)), double(sum(positives)) * sum(negatives))",
            positive_mean="try_divide(sum(positives * value), sum(positives))",
            negative_mean="try_divide(sum(negatives * value), sum(negatives))",
            rounding_error="1e-13D * max(abs(value))",
        )
    )
    auc = """CASE WHEN abs(positive_mean - negative_mean) <= rounding_error THEN 0.5D
                  WHEN positive_mean > negative_mean THEN rising ELSE 1 - rising END"""
    return (
        add_missing_features(stats_df, columns)
        .selectExpr(
            "feature_name", "coalesce(row_count, 0) AS row_count", f"{auc} AS roc_auc"
        )
        .withColumn(
            "status", F.expr(grade_by_thresholds("roc_auc", SINGLE_AUC_GRADES, "weak"))
        )
    )


def permutation_importance(
    df: DataFrame,
    model: Model,
    key: str,
    label: str,
    features: Sequence[str],
    repeats: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the accuracy drop from permuting each feature, as a mean and standard deviation over repeats.

    Each repeat ranks all rows in a random order. A row takes its permuted values from the rows with the same rank
    in those orderings, so all features and repeats share one row exchange and one scoring pass.
    """
    vector = array_of(f"double({name})" for name in quote_identifiers(features))
    vectors_df = df.select(
        *to_aliased_columns(
            id=quote_identifier(key),
            label=f"int({quote_identifier(label)})",
            own=vector,
        )
    )
    sort_keys_df = vectors_df.selectExpr(
        "id", f"explode(sequence(0, {repeats})) AS repeat_no"
    ).selectExpr(
        "*", f"{random_bits(f'permutation-{seed}', 'repeat_no', 'id')} AS draw"
    )
    permuted_df = (
        shuffle_join(
            rank_within(sort_keys_df, ["repeat_no"], ["draw", "id"], "place"),
            vectors_df,
            ["id"],
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "place")
        .groupBy("place")
        .agg(
            *to_aliased_columns(
                rows="sort_array(collect_list(struct(repeat_no, label, own)))"
            )
        )
        .selectExpr("rows[0].label AS label", "flatten(rows.own) AS values")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch["values"]).reshape(
                len(batch), repeats + 1, len(features)
            )
            yield _count_lost_correct_predictions(
                model,
                batch["label"].to_numpy() == 1,
                values[:, 0].T.copy(),
                values[:, 1:],
            )

    prepare_tasks(df.sparkSession)
    return (
        permuted_df.mapInArrow(
            score_batches,
            "feature_no LONG, repeat_no LONG, lost LONG, correct LONG, cases LONG",
        )
        .groupBy("feature_no", "repeat_no")
        .agg(
            *to_aliased_columns(
                lost="sum(lost)", correct="sum(correct)", cases="sum(cases)"
            )
        )
        .groupBy("feature_no", "correct", "cases")
        .agg(*to_aliased_columns(mean="avg(lost)", mean_square="avg(pow(lost, 2))"))
        .selectExpr(
            f"{literal_at(features, 'int(feature_no)')} AS feature_name",
            "correct / cases AS base_accuracy",
            "mean / cases AS mean_drop",
            "sqrt(greatest(mean_square - mean * mean, 0D)) / cases AS std_drop",
        )
        .withColumn(
            "status",
            F.expr(grade_by_thresholds("mean_drop", ACCURACY_DROP_GRADES, "minor")),
        )
    )


def _count_lost_correct_predictions(
    model: Model, is_positive: np.ndarray, original: np.ndarray, permuted: np.ndarray
) -> pa.RecordBatch:
    """Compute the net drop in correct predictions per feature and repeat, scoring each distinct perturbation once."""
    n_rows, repeats, n_features = permuted.shape
    baseline_correct = (model.predict(original) > DEFAULT_THRESHOLD) == is_positive
    # Deduplicate across repeats: score only a value's first occurrence, and skip values equal to the original.
    first_repeat = (permuted[:, :, None] == permuted[:, None]).argmax(axis=2)
    row_idx, repeat_idx, feature_idx = np.nonzero(
        (first_repeat == np.arange(repeats)[:, None])
        & (permuted != original.T[:, None])
    )
    row_drops = np.zeros(permuted.shape, np.int64)
    for batch in np.array_split(
        np.arange(len(row_idx)), 1 + len(row_idx) // _PERTURBATIONS_PER_BATCH
    ):
        indices = row_idx[batch], repeat_idx[batch], feature_idx[batch]
        perturbed = original.take(row_idx[batch], axis=1)
        perturbed[feature_idx[batch], np.arange(len(batch))] = permuted[indices]
        perturbed_correct = (
            model.predict(perturbed) > DEFAULT_THRESHOLD
        ) == is_positive[row_idx[batch]]
        row_drops[indices] = (
            baseline_correct[row_idx[batch]].astype(np.int64) - perturbed_correct
        )
    net_drops = np.take_along_axis(row_drops, first_repeat, axis=1).sum(axis=0).T
    feature_no, repeat_no = np.indices(net_drops.shape).reshape(2, -1)
    totals = {
        "correct": np.full(net_drops.size, baseline_correct.sum()),
        "cases": np.full(net_drops.size, n_rows),
    }
    return pa.record_batch(
        {
            "feature_no": feature_no,
            "repeat_no": repeat_no,
            "lost": net_drops.ravel(),
            **totals,
        }
    )


def audit_scalers(
    split_df: DataFrame, scalers: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Check for preprocessing leakage by comparing each scaler's means with the train and full-dataset means."""
    scaler_means = [
        (scaler, name, mean)
        for scaler, means in scalers.items()
        for name, mean in means.items()
    ]
    aggregates = {
        name: {
            "train_mean": f"avg(IF(split_name = 'train', {quote_identifier(name)}, NULL))",
            "full_mean": f"avg({quote_identifier(name)})",
        }
        for _, name, _ in scaler_means
    }
    matches_train = f"abs(scaler_mean - train_mean) < {literal(SCALER_MEAN_TOLERANCE)}"
    matches_full = f"abs(scaler_mean - full_mean) < {literal(SCALER_MEAN_TOLERANCE)}"
    conditions = {
        "inconclusive": f"{matches_train} AND {matches_full}",
        "train_only": matches_train,
        "fit_on_full": matches_full,
    }
    return (
        create_small_df(
            split_df.sparkSession,
            scaler_means,
            "scaler_name STRING, feature_name STRING, scaler_mean DOUBLE",
        )
        .join(
            F.broadcast(aggregate_per_column(split_df, aggregates, "feature_name")),
            "feature_name",
        )
        .select("scaler_name", "feature_name", "scaler_mean", "train_mean", "full_mean")
        .withColumn("status", F.expr(case_when(conditions, "mismatch")))
    )


def count_split_overlap(
    split_df: DataFrame, synthetic_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row counting distinct feature tuples in both train and test, and new overlap from synthetic rows."""
    feature_cols = to_aliased_columns(
        {name: f"double({quote_identifier(name)})" for name in features}
    )
    tagged_df = split_df.select(
        *feature_cols, *to_aliased_columns(_origin="split_name")
    ).unionByName(
        synthetic_df.select(*feature_cols, *to_aliased_columns(_origin="'synthetic'"))
    )
    origin_counts = {
        f"_{origin}": f"count_if(_origin = '{origin}')"
        for origin in ("train", "test", "synthetic")
    }
    overlap_count = "count_if(_train > 0 AND _test > 0)"
    return (
        tagged_df.groupBy(*quote_identifiers(features))
        .agg(*to_aliased_columns(origin_counts))
        .selectExpr(
            "count_if(_train > 0) AS train_tuples",
            "count_if(_test > 0) AS test_tuples",
            f"{overlap_count} AS shared_tuples",
            f"try_divide(100D * {overlap_count}, count_if(_test > 0)) AS shared_pct",
            "coalesce(sum(_synthetic), 0) AS synthetic_rows",
            "count_if(_synthetic > 0 AND _test > 0 AND _train = 0) AS new_shared_tuples",
        )
    )


def audit_stratification(split_df: DataFrame, label: str) -> DataFrame:
    """Report row counts and positive rates overall and per split, and check that the train and test rates agree."""
    split_filters = {
        "all": "true",
        "train": "split_name = 'train'",
        "test": "split_name = 'test'",
    }
    row_counts = {
        name: f"count_if({condition})" for name, condition in split_filters.items()
    }
    positives = {
        name: f"count_if({condition} AND {quote_identifier(label)} = 1)"
        for name, condition in split_filters.items()
    }
    rates = {
        name: f"try_divide({positives[name]}, {row_counts[name]})"
        for name in split_filters
    }
    gap = f"abs({rates['train']} - {rates['test']})"
    aggregates = {
        name: {
            "row_count": row_counts[name],
            "positive_count": positives[name],
            "rate": rates[name],
            "rate_gap": gap,
        }
        for name in split_filters
    }
    passed = F.expr(f"coalesce(rate_gap < {literal(RATE_TOLERANCE)}, false)")
    return aggregate_per_column(split_df, aggregates, "split_name").withColumn(
        "passed", passed
    )


def count_shared_entities(split_df: DataFrame, entity_col: str) -> int:
    """Count the distinct non-null values of ``entity_col``, such as customer IDs, found in both train and test."""
    grouped = split_df.filter(f"{quote_identifier(entity_col)} IS NOT NULL").groupBy(
        quote_identifier(entity_col)
    )
    entities_df = grouped.agg(
        *to_aliased_columns(
            _both="bool_or(split_name = 'train') AND bool_or(split_name = 'test')"
        )
    )
    return entities_df.filter("_both").count()


def audit_class_ranges(
    df: DataFrame, label: str, age_col: str, amount_col: str
) -> DataFrame:
    """Report the per-class ranges of two columns and check for label-dependent truncation.

    ``age_ok`` is true if the positive class has a minimum age of 0 and a maximum above 0. ``amount_ok`` is true if
    the classes' ``amount_col`` ranges overlap by more than ``MIN_CLASS_OVERLAP``.
    """
    labelled_df = df.filter(f"{quote_identifier(label)} IN (0, 1)")
    ranges_df = labelled_df.groupBy(quote_identifier(label)).agg(
        *to_aliased_columns(
            mean_age=f"avg({quote_identifier(age_col)})",
            min_age=f"min({quote_identifier(age_col)})",
            max_age=f"max({quote_identifier(age_col)})",
            min_amount=f"min({quote_identifier(amount_col)})",
            max_amount=f"max({quote_identifier(amount_col)})",
        )
    )
    medians_df = exact_quantiles(labelled_df, [label], age_col, {"median_age": 0.5})
    return (
        ranges_df.join(F.broadcast(medians_df), label, "left")
        .withColumns(
            to_column_map(
                age_ok=f"bool_or({quote_identifier(label)} = 1 AND min_age = 0 AND max_age > 0) OVER ()",
                amount_overlap="IF(count(*) OVER () = 2, min(max_amount) OVER () - max(min_amount) OVER (), NULL)",
            )
        )
        .withColumn(
            "amount_ok",
            F.expr(f"coalesce(amount_overlap > {literal(MIN_CLASS_OVERLAP)}, false)"),
        )
    )


def audit_cv_scores(
    fold_scores_df: DataFrame, test_scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Summarise each model's cross-validation scores, grade its mean ROC-AUC and compare it with the test ROC-AUC."""
    summary_df = fold_scores_df.groupBy(*quote_identifiers(group_cols)).agg(
        *to_aliased_columns(
            fold_count="int(count(*))",
            mean_accuracy="avg(accuracy)",
            std_accuracy="stddev_pop(accuracy)",
            mean_auc="avg(roc_auc)",
            std_auc="stddev_pop(roc_auc)",
            verdict=grade_by_thresholds("avg(roc_auc)", CV_AUC_GRADES, "low"),
        )
    )
    return (
        summary_df.join(
            test_scores_df.selectExpr(
                *quote_identifiers(group_cols), "roc_auc AS test_auc"
            ),
            list(group_cols),
            "left",
        )
        .withColumn("auc_gap", F.expr("abs(mean_auc - test_auc)"))
        .withColumn("gap_ok", F.expr(f"auc_gap < {literal(CV_GAP_TOLERANCE)}"))
    )


def audit_column_lineage(
    cleaned_df: DataFrame, roles: Mapping[str, str], features: Sequence[str]
) -> DataFrame:
    """Report whether each raw field was retained or dropped during cleaning.

    ``is_wrong`` flags retained leakage fields and dropped modelling fields. For leakage fields, ``echoed_in``
    lists the features whose names contain the field name, ignoring case, whitespace and underscores.
    """

    def normalise_name(name: str) -> str:
        return re.sub(r"[\s_]", "", name).lower()

    rows = []
    for field, role in roles.items():
        is_retained = field in cleaned_df.columns
        matches = [
            name
            for name in features
            if role == "leakage" and normalise_name(field) in normalise_name(name)
        ]
        is_violation = role == "leakage" if is_retained else role in MODELLING_ROLES
        rows.append(
            (field, role, not is_retained, is_violation, "|".join(matches) or None)
        )
    schema = "field_name STRING, field_role STRING, is_removed BOOLEAN, is_wrong BOOLEAN, echoed_in STRING"
    return create_small_df(cleaned_df.sparkSession, rows, schema)


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key with a row-count column per table, using a single shuffle for all tables."""
    tagged_dfs = (
        df.selectExpr(quote_identifier(key), f"{idx} AS _table")
        for idx, df in enumerate(tables.values())
    )
    counts = {name: f"count_if(_table = {idx})" for idx, name in enumerate(tables)}
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(quote_identifier(key))
        .agg(*to_aliased_columns(counts))
    )


def reconcile(
    tables: Mapping[str, DataFrame], key: str, rules: Mapping[str, str]
) -> DataFrame:
    """Count the keys that violate each rule, a SQL predicate on per-key row counts such as ``train + test = all``."""
    violations = {
        name: {"violations": f"count_if(NOT ({rule}))"} for name, rule in rules.items()
    }
    return aggregate_per_column(
        count_rows_per_key(tables, key), violations, "rule_name"
    )
