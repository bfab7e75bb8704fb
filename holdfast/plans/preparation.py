"""Preparation stages that transform the raw export into training data.

Each ``write_`` function is one stage: it takes the previous stage's table and publishes its own table and reports.
The corresponding job runs that stage on its own, starting from the input tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from holdfast import telecom
from holdfast.functions.sql import (
    to_column_map,
    case_when,
    literal,
    lookup,
    to_aliased_columns,
)
from holdfast.functions.values import to_number
from holdfast.operators import cleaning, resampling, selection
from holdfast.operators.audits import RATE_TOLERANCE
from holdfast.operators.distributions import box_stats
from holdfast.operators.encoding import Encoder, fit_codebook
from holdfast.operators.profiling import table_overview
from holdfast.operators.reshape import level_class_counts
from holdfast.operators.splitting import ClassSizes
from holdfast.plans.datasets import (
    ModelInput,
    clean,
    load_cleaned_subscribers,
    engineer,
    prepare_model_input,
    subscribers,
)
from holdfast.plans.exploration import feature_strength
from holdfast.plans.screening import find_collinear_candidates
from holdfast.session import run_concurrently, materialize, create_small_df
from holdfast.sources.csv_files import read_csv
from holdfast.sources.model_store import load_stored_features
from holdfast.sources.tables import SCHEMAS, read_column_roles, require_declared_fields
from holdfast.sources.workspace import Workspace
from holdfast.telecom import KEY, LABEL, NUMERIC_CANDIDATES, CATEGORICAL_CANDIDATES

# Rejection reasons for non-blank rows; the first matching reason is reported.
REJECT_REASONS = {
    "invalid_label": f"NOT ({telecom.IS_LABELLED})",
    "missing_tenure": "tenure_months IS NULL",
    "missing_monthly_charges": f"NOT ({telecom.IS_SCORABLE})",
}


def _validate_stage(df: DataFrame) -> DataFrame:
    validation_df = cleaning.validate_table(df, KEY, LABEL)
    return validation_df.withColumnsRenamed(
        {"negatives": "stayer_count", "positives": "churner_count"}
    )


def load_subscriber_export(
    spark: SparkSession, data_dir: str, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV files into the typed raw table. Files without the expected header are rejected."""
    headers = {
        role.field_name: role.csv_header for role in read_column_roles(spark, data_dir)
    }
    typed_df = read_csv(
        spark, csv_dir, StructType.fromDDL(SCHEMAS["subscribers"]), headers
    )
    return Workspace(spark, output_dir).publish("raw", typed_df)


def write_cleaned(data_dir: str, workspace: Workspace) -> DataFrame:
    """Publish ``cleaned``, the rejected rows and the data quality reports."""
    require_declared_fields(workspace.spark, data_dir, "subscribers")
    raw = subscribers(workspace.spark, data_dir)
    observation = Observation()
    observed_df = raw.observe(
        observation,
        *to_aliased_columns(
            input_rows="count(*)",
            kept_rows=f"count_if({telecom.IS_CLEAN})",
            totals_set_to_zero=f"count_if({telecom.IS_CLEAN} AND {to_number('total_charges')} IS NULL)",
        ),
    )
    cleaned, dropped_df = run_concurrently(
        workspace.spark,
        lambda: workspace.publish("cleaned", clean(raw)),
        lambda: materialize(observed_df.filter(f"NOT {telecom.IS_CLEAN}")),
    )
    rejected_df = cleaning.drop_blank_rows(dropped_df, telecom.IGNORED_IN_BLANK_ROWS)

    def build_cleaning_summary() -> DataFrame:
        counts = observation.get
        return rejected_df.selectExpr(
            f"{counts['input_rows']}L AS input_rows",
            f"{counts['kept_rows']}L AS kept_rows",
            "count(*) AS rejected_rows",
            f"{counts['input_rows'] - counts['kept_rows']}L - count(*) AS blank_rows",
            f"{counts['totals_set_to_zero']}L AS totals_set_to_zero",
        )

    workspace.publish_all(
        {
            "rejected_rows": lambda: rejected_df.withColumns(
                to_column_map(reject_reason=case_when(REJECT_REASONS))
            ),
            "cleaning_tally": build_cleaning_summary,
            "repeated_rows": lambda: cleaning.count_duplicates(
                cleaned, cleaned.drop(KEY).columns
            ),
            "outliers": lambda: box_stats(cleaned, telecom.NUMERIC_FIELDS).drop(
                "group_name"
            ),
            "cleaned_validation": lambda: _validate_stage(cleaned),
        }
    )
    return cleaned


def clean_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw export into a typed, labelled table without blank rows, identifiers or target leakage columns.

    Duplicates and outliers are reported but not removed: distinct customers can have identical attributes,
    and the extreme values are valid.
    """
    return write_cleaned(data_dir, Workspace(spark, output_dir))


def write_engineered(cleaned: DataFrame, workspace: Workspace) -> DataFrame:
    """Publish ``engineered`` and a report of each new feature's association with churn."""
    engineered = engineer(cleaned)
    outputs = {
        "engineered": lambda: engineered,
        "feature_strength": lambda: feature_strength(engineered),
    }
    return workspace.publish_all(outputs)["engineered"]


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add tenure group, charges tier, add-on count, plan combination, average spend and engagement."""
    cleaned = load_cleaned_subscribers(spark, data_dir)
    engineered = write_engineered(cleaned, Workspace(spark, output_dir))
    return engineered.select(KEY, *engineered.columns[len(cleaned.columns) :], LABEL)


def _select(
    engineered: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame, Encoder]:
    """Publish the feature selection scores and codebook, and return the scores, selected columns and their encoder."""
    level_counts = materialize(
        level_class_counts(engineered, CATEGORICAL_CANDIDATES, LABEL)
    )

    def build_selection_scores() -> DataFrame:
        return selection.build_selection_decisions(
            selection.variance_screen(
                engineered, level_counts, CATEGORICAL_CANDIDATES, NUMERIC_CANDIDATES
            ),
            selection.chi_square(level_counts, CATEGORICAL_CANDIDATES),
            selection.mutual_info_ranking(
                engineered,
                level_counts,
                CATEGORICAL_CANDIDATES,
                NUMERIC_CANDIDATES,
                LABEL,
            ),
            redundant=telecom.REDUNDANT_NUMERIC_FEATURES,
            doubtful=telecom.BORDERLINE_CANDIDATES,
        )

    published = workspace.publish_all(
        {
            "selection_scores": build_selection_scores,
            "codebook": lambda: fit_codebook(
                engineered, CATEGORICAL_CANDIDATES, telecom.ORDINAL_LEVELS, level_counts
            ),
            "collinear_pairs": lambda: find_collinear_candidates(
                engineered, telecom.RETAINED_NUMERIC_FEATURES
            ),
        }
    )
    selected_df = selection.apply_selection(
        engineered, published["selection_scores"], KEY, LABEL
    )
    encoder = Encoder.of(
        published["codebook"],
        [name for name in selected_df.columns if name in CATEGORICAL_CANDIDATES],
    )
    return published["selection_scores"], selected_df, encoder


def write_selected(engineered: DataFrame, workspace: Workspace) -> DataFrame:
    """Publish ``selected`` with its codebook, feature order and reports, and return the selection decisions."""
    scores, selected_df, encoder = _select(engineered, workspace)
    encoded_df = workspace.publish("selected", encoder.transform(selected_df, KEY))
    workspace.publish("selected_validation", _validate_stage(encoded_df))

    features = selected_df.columns[1:-1]
    encodings = {name: encoder.encodings.get(name, "numeric") for name in features}
    widths = {
        name: encoder.width(name) if name in encoder.encodings else 1
        for name in features
    }
    workspace.publish_document(
        "feature_order", {"features": features, "widths": widths}
    )
    return scores.select(
        "feature_name",
        "decision",
        *to_aliased_columns(
            encoding=lookup("feature_name", encodings),
            encoded_width=lookup("feature_name", widths),
        ),
    )


def select_and_encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run feature selection on all candidates, then numerically encode and write the selected features."""
    return write_selected(
        engineer(load_cleaned_subscribers(spark, data_dir)),
        Workspace(spark, output_dir),
    )


def preview_selected_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 5
) -> DataFrame:
    """Preview the first rows of the selected table before training, transposed to one row per encoded column."""
    _, selected_df, encoder = _select(
        engineer(load_cleaned_subscribers(spark, data_dir)),
        Workspace(spark, output_dir),
    )
    return encoder.transposed(selected_df, KEY, rows)


def write_splits(model_input: ModelInput, workspace: Workspace) -> DataFrame:
    """Publish the ``scaler`` and the ``splits`` table, partitioned into train and test."""
    workspace.publish_document("scaler", model_input.features.to_document())
    return workspace.publish("splits", model_input.rows, partition_by=["split_name"])


def split_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a deterministic stratified 80/20 split, and standardise it using training set statistics only."""
    model_input = prepare_model_input(spark, data_dir)
    model_input.split.require_equal_rates(RATE_TOLERANCE)
    return write_splits(model_input, Workspace(spark, output_dir))


def write_rebalanced(
    train: DataFrame, features: Sequence[str], sizes: ClassSizes, workspace: Workspace
) -> DataFrame:
    """Publish ``rebalanced``, the balanced class weights, and the class counts before and after SMOTE."""
    rebalanced_df = workspace.publish(
        "rebalanced", resampling.smote(train, KEY, LABEL, features, sizes)
    )
    weights = resampling.class_weights(sizes).items()
    count_cols = to_aliased_columns(
        rows_before="count_if(copy_no = 0)", rows_after="count(*)"
    )
    workspace.publish_all(
        {
            "class_weights": lambda: create_small_df(
                workspace.spark, weights, f"{LABEL} INT, class_weight DOUBLE"
            ),
            "class_counts": lambda: rebalanced_df.groupBy(LABEL).agg(*count_cols),
        }
    )
    return rebalanced_df


def rebalance_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class with SMOTE until the training classes are the same size."""
    model_input = prepare_model_input(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return write_rebalanced(
        model_input.train,
        model_input.features.names,
        model_input.split.train_sizes,
        workspace,
    )


def _build_stage_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = subscribers(spark, data_dir)
    cleaned = clean(raw)
    encoded_df = load_stored_features(spark, data_dir).transform(
        cleaned, [KEY, LABEL], scaled=False
    )
    return {
        "raw": raw,
        "cleaned": cleaned,
        "engineered": engineer(cleaned),
        "model_input": encoded_df,
    }


def stage_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows, text columns and numeric columns in each preparation stage's output."""
    return table_overview(
        {
            name: df.drop(KEY)
            for name, df in _build_stage_tables(spark, data_dir).items()
        }
    )


def validate_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the shape, completeness, types and label balance of the table at each preparation stage."""
    stages = _build_stage_tables(spark, data_dir)
    checks = (
        _validate_stage(df).selectExpr(f"{literal(name)} AS stage_name", "*")
        for name, df in stages.items()
    )
    return reduce(DataFrame.unionByName, checks)
