"""Exploratory analysis of the raw export: column profiles, distributions and churn rates by segment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast import telecom
from holdfast.functions.sql import to_column_map, literal, lookup, to_aliased_columns
from holdfast.operators import cleaning, distributions, profiling, segments
from holdfast.operators.resampling import sample_per_class
from holdfast.plans.datasets import (
    clean,
    load_cleaned_subscribers,
    engineer,
    subscribers,
    with_segments,
)
from holdfast.sources.tables import read_column_roles, repartition_small_input
from holdfast.sources.workspace import Workspace
from holdfast.telecom import CLASS_GROUPS, KEY, LABEL, NUMERIC_FIELDS

# Number of histogram bins per group.
HISTOGRAM_BINS = {"all": 40, "stayed": 30, "churned": 30}


def _read_with_numeric_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(subscribers(spark, data_dir), ["total_charges"])


def _fields(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != KEY]


def explore_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the raw export, and publish the profile with the other exploratory reports."""
    workspace = Workspace(spark, output_dir)

    def build_field_profile() -> DataFrame:
        roles = {
            role.field_name: role.field_role
            for role in read_column_roles(spark, data_dir)
        }
        profile = profiling.profile_columns(
            repartition_small_input(subscribers(spark, data_dir), KEY), KEY, list(roles)
        )
        return profile.withColumns(
            to_column_map(field_role=lookup("field_name", roles))
        )

    profile = workspace.publish_all(
        {
            "field_profile": build_field_profile,
            "first_and_last_rows": lambda: preview_subscribers(spark, data_dir),
            "class_balance": lambda: class_balance(spark, data_dir),
            "numeric_summary": lambda: numeric_summary(spark, data_dir),
            "segment_churn_rates": lambda: segment_churn_rates(spark, data_dir),
        }
    )["field_profile"]
    workspace.publish("missing_values", profiling.missing_report_from_profile(profile))
    string_stat_exprs = {
        name: f"IF(field_type = 'string', {name}, NULL)"
        for name in ("top_value", "top_count", "first_values")
    }
    summary_cols = (
        "row_count",
        "missing_count",
        "missing_pct",
        "distinct_count",
        "is_constant",
    )
    return profile.select(
        "field_name",
        "field_role",
        *summary_cols,
        *to_aliased_columns(string_stat_exprs),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large export in one scan, with approximate distinct counts and quartiles."""
    columns = [role.field_name for role in read_column_roles(spark, data_dir)]
    return profiling.approx_profile(
        repartition_small_input(_read_with_numeric_total_charges(spark, data_dir), KEY),
        columns,
    )


def preview_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of the export."""
    return profiling.preview(subscribers(spark, data_dir), KEY)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained and churned subscriber counts, the churn rate and the number of blank rows."""
    raw_df = subscribers(spark, data_dir)
    is_blank = cleaning.blank_row_condition(raw_df, telecom.IGNORED_IN_BLANK_ROWS)
    balance = profiling.class_balance(
        raw_df,
        LABEL,
        also={"row_count": "count(*)", "blank_rows": f"count_if({is_blank})"},
    )
    return balance.withColumnsRenamed(
        {
            "negatives": "stayer_count",
            "positives": "churner_count",
            "positive_rate": "churn_rate",
        }
    )


def constant_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constant columns, which have no predictive value."""
    raw_df = subscribers(spark, data_dir)
    return profiling.find_constant_columns(raw_df, _fields(raw_df))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with missing values, by descending missing count."""
    raw_df = subscribers(spark, data_dir)
    return profiling.missing_report(raw_df, _fields(raw_df))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value count, cardinality and most frequent level of each categorical column."""
    return profiling.describe_categorical(
        subscribers(spark, data_dir), telecom.CATEGORICAL_FIELDS
    )


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each level of the categorical columns, ``churn_label`` and ``city`` to reveal rare or misspelled values."""
    return profiling.value_counts(
        subscribers(spark, data_dir),
        [*telecom.CATEGORICAL_FIELDS, "churn_label", "city"],
    )


def top_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent churn reasons."""
    return profiling.top_values(subscribers(spark, data_dir), "churn_reason", k=8)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for tenure and charges, including exact quartiles and skewness, overall and per class."""
    return distributions.describe_numeric(
        _read_with_numeric_total_charges(spark, data_dir), NUMERIC_FIELDS, CLASS_GROUPS
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of tenure and charges, overall and per class."""
    return distributions.histogram(
        _read_with_numeric_total_charges(spark, data_dir),
        NUMERIC_FIELDS,
        HISTOGRAM_BINS,
        CLASS_GROUPS,
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of tenure and charges, overall and per class."""
    return distributions.kde(
        _read_with_numeric_total_charges(spark, data_dir), NUMERIC_FIELDS, CLASS_GROUPS
    )


def box_outlier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for tenure and charges, overall and per class."""
    return distributions.box_stats(
        _read_with_numeric_total_charges(spark, data_dir), NUMERIC_FIELDS, CLASS_GROUPS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among tenure, charges, the label and ``churn_score`` (suspected target leakage)."""
    valid_label = to_column_map({LABEL: f"IF({telecom.IS_LABELLED}, {LABEL}, NULL)"})
    df = _read_with_numeric_total_charges(spark, data_dir).withColumns(valid_label)
    return distributions.correlations(df, [*NUMERIC_FIELDS, LABEL, "churn_score"])


def scatter_sample(
    spark: SparkSession, data_dir: str, rows_per_class: int = 1000
) -> DataFrame:
    """Draw a deterministic sample of each class for plotting tenure against total charges."""
    points = (
        _read_with_numeric_total_charges(spark, data_dir)
        .filter(
            f"{telecom.IS_LABELLED} AND tenure_months IS NOT NULL AND total_charges IS NOT NULL"
        )
        .selectExpr(KEY, f"int({LABEL}) AS {LABEL}", "tenure_months", "total_charges")
    )
    return sample_per_class(points, KEY, LABEL, rows_per_class)


def charge_coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find total charges that fail numeric conversion, and flag those of never-billed (zero-tenure) subscribers."""
    charges_df = subscribers(spark, data_dir).select(
        KEY, "total_charges", "tenure_months"
    )
    failures = cleaning.find_coercion_failures(
        charges_df, "total_charges", explained_by="tenure_months = 0"
    )
    return failures.withColumnsRenamed(
        {"explained": "never_billed", "all_explained": "all_never_billed"}
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate customer IDs, duplicate raw rows, and rows with identical values after cleaning."""
    raw_df = subscribers(spark, data_dir)
    scopes = {
        "customer_id": raw_df.select("customer_id").filter("customer_id IS NOT NULL"),
        "whole_row": raw_df,
        "clean_values": clean(raw_df),
    }
    reports = (
        cleaning.count_duplicates(df, _fields(df)).selectExpr(
            f"{literal(name)} AS scope_name", "*"
        )
        for name, df in scopes.items()
    )
    return reduce(DataFrame.unionByName, reports)


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate of each categorical level and derived segment with the overall rate."""
    segmented_df = with_segments(load_cleaned_subscribers(spark, data_dir))
    rates = segments.segment_rates(
        segmented_df, [*telecom.CATEGORICAL_CANDIDATES, "num_addon_services"], LABEL
    )
    return rates.withColumnsRenamed(
        {
            "row_count": "customer_count",
            "positives": "churner_count",
            "rate": "churn_rate",
        }
    )


def churn_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each of contract, internet service and payment method against ``churn_label``."""
    columns = ["contract", "internet_service", "payment_method"]
    return segments.crosstab(
        subscribers(spark, data_dir), columns, against="churn_label"
    )


def contract_internet_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pivot table of churn rates by internet service and contract."""
    return segments.rate_pivot(
        subscribers(spark, data_dir),
        "internet_service",
        "contract",
        telecom.CONTRACTS,
        LABEL,
    )


def top_city_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates for the 20 cities with the most subscribers."""
    city_rates = segments.top_segment_rates(
        subscribers(spark, data_dir), "city", LABEL, k=20
    )
    return city_rates.withColumnsRenamed(
        {"row_count": "customer_count", "rate": "churn_rate"}
    )


def feature_strength(engineered: DataFrame) -> DataFrame:
    """Measure each derived feature's association with churn: correlation if numeric, churn rate spread if categorical."""
    numeric_stats = segments.target_correlation(
        engineered, telecom.DERIVED_NUMERIC_FEATURES, LABEL
    )
    categorical_stats = segments.rate_spread(
        engineered, telecom.DERIVED_CATEGORICAL_FEATURES, LABEL
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


def derived_feature_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six derived features and measure their association with churn."""
    return feature_strength(engineer(load_cleaned_subscribers(spark, data_dir)))
