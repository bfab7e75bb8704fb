"""Shared input datasets for the jobs, all defined as projections and filters of the subscriber table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from holdfast import telecom
from holdfast.functions.features import min_max_scale, safe_ratio
from holdfast.functions.sql import to_column_map
from holdfast.learning.training_set import TrainingSet
from holdfast.models.bundle import ModelBundle
from holdfast.models.features import FeatureSet
from holdfast.operators.cleaning import cast_integers, coerce_numeric, fill_constant
from holdfast.operators.splitting import Split, stratified_split
from holdfast.session import run_concurrently, materialize
from holdfast.sources.model_store import (
    load_bundle,
    load_stored_bundles,
    load_stored_features,
)
from holdfast.sources.tables import read_table, repartition_small_input
from holdfast.sources.workspace import Workspace
from holdfast.telecom import KEY, LABEL, SERVING_MODEL


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw subscriber export."""
    return read_table(spark, data_dir, "subscribers")


def clean(raw_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the rows valid for training, dropping identifiers and target leakage columns not in ``extra_cols``.

    Non-numeric total charges are imputed as 0, since they usually mean the customer has not been billed yet.
    """
    valid_df = raw_df.filter(telecom.IS_CLEAN)
    valid_df = valid_df.selectExpr(
        KEY, *telecom.CATEGORICAL_FIELDS, *telecom.NUMERIC_FIELDS, LABEL, *extra_cols
    )
    return cast_integers(
        fill_constant(
            coerce_numeric(valid_df, ["total_charges"]), {"total_charges": 0.0}
        ),
        [LABEL],
        "INT",
    )


def load_cleaned_subscribers(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the subscriber table."""
    return clean(subscribers(spark, data_dir), extra_cols)


def with_segments(cleaned_df: DataFrame) -> DataFrame:
    """Add the four derived customer segmentation features."""
    return cleaned_df.withColumns(
        to_column_map(
            tenure_group=telecom.TENURE_GROUPS.label("tenure_months"),
            charges_tier=telecom.CHARGES_TIERS.label("monthly_charges"),
            num_addon_services=telecom.ADD_ON_COUNT,
            contract_internet=telecom.PLAN_COMBINATION,
        )
    )


def engineer(cleaned_df: DataFrame) -> DataFrame:
    """Add all six derived features. The engagement score triggers one scan for the min and max of tenure and charges."""
    bounds = cleaned_df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in telecom.NUMERIC_INPUTS)
    ).first()
    scaled_tenure, scaled_charges = (
        min_max_scale(name, *bound)
        for name, bound in zip(telecom.NUMERIC_INPUTS, bounds)
    )
    return with_segments(cleaned_df).withColumns(
        to_column_map(
            avg_monthly_spend=safe_ratio(
                "total_charges", "tenure_months", fallback="monthly_charges"
            ),
            engagement_score=f"({scaled_tenure} + {scaled_charges} + num_addon_services / {len(telecom.ADD_ONS)}) / 3",
        )
    )


def split_subscribers(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> Split:
    """Return a stratified 80/20 train/test split of the cleaned subscribers."""
    return stratified_split(
        load_cleaned_subscribers(spark, data_dir, extra_cols), KEY, LABEL
    )


@dataclass(frozen=True)
class ModelInput:
    """A train/test split and a feature set whose scaler is fitted on the training rows only."""

    split: Split
    features: FeatureSet

    @classmethod
    def of(cls, cleaned_df: DataFrame, data_dir: str) -> ModelInput:
        """Split the cleaned rows and fit the scaler for the stored feature set."""
        spark = cleaned_df.sparkSession
        split, features = run_concurrently(
            spark,
            lambda: stratified_split(cleaned_df, KEY, LABEL),
            lambda: load_stored_features(spark, data_dir),
        )
        return cls(split, features.fit_scaler(split.train))

    def stored(self) -> ModelInput:
        """Return a copy with the split materialized, to avoid repeatedly scanning and hashing the rows."""
        return replace(
            self,
            split=replace(
                self.split,
                rows=materialize(repartition_small_input(self.split.rows, KEY)),
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """Key, ``split_name``, label and scaled features of all rows."""
        return self.features.transform(
            repartition_small_input(self.split.rows, KEY), [KEY, "split_name", LABEL]
        )

    @property
    def train(self) -> DataFrame:
        """Key, label and scaled features of the training rows."""
        return self.features.transform(
            repartition_small_input(self.split.train, KEY), [KEY, LABEL]
        )

    def training_set(self, folds: int = 0, nested: bool = False) -> TrainingSet:
        """Build a ``TrainingSet`` from the scaled training rows."""
        return TrainingSet(
            self.train, KEY, LABEL, self.features.names, folds, nested=nested
        )


def prepare_model_input(spark: SparkSession, data_dir: str) -> ModelInput:
    """Load and split the cleaned subscribers, and fit the feature scaler."""
    return ModelInput.of(load_cleaned_subscribers(spark, data_dir), data_dir)


def load_serving_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> ModelBundle:
    """Load the bundle that a training job published to ``model_dir`` if given, otherwise the stored serving model."""
    if model_dir:
        return load_bundle(Workspace(spark, model_dir))
    return load_stored_bundles(spark, data_dir, [SERVING_MODEL])[SERVING_MODEL]


def load_serving_model_and_split(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[ModelBundle, Split]:
    """Return the bundle from ``load_serving_model`` and the train/test split used to evaluate it."""
    bundle, split = run_concurrently(
        spark,
        lambda: load_serving_model(spark, data_dir, model_dir),
        lambda: split_subscribers(spark, data_dir),
    )
    return bundle, split


def load_stored_model_and_split(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[ModelBundle, Split]:
    """Return the named stored model and the train/test split used to evaluate it."""
    bundles, split = run_concurrently(
        spark,
        lambda: load_stored_bundles(spark, data_dir, [model_name]),
        lambda: split_subscribers(spark, data_dir),
    )
    return bundles[model_name], split
