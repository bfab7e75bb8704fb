"""Fold assignment, resampling and nearest-neighbour search on the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import resampling, splitting
from holdfast.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours
from holdfast.plans.datasets import prepare_model_input, split_subscribers
from holdfast.telecom import KEY, LABEL

# Columns included in the output to help identify resampled rows.
DISPLAY_FIELDS = (LABEL, "tenure_months", "monthly_charges", "contract")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of five stratified folds: shuffled for modelling, ordered for audits."""
    train_df = split_subscribers(spark, data_dir).train.select(KEY, LABEL)
    shuffled_folds_df = splitting.assign_shuffled_folds(
        train_df, KEY, LABEL, name="shuffled_fold"
    )
    folds_df = splitting.assign_ordered_folds(
        shuffled_folds_df, KEY, LABEL, name="ordered_fold"
    )
    return folds_df.select(KEY, LABEL, "ordered_fold", "shuffled_fold")


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set by randomly oversampling the minority class."""
    split = split_subscribers(spark, data_dir)
    balanced_df = resampling.random_oversample(
        split.train.select(KEY, *DISPLAY_FIELDS), KEY, LABEL, split.train_sizes
    )
    return balanced_df.select(KEY, "copy_no", *DISPLAY_FIELDS)


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set by randomly undersampling the majority class."""
    split = split_subscribers(spark, data_dir)
    return resampling.random_undersample(
        split.train.select(KEY, *DISPLAY_FIELDS), KEY, LABEL, split.train_sizes
    )


def resampling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strategies for handling class imbalance, and report the balanced class weights."""
    return resampling.resampling_summary(
        split_subscribers(spark, data_dir).train, LABEL
    )


def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, reach: float
) -> DataFrame:
    model_input = prepare_model_input(spark, data_dir)
    minority_df = model_input.split.train.filter(
        f"{LABEL} = {resampling.minority_class(model_input.split.train_sizes)}"
    )
    vectors_df = minority_df.selectExpr(
        KEY, f"{model_input.features.vector()} AS features"
    )
    return nearest_neighbours(vectors_df, KEY, "features", resampling.NEIGHBOURS, reach)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority training row's five exact nearest neighbours within its class, as used by SMOTE."""
    return _find_minority_neighbours(spark, data_dir, reach=1.0)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate same-class neighbours per minority training row, searching cells within a reduced radius."""
    return _find_minority_neighbours(spark, data_dir, APPROXIMATE_REACH)
