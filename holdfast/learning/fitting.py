"""Fit and cross-validate any mix of learners, using only as many passes over the data as the slowest one needs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from holdfast.functions.sql import (
    quote_identifier,
    quote_identifiers,
    is_in,
    to_aliased_columns,
)
from holdfast.learning.boosting import AdaBoost, Boosting, fit_boosters
from holdfast.learning.forests import Forest, fit_forests
from holdfast.learning.logistic import Logistic, fit_logistic_models
from holdfast.learning.mllib import MLlib, fit_mllib_models
from holdfast.learning.training_set import FOLD, PART, TrainingSet
from holdfast.models.base import Model, to_feature_array
from holdfast.models.batches import matrix_udf
from holdfast.models.ensemble import Ensemble
from holdfast.operators.reshape import stack
from holdfast.session import run_concurrently, materialize

BaseLearner = Logistic | Forest | Boosting | AdaBoost | MLlib

_TRAINERS = {
    Logistic: fit_logistic_models,
    Forest: fit_forests,
    Boosting | AdaBoost: fit_boosters,
    MLlib: fit_mllib_models,
}


@dataclass(frozen=True)
class SoftVote:
    """An ensemble that averages the predicted probabilities of its base learners."""

    bases: tuple[BaseLearner, ...]


@dataclass(frozen=True)
class Stacking:
    """A logistic meta-learner on the base learners' out-of-fold probabilities. Requires a training set with folds.

    Cross-validating it requires a nested set, which divides each outer training split into the same number of folds.
    """

    bases: tuple[BaseLearner, ...]
    combiner: Logistic = Logistic()


Learner = BaseLearner | SoftVote | Stacking


class Fit(NamedTuple):
    """A learner and the parts of the training set to hold out when fitting it."""

    learner: Learner
    held_out: frozenset[int] = frozenset()


def fit(data: TrainingSet, learner: Learner) -> Model:
    """Fit one learner on all rows."""
    return fit_many(data, [Fit(learner)])[Fit(learner)]


def fit_many(data: TrainingSet, fits: Iterable[Fit]) -> dict[Fit, Model]:
    """Fit a model for each entry in ``fits``, deduplicating base fits shared between ensembles."""
    spark = data.rows.sparkSession
    fits = list(dict.fromkeys(fits))
    base_fits = list(
        dict.fromkeys(
            base_fit for spec in fits for base_fit in _expand_base_fits(data, spec)
        )
    )
    models: dict[Fit, Model] = {}

    def fit_batch(trainer, learner_type) -> None:
        if batch := [
            base_fit
            for base_fit in base_fits
            if isinstance(base_fit.learner, learner_type)
        ]:
            models.update(dict(zip(batch, trainer(data, batch))))

    run_concurrently(
        spark,
        *(
            partial(fit_batch, trainer, learner_type)
            for learner_type, trainer in _TRAINERS.items()
        ),
    )
    ensemble_fits = [spec for spec in fits if spec not in models]
    ensembles = run_concurrently(
        spark, *(partial(_build_ensemble, data, spec, models) for spec in ensemble_fits)
    )
    return models | dict(zip(ensemble_fits, ensembles))


def cross_validate(data: TrainingSet, learners: Mapping[str, Learner]) -> DataFrame:
    """Return each row's out-of-fold ``score`` from each named learner. The scores are materialised.

    The output columns are the key, ``fold_no``, ``label``, ``model_name`` and ``score``.
    """
    if len(data.folds) < 2:
        raise ValueError(
            "cross-validation needs a training set with at least two folds"
        )
    models = fit_many(
        data,
        (
            Fit(learner, fold)
            for learner in learners.values()
            for fold in data.folds_within()
        ),
    )
    score_cols = [
        _predict_out_of_fold(data, Fit(learner), models).alias(name)
        for name, learner in learners.items()
    ]
    wide_df = materialize(
        data.rows.select(
            quote_identifier(data.key),
            FOLD,
            *to_aliased_columns(label=quote_identifier(data.label)),
            *score_cols,
        )
    )
    return stack(
        wide_df,
        {name: quote_identifier(name) for name in learners},
        "model_name",
        "score",
        keep=[data.key, FOLD, "label"],
    )


def _expand_base_fits(data: TrainingSet, whole: Fit) -> list[Fit]:
    """Expand a fit into the base-learner fits it requires."""
    learner, held_out = whole
    if isinstance(learner, BaseLearner):
        return [whole]
    if isinstance(learner, Stacking) and len(data.folds) < 2:
        raise ValueError("stacking needs at least two folds to learn from")
    inner_holdouts = (
        [held_out | fold for fold in data.folds_within(held_out)]
        if isinstance(learner, Stacking)
        else []
    )
    return [
        Fit(base, holdout)
        for base in learner.bases
        for holdout in (held_out, *inner_holdouts)
    ]


def _predict_out_of_fold(
    data: TrainingSet, outer: Fit, models: Mapping[Fit, Model]
) -> Column:
    """Predict each row's probability with the model that held out both the row's fold and ``outer``'s folds."""
    by_fold = {
        fold: models[Fit(outer.learner, outer.held_out | fold)]
        for fold in data.folds_within(outer.held_out)
    }

    def predict(values: np.ndarray) -> np.ndarray:
        probabilities = np.full(values.shape[1], np.nan)
        for fold, model in by_fold.items():
            row_indices = np.flatnonzero(np.isin(values[0], list(fold)))
            probabilities[row_indices] = model.predict(
                values[1:].take(row_indices, axis=1)
            )
        return probabilities

    return matrix_udf(predict, "double")(
        to_feature_array([PART, *quote_identifiers(data.features)])
    )


def _build_ensemble(
    data: TrainingSet, whole: Fit, models: Mapping[Fit, Model]
) -> Ensemble:
    learner, held_out = whole
    base_models = tuple(models[Fit(base, held_out)] for base in learner.bases)
    if isinstance(learner, SoftVote):
        return Ensemble(base_models)
    oof_cols = {
        f"vote_{i}": _predict_out_of_fold(data, Fit(base, held_out), models)
        for i, base in enumerate(learner.bases)
    }
    oof_df = data.rows.filter(f"NOT {is_in(PART, sorted(held_out))}").withColumns(
        oof_cols
    )
    with TrainingSet(oof_df, data.key, data.label, list(oof_cols)) as meta_training_set:
        return Ensemble(base_models, fit(meta_training_set, learner.combiner))
