"""Logistic regression models, scored and explained with plain SQL projections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.sql import balanced_sum, array_of, literal
from holdfast.models.base import Model, sigmoid


@dataclass(frozen=True)
class LinearModel(Model):
    """A logistic regression model: the log-odds are an intercept plus a weighted sum of the features."""

    coefficients: tuple[float, ...]
    intercept: float

    def _log_odds(self, features: Sequence[str]) -> str:
        terms = [
            f"{literal(weight)} * {feature}"
            for weight, feature in zip(self.coefficients, features, strict=True)
        ]
        return balanced_sum([literal(self.intercept), *terms])

    def output(self, features: Sequence[str]) -> Column:
        """Return the log-odds as a column."""
        return F.expr(self._log_odds(features))

    def probability(self, features: Sequence[str]) -> Column:
        return F.expr(f"1 / (1 + exp(-{self._log_odds(features)}))")

    def predict(self, values: np.ndarray) -> np.ndarray:
        return sigmoid(
            sum(
                (
                    weight * feature
                    for weight, feature in zip(self.coefficients, values)
                ),
                self.intercept,
            )
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "kind": "linear",
            "coefficients": list(self.coefficients),
            "intercept": self.intercept,
        }


@dataclass(frozen=True)
class LinearExplainer:
    """Computes log-odds attributions as ``coefficient * (value - background mean)`` for each feature."""

    model: LinearModel
    means: tuple[float, ...]

    @property
    def base_value(self) -> float:
        """The log-odds at the background feature means."""
        return self.model.intercept + float(np.dot(self.model.coefficients, self.means))

    def attributions(self, features: Sequence[str]) -> Column:
        """Return an array column of attributions, given one SQL expression per feature."""
        terms = zip(self.model.coefficients, features, self.means, strict=True)
        return F.expr(
            array_of(
                f"{literal(weight)} * ({feature} - {literal(mean)})"
                for weight, feature, mean in terms
            )
        )
