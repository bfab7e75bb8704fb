"""Base interfaces for fitted models and explainers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, Protocol

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.sql import array_of
from holdfast.models.batches import matrix_udf


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def to_feature_array(features: Sequence[str]) -> Column:
    """Combine feature expressions into a single array column of doubles."""
    return F.expr(array_of(f"double({feature})" for feature in features))


class Model(ABC):
    """A fitted binary classifier over an ordered list of numeric features."""

    @abstractmethod
    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities for an ``(n_features, n_rows)`` matrix, scoring each record independently."""

    @abstractmethod
    def to_document(self) -> dict[str, Any]:
        """Serialise the model to a JSON-compatible dict that includes its ``kind``."""

    def probability(self, features: Sequence[str]) -> Column:
        """Return the positive-class probability, given one SQL expression per feature; null if any feature is null."""
        return matrix_udf(self.predict, "double")(to_feature_array(features))


class Explainer(Protocol):
    """Decomposes a model's output into ``base_value`` and one attribution per feature."""

    base_value: float

    def attributions(self, features: Sequence[str]) -> Column:
        """Return an array column of attributions, given one SQL expression per feature."""
