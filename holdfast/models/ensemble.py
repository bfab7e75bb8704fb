"""Ensembles that combine the predicted probabilities of base models."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np

from holdfast.models.base import Model


@dataclass(frozen=True)
class Ensemble(Model):
    """Averages the base models' probabilities (soft voting), or passes them to ``combiner`` if set (stacking)."""

    bases: tuple[Model, ...]
    combiner: Model | None = None

    def predict(self, values: np.ndarray) -> np.ndarray:
        base_probs = [base.predict(values) for base in self.bases]
        return (
            self.combiner.predict(np.array(base_probs))
            if self.combiner
            else sum(base_probs) / len(base_probs)
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "kind": "ensemble",
            "bases": [base.to_document() for base in self.bases],
            "combiner": self.combiner and self.combiner.to_document(),
        }
