"""A model and everything needed to score with it, saved and loaded as a single artifact."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame

from holdfast.functions.sql import array_of
from holdfast.models.base import Explainer, Model
from holdfast.models.ensemble import Ensemble
from holdfast.models.features import FeatureSet
from holdfast.models.linear import LinearExplainer, LinearModel
from holdfast.models.shapley import TreeExplainer
from holdfast.models.trees import TreeModel


@dataclass(frozen=True)
class ModelBundle:
    """A named model with its features, scaler, decision threshold and evaluation metrics.

    Ensembles have no exact attributions, so ``explained_by`` can specify a single model to use as a surrogate.
    Linear models are explained relative to ``background``, the feature means of the training data.
    """

    name: str
    model: Model
    features: FeatureSet
    threshold: float = 0.5
    metrics: Mapping[str, Any] = field(default_factory=dict)
    explained_by: Model | None = None
    background: tuple[float, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability as a column computed from the features' source columns."""
        return self.model.probability(list(self.features.scaled().values()))

    def with_background(self, df: DataFrame) -> ModelBundle:
        """Return the bundle with background means computed from ``df``. No-op unless the explained model is linear."""
        if not isinstance(self.explained_by or self.model, LinearModel):
            return self
        means = array_of(
            f"coalesce(avg({feature}), 0D)"
            for feature in self.features.scaled().values()
        )
        return replace(self, background=tuple(df.selectExpr(means).first()[0]))

    def explainer(self) -> Explainer:
        """Return an explainer that computes feature attributions for the bundle's predictions."""
        model = self.explained_by or self.model
        if isinstance(model, TreeModel):
            return TreeExplainer(model)
        if isinstance(model, LinearModel) and self.background:
            return LinearExplainer(model, self.background)
        raise ValueError(
            f"{self.name} has neither a tree model nor a linear model with a background to explain it"
        )

    def to_document(self) -> dict[str, Any]:
        """Serialise the bundle to a JSON-compatible dict."""
        return {
            "name": self.name,
            "model": self.model.to_document(),
            "features": self.features.to_document(),
            "threshold": self.threshold,
            "metrics": dict(self.metrics),
            "explained_by": self.explained_by and self.explained_by.to_document(),
            "background": list(self.background),
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> ModelBundle:
        """Deserialise the output of ``to_document``. Features are executed as SQL, so only load trusted documents."""
        return cls(
            document["name"],
            _model(document["model"]),
            FeatureSet.from_document(document["features"]),
            document["threshold"],
            document["metrics"],
            document["explained_by"] and _model(document["explained_by"]),
            tuple(document["background"]),
        )


def _model(document: dict[str, Any]) -> Model:
    if document["kind"] == "linear":
        return LinearModel(tuple(document["coefficients"]), document["intercept"])
    if document["kind"] == "ensemble":
        return Ensemble(
            tuple(map(_model, document["bases"])),
            document["combiner"] and _model(document["combiner"]),
        )
    return TreeModel.from_document(document)
