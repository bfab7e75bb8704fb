"""Ordered feature definitions and scaling parameters, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    array_of,
    quote_identifiers,
    literal,
    to_aliased_columns,
)


@dataclass(frozen=True)
class Feature:
    """A SQL expression over the input columns. If ``is_scaled``, the model input is ``(value - mean) / scale``."""

    name: str
    expression: str
    is_scaled: bool = False
    mean: float = 0.0
    scale: float = 1.0

    @property
    def scaled(self) -> str:
        """The SQL expression for the model input, with scaling applied if enabled."""
        if not self.is_scaled:
            return self.expression
        return f"(({self.expression} - {literal(self.mean)}) / {literal(self.scale)})"


@dataclass(frozen=True)
class FeatureSet:
    """Features in the order the model expects."""

    features: tuple[Feature, ...]

    @property
    def names(self) -> list[str]:
        """The feature names."""
        return [feature.name for feature in self.features]

    @property
    def means(self) -> dict[str, float]:
        """The scaler's mean for each scaled feature."""
        return {
            feature.name: feature.mean for feature in self.features if feature.is_scaled
        }

    def standardised(self) -> FeatureSet:
        """Return the subset of features that have scaling enabled."""
        return FeatureSet(
            tuple(feature for feature in self.features if feature.is_scaled)
        )

    def unscaled(self) -> dict[str, str]:
        """Map each feature name to its SQL expression before scaling."""
        return {feature.name: feature.expression for feature in self.features}

    def scaled(self) -> dict[str, str]:
        """Map each feature name to its SQL expression, with scaling applied where enabled."""
        return {feature.name: feature.scaled for feature in self.features}

    def vector(self, scaled: bool = True) -> str:
        """Return a SQL expression that assembles all features into an array of doubles."""
        return array_of(
            f"double({expr})"
            for expr in (self.scaled() if scaled else self.unscaled()).values()
        )

    def transform(
        self, df: DataFrame, keep_cols: Sequence[str], scaled: bool = True
    ) -> DataFrame:
        """Select ``keep_cols`` followed by one column per feature."""
        return df.select(
            *quote_identifiers(keep_cols),
            *to_aliased_columns(self.scaled() if scaled else self.unscaled()),
        )

    def fit_scaler(self, train_df: DataFrame) -> FeatureSet:
        """Return a copy scaled by the mean and population standard deviation (1 if constant) of ``train_df``."""
        stat_exprs = {
            feature.name: (
                f"IF(min({feature.expression}) < max({feature.expression}), "
                f"array(avg({feature.expression}), stddev_pop({feature.expression})), "
                f"array(coalesce(double(min({feature.expression})), 0D), 1D))"
            )
            for feature in self.features
            if feature.is_scaled
        }
        stats = (
            train_df.select(*to_aliased_columns(stat_exprs)).first().asDict()
            if stat_exprs
            else {}
        )
        return FeatureSet(
            tuple(
                (
                    replace(
                        feature,
                        mean=stats[feature.name][0],
                        scale=stats[feature.name][1],
                    )
                    if feature.is_scaled
                    else feature
                )
                for feature in self.features
            )
        )

    def to_document(self) -> list[dict[str, Any]]:
        """Serialise the features to a JSON-compatible list."""
        return [asdict(feature) for feature in self.features]

    @classmethod
    def from_document(cls, document: list[dict[str, Any]]) -> FeatureSet:
        """Deserialise the output of ``to_document``."""
        return cls(tuple(Feature(**feature) for feature in document))
