"""Expressions for feature engineering and encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from holdfast.functions.sql import balanced_sum, literal, lookup, literal_at


@dataclass(frozen=True)
class Bins:
    """Labelled right-closed intervals. The first interval also includes its lower edge."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("bins need rising edges, one more than they have labels")

    def code(self, value: str, clamp: bool = False) -> str:
        """Return the zero-based bin index. Out-of-range values map to null, or the nearest bin if ``clamp`` is set."""
        min_edge = literal(self.edges[0])
        max_edge = literal(self.edges[-1])
        has_bin = (
            f"{value} IS NOT NULL"
            if clamp
            else f"{value} >= {min_edge} AND {value} <= {max_edge}"
        )
        return f"IF({has_bin}, {bin_number(value, self.edges[1:-1])}, NULL)"

    def label(self, value: str, clamp: bool = False) -> str:
        """Return the label of the value's bin."""
        return literal_at(self.labels, self.code(value, clamp))


def bin_number(value: str, splits: Sequence[float], offset: int = 0) -> str:
    """Count the ``splits`` below a non-null value using binary search. ``splits`` must be in ascending order."""
    if len(splits) == 0:
        return str(offset)
    mid = len(splits) // 2
    left_expr = bin_number(value, splits[:mid], offset)
    right_expr = bin_number(value, splits[mid + 1 :], offset + mid + 1)
    return f"IF({value} <= {literal(splits[mid])}, {left_expr}, {right_expr})"


def flag(value: str, category: str) -> str:
    """Return 1 if the value equals ``category`` and 0 otherwise, including for null."""
    return f"int({value} <=> {literal(category)})"


def count_matches(values: Sequence[str], category: str = "Yes") -> str:
    """Count the values that equal ``category``."""
    return balanced_sum([flag(value, category) for value in values])


def cross_features(values: Sequence[str], separator: str = "_") -> str:
    """Concatenate categorical values into a feature cross. The result is null if any input is null."""
    return "concat(" + f", {literal(separator)}, ".join(values) + ")"


def safe_ratio(numerator: str, denominator: str, fallback: str) -> str:
    """Return the ratio, or ``fallback`` if the denominator is 0."""
    return f"IF({denominator} = 0, {fallback}, try_divide({numerator}, {denominator}))"


def min_max_scale(value: str, min_value: float | None, max_value: float | None) -> str:
    """Rescale the value from ``[min_value, max_value]`` to ``[0, 1]``. Return 0 if the bounds are equal."""
    if min_value == max_value:
        return "0D"
    return f"((double({value}) - {literal(float(min_value))}) / {literal(float(max_value) - float(min_value))})"


def ordinal_encode(value: str, categories: Sequence[str]) -> str:
    """Encode the value as its index in ``categories``. Unseen values map to null."""
    return f"int({lookup(value, {category: code for code, category in enumerate(categories)})})"


def label_encode(value: str, categories: Sequence[str]) -> str:
    """Encode the value as its index in ``categories`` sorted by code point. Unseen values map to null."""
    return ordinal_encode(value, sorted(categories))


def one_hot(
    value: str, categories: Sequence[str], drop_first: bool = True
) -> dict[str, str]:
    """Return a 0/1 expression per sorted category. Nulls, unseen values and the dropped category give all zeros."""
    return {
        category: flag(value, category)
        for category in sorted(categories)[int(drop_first) :]
    }
