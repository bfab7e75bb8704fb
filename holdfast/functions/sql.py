"""Helpers for quoting and building Spark SQL expressions.

The operators build wide projections as SQL strings, which takes one JVM call per column rather than one per
operation in each expression. Names and values are always escaped with ``quote_identifier`` and ``literal``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral, Real

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | float | int | bool | None


def quote_identifier(name: str) -> str:
    """Quote a column name so that spaces, dots and parentheses are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote several column names."""
    return [quote_identifier(name) for name in names]


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Make names case-insensitively unique and safe from Spark's ``${variable}`` substitution."""
    unique_names: dict[str, str] = {}
    for name in (name.replace("${", "$_{") or "unnamed" for name in names):
        candidate, suffix = name, 1
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Integral):
        return f"({value})" if value < 0 else str(value)
    if isinstance(value, Real):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    # Escape "${...}" because Spark applies variable substitution even inside quotes.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree, keeping the expression shallow even with hundreds of terms."""
    if len(terms) < 2:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def literal_at(values: Iterable[Scalar], index: str) -> str:
    """Select the literal at a zero-based index."""
    return f"get({array_of(map(literal, values))}, {index})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def lookup(value: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Look up ``value`` in a small map literal. Missing keys return null."""
    if not mapping:
        return "NULL"
    entries = ", ".join(
        f"{literal(key)}, {literal(result)}" for key, result in mapping.items()
    )
    return f"try_element_at(map({entries}), {value})"


def case_when(conditions: Mapping[Scalar, str], otherwise: Scalar = None) -> str:
    """Build a ``CASE WHEN`` expression that returns the first key whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for result, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def grade_by_thresholds(
    value: str, thresholds: Mapping[str, float], otherwise: str
) -> str:
    """Return the first grade whose threshold ``value`` exceeds, else ``otherwise``. Null input returns null."""
    conditions = {
        grade: f"{value} > {literal(threshold)}"
        for grade, threshold in thresholds.items()
    }
    return case_when({**conditions, otherwise: f"{value} IS NOT NULL"})


def pushdown_barrier(value: str) -> str:
    """Wrap an expression to block predicate pushdown, so downstream filters do not each recompute it."""
    return f"explode(array({value}))"


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def to_column_map(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> dict[str, Column]:
    """Convert named SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {
        name: F.expr(sql)
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    }
