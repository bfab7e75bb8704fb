"""Statistical functions that are not built into Spark SQL."""

from __future__ import annotations

import math

from holdfast.functions.sql import literal

# Shift arguments up by this amount so that the asymptotic series below are accurate to about 1e-11.
_SHIFT = 8


def digamma(x: str) -> str:
    """Compute the digamma function of a positive number."""
    z = f"({x} + {_SHIFT}D)"
    z_squared = f"({z} * {z})"
    tail = f"(1 / 12 - (1 / 120 - (1 / 252 - 1 / 240 / {z_squared}) / {z_squared}) / {z_squared}) / {z_squared}"
    series = f"ln({z}) - 0.5D / {z} - {tail}"
    recurrence_terms = " - ".join(f"1D / ({x} + {offset}D)" for offset in range(_SHIFT))
    return f"({series} - {recurrence_terms})"


def log_gamma(x: str) -> str:
    """Compute the log-gamma function of a positive number using Stirling's series."""
    z = f"({x} + {_SHIFT}D)"
    leading_terms = (
        f"({z} - 0.5D) * ln({z}) - {z} + {literal(math.log(2 * math.pi) / 2)}"
    )
    correction = f"1D / (12 * {z}) - pow({z}, -3) / 360 + pow({z}, -5) / 1260 - pow({z}, -7) / 1680"
    rising_factorial = " * ".join(f"({x} + {offset}D)" for offset in range(_SHIFT))
    return f"({leading_terms} + {correction} - ln({rising_factorial}))"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Compute the chi-square upper-tail probability (p-value), with an absolute error of about 1e-10.

    Uses the power series of the lower incomplete gamma function. Returns 0 in the extreme upper tail.
    """
    shape, x = f"({dof} / 2D)", f"({statistic} / 2D)"
    tail_margin = f"(10 * sqrt({shape}) + 30)"
    num_terms = f"int(2 * {tail_margin} + 50)"
    series = f"aggregate(sequence({num_terms}, 1, -1), 1D, (rest, term) -> 1 + rest * {x} / ({shape} + term))"
    cdf = f"exp({shape} * ln({x}) - {x} - {log_gamma(f'({shape} + 1)')}) * {series}"
    return (
        f"CASE WHEN {dof} <= 0 OR {statistic} <= 0 THEN 1D WHEN {x} > {shape} + {tail_margin} THEN 0D "
        f"ELSE greatest(0D, 1 - {cdf}) END"
    )


def pearson(x: str, y: str, min_range: float = 0.0) -> str:
    """Build an aggregate expression for the Pearson correlation over rows where both values are non-null.

    The result is null if either input is constant over those rows or has a range below ``min_range``.
    """

    def has_variation(value: str, other: str) -> str:
        paired_value = f"IF({other} IS NULL, NULL, double({value}))"
        return f"max({paired_value}) > min({paired_value}) AND max({paired_value}) - min({paired_value}) >= {literal(min_range)}"

    corr = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x})))"
    return f"IF({has_variation(x, y)} AND {has_variation(y, x)} AND {corr} IS NOT NULL, greatest(-1D, least(1D, {corr})), NULL)"
