"""Expressions for missing-value handling and numeric parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructType

from holdfast.functions.sql import array_of, quote_identifier, literal

# Strings treated as null in CSV files.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "None")

# Matches an ASCII decimal with optional sign, exponent and surrounding spaces. A plain cast would also accept "1d".
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def to_number(text: str) -> str:
    """Parse a string as a double, returning null if it is invalid or non-finite."""
    return f"IF({text} RLIKE {literal(NUMBER_PATTERN)}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def nullify_missing_text(text: str) -> str:
    """Replace strings in ``NULL_MARKERS`` with null. A single space is not treated as missing."""
    return f"IF(array_contains({array_of(map(literal, NULL_MARKERS))}, {text}), NULL, {text})"


def nullify_missing_values(
    schema: StructType, columns: Iterable[str]
) -> dict[str, str]:
    """Return an expression per column, replacing NaN and infinity with null in floating-point columns."""
    return {
        name: (
            finite_or_null(quote_identifier(name))
            if isinstance(schema[name].dataType, (DoubleType, FloatType))
            else quote_identifier(name)
        )
        for name in columns
    }


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 86_400_000_000
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day}))"
