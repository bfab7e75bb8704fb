"""Tests for row-level SQL expressions."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime

import pytest

from holdfast import telecom
from holdfast.functions import features, statistics, values
from holdfast.functions.sql import quote_identifier, literal, to_aliased_columns
from tests import brute_force


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a SQL expression for each input value of column ``x``."""
    return lambda sql, inputs, data_type: [
        row[0] for row in frame(zip(inputs), f"x {data_type}").selectExpr(sql).collect()
    ]


def test_literals_round_trip_through_sql_parser(spark):
    constants = [
        "it's",
        "a\\'b\\",
        "${env:HOME}",
        "\n😀%_",
        "",
        0.1 + 0.2,
        -1e-300,
        -math.inf,
        -5,
        2**62,
        True,
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


def test_column_names_support_special_characters(spark):
    name = "Total (a.b) `c`"
    assert (
        spark.range(1)
        .select(*to_aliased_columns({name: "7"}))
        .selectExpr(quote_identifier(name))
        .first()[name]
        == 7
    )


def test_to_number_parses_only_finite_ascii_decimals(evaluate):
    valid = {" 1.5 ": 1.5, "1e3": 1000, ".5": 0.5, "-2.": -2}
    invalid = [
        " ",
        "",
        "$1",
        "N/A",
        "1d",
        "1f",
        "1,000",
        "NaN",
        "1e999",
        "1\n",
        "٣",
        None,
    ]
    assert evaluate(values.to_number("x"), [*valid, *invalid], "STRING") == [
        *valid.values()
    ] + [None] * len(invalid)


def test_bins_include_their_upper_edge(evaluate):
    months = [-1, 0, 12, 13, 72, 73, None]
    assert evaluate(telecom.TENURE_GROUPS.code("x"), months, "INT") == [
        None,
        0,
        0,
        1,
        3,
        None,
        None,
    ]
    assert evaluate(telecom.TENURE_GROUPS.code("x", clamp=True), months, "INT") == [
        0,
        0,
        0,
        1,
        3,
        3,
        None,
    ]
    assert evaluate(telecom.CHARGES_TIERS.label("x"), [35.0, 35.01], "DOUBLE") == [
        "Low ($18-35)",
        "Mid ($35-70)",
    ]
    with pytest.raises(ValueError, match="rising edges"):
        features.Bins((0, 2, 1), ("a", "b"))


def test_encodings_order_levels_by_code_point(evaluate):
    levels = ["Yes", "No", "no"]
    inputs = ["No", "Yes", "no", "unseen", None]
    assert evaluate(features.label_encode("x", levels), inputs, "STRING") == [
        0,
        1,
        2,
        None,
        None,
    ]
    assert evaluate(features.ordinal_encode("x", levels), inputs, "STRING") == [
        1,
        0,
        2,
        None,
        None,
    ]
    one_hot_exprs = features.one_hot("x", levels)
    assert list(one_hot_exprs) == ["Yes", "no"]
    assert evaluate(one_hot_exprs["Yes"], inputs, "STRING") == [0, 1, 0, 0, 0]


def test_gamma_functions(evaluate):
    integers = [1, 2, 3, 10, 1000]
    assert evaluate(statistics.digamma("x"), integers, "INT") == pytest.approx(
        brute_force.digamma(integers), abs=1e-10
    )
    points = [0.5, 1.0, 2.5, 4000.0]
    expected = list(map(math.lgamma, points))
    assert evaluate(statistics.log_gamma("x"), points, "DOUBLE") == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.parametrize("degrees", [1, 2, 5, 30, 4001])
def test_chi_square_tail(evaluate, degrees):
    def compute_closed_form_tail(statistic):
        x = statistic / 2
        powers = [step + degrees % 2 / 2 for step in range(degrees // 2)]
        series = sum(
            math.exp(power * math.log(x) - x - math.lgamma(power + 1))
            for power in powers
        )
        return degrees % 2 * math.erfc(math.sqrt(x)) + series

    points = [
        degrees * factor
        for factor in (1e-6, 0.5, 0.97, 1.0, 1.05, 1.3, 3.0, 20.0, 70.0, 1e6)
    ]
    p_values = evaluate(statistics.chi_square_tail("x", str(degrees)), points, "DOUBLE")
    assert p_values == pytest.approx(
        list(map(compute_closed_form_tail, points)), abs=1e-9
    )


def test_utc_date_ignores_session_time_zone(spark, evaluate):
    timestamps = [
        datetime(2025, 3, 1, 23, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert evaluate(values.utc_date("x"), timestamps, "TIMESTAMP") == [
            date(2025, 3, 1),
            date(1969, 12, 31),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
