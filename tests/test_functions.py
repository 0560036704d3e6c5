"""Tests for column expressions, checked against exact arithmetic in Python."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from almoner.functions.numbers import divide_and_round, tier_points
from almoner.functions.text import folded, rating_lower_bound, trigrams
from almoner.functions.years import fiscal_year_of, year_bit
from almoner.rules import Years
from tests.tables import make_df, rows


def applied(spark, data_type: str, function, values) -> dict:
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows(input_df.select("value", function(col("value")))))


@pytest.mark.parametrize("places", [1, 2, 6])
def test_divide_and_round_rounds_once_half_away_from_zero(spark, places):
    rng = Random(places)
    cases = [
        (Decimal("100.00"), 20_001),
        (Decimal(201), 200),
        (Decimal(-201), 200),
        (Decimal(2300), 80),
        (Decimal("500000000.00"), 10**15 + 1),
        (Decimal("9999999999999.99"), 1),
        *(
            (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 64))
            for _ in range(500)
        ),
    ]
    quotient = divide_and_round(col("total"), col("n"), DecimalType(25, places))
    input_df = make_df(spark, "total decimal(25,2), n long", cases)
    for total, n, result in rows(input_df.select("*", quotient)):
        exact = abs(Fraction(total)) / n * 10**places
        rounded = Decimal(math.floor(exact + Fraction(1, 2))).scaleb(-places)
        assert result == rounded.copy_sign(total)


def test_division_by_zero_returns_null(spark):
    quotient = divide_and_round(lit(5), col("id"), DecimalType(4, 2))
    assert rows(spark.range(1).select(quotient)) == [(None,)]


def test_tier_points_uses_highest_matching_tier_regardless_of_order(spark):
    expected = {None: 0, 2: 0, 3: 1, 4: 1, 5: 2, 99: 2}
    tiers = ((3, 1), (5, 2))
    assert (
        applied(spark, "int", lambda value: tier_points(value, tiers), expected)
        == expected
    )


def test_fiscal_year_starts_in_july(spark):
    expected = {
        date(2015, 6, 30): 2015,
        date(2015, 7, 1): 2016,
        date(1900, 1, 1): 1900,
        None: None,
    }
    assert applied(spark, "date", fiscal_year_of, expected) == expected


def test_rating_lower_bound_parses_labels(spark):
    expected = {
        "$25,000-49,999": 25_000,
        "$5,000,000+": 5_000_000,
        " $250,000 - $499,999": 250_000,
        "500000": 500_000,
        "1,,2, ": 12,
        "9,999,999,999,999": 10**13 - 1,
        **dict.fromkeys(
            ["00000000000001", "Under $10,000", "$1M+", "$ 5", ",5", "5.00", "5\n"]
        ),
        **dict.fromkeys(["٥", "", None]),
    }
    assert applied(spark, "string", rating_lower_bound, expected) == expected


def test_case_folding_preserves_accents_and_inner_spaces(spark):
    expected = {" ÉMILE  Z ": "émile  z", "\tA": "\ta", "  ": None, None: None}
    assert applied(spark, "string", folded, expected) == expected


def test_trigrams_are_distinct_and_use_code_points(spark):
    expected = {"aaaa": ["aaa"], "a😀bc": ["a😀b", "😀bc"]}
    assert applied(spark, "string", trigrams, expected) == expected


def test_rejects_invalid_year_ranges():
    with pytest.raises(ValueError, match="cannot run from"):
        Years(2016, 2015)
    with pytest.raises(ValueError, match="63 years at most"):
        year_bit(Years(1900, 2016))
