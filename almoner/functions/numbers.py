"""Exact arithmetic on money, counts and points."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from almoner.rules import Tiers

MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
MONEY_MEAN = DecimalType(19, 6)
SCORE = DecimalType(4, 2)
PERCENT = DecimalType(4, 1)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def tier_points(value: Column, tiers: Tiers, otherwise: Column | int = 0) -> Column:
    """Return the points for the highest threshold that ``value`` meets. Null matches no tier."""
    cases = [
        when(value >= threshold, points)
        for threshold, points in sorted(tiers, reverse=True)
    ]
    return coalesce(*cases, lit(otherwise))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts, returning null if there are none. Re-aggregating preserves the type."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts, returning 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, staying exact beyond a double's 53-bit precision."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_and_round(total: Column, count: Column, result_type: DecimalType) -> Column:
    """Return ``total / count`` rounded once, half away from zero, or null if ``count`` is 0.

    Spark rounds a decimal quotient to an inferred scale, and double rounding can turn 0.0049998
    into 0.01. Subtracting the remainder first truncates the quotient one digit past the target
    scale, so the division is exact and only the final cast rounds. ``total`` must have at most
    two decimal places.
    """
    total = total.cast(MONEY_TOTAL)
    modulus = count * lit(Decimal(1).scaleb(-result_type.scale - 1))
    return try_divide(total - try_mod(total, modulus), count).cast(result_type)
