"""Fiscal year expressions and year bitmasks.

A bitmask encodes a set of years and merges with ``bit_or``. This supports membership tests and
year counts in a regular aggregation, avoiding the second shuffle of a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    getbit,
    lit,
    make_date,
    month,
    when,
)

from almoner.rules import Years

FISCAL_YEAR_START_MONTH = 7
MASK_BITS = 63


def fiscal_year_of(day: Column | str) -> Column:
    """Return the July-June fiscal year of a date, named for the year it ends in."""
    return F.year(day) + (month(day) >= FISCAL_YEAR_START_MONTH).cast("int")


def fiscal_year_end_date(fiscal_year: Column | str) -> Column:
    """Return the last day of a fiscal year."""
    return make_date(fiscal_year, lit(6), lit(30))


def year_bit(span: Years, column: str = "fiscal_year") -> Column:
    """Return a bitmask with only the row's year set, or 0 if it is null or outside ``span``."""
    if len(span) > MASK_BITS:
        raise ValueError(
            f"a window may span {MASK_BITS} years at most, not {len(span)}"
        )
    bit = call_function("shiftleft", lit(1).cast("long"), col(column) - span.first)
    return when(span.contains(column), bit).otherwise(0)


def has_year(year_mask: Column | str, span: Years, year: Column) -> Column:
    """Check whether ``year`` is set in a bitmask over ``span``."""
    return getbit(year_mask, year - span.first) == 1


def mask_years_to_window(
    mask_col: str, span: Years, window: Years, offset: Column
) -> Column:
    """Extract the bits for ``window``, shifted by ``offset`` years, from a mask over ``span``."""
    shifted_mask = call_function(
        "shiftright", col(mask_col), offset + (window.first - span.first)
    )
    return shifted_mask.bitwiseAND((1 << len(window)) - 1)
