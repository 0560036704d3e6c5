"""String expressions for names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    trim,
    when,
)

from almoner.functions.numbers import MONEY

# A capacity label starts with its lower bound: '$25,000-49,999', '$5,000,000+' or '500000'.
RATING_LOWER_BOUND_PATTERN = r"\A *\$?([0-9][0-9,]*) *(?:[-+]|\z)"


def full_name() -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def rating_lower_bound(label: Column | str) -> Column:
    """The amount a capacity label starts from; null for free text such as 'Under $10,000'."""
    digits = replace(regexp_extract(label, RATING_LOWER_BOUND_PATTERN, 1), lit(","))
    return when(length(digits) <= MONEY.precision - MONEY.scale, digits.try_cast(MONEY))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) in a string."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
