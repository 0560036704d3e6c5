"""Point-in-time model features for each eligible person, as of the end of a fiscal year.

Every aggregate is a count, a min/max or a decimal sum. None depends on row order, so the
features are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    ln,
    when,
)

from almoner.codes import LEADERSHIP, MAJOR, CONSTITUENT_ID
from almoner.functions.predicates import (
    has_level,
    is_declined,
    is_hard_credit,
    is_visit,
)
from almoner.model.scoring import eligible
from almoner.sources.readers import Sources

AS_OF_FY = "as_of_fy"
RECENT_YEARS = 3
LOOKBACK_YEARS = 10

# Maps feature names to SQL expressions over ``summarize_activity_as_of`` columns. Nulls become 0.
# Amounts and counts are log-transformed so that a few very large donors don't dominate the fit.
ACTIVITY_FEATURES = {
    "undergraduate": "is_undergraduate",
    "graduate": "is_graduate",
    "parent": "is_parent",
    "affiliated": "is_affiliated",
    "has_class": "class_year IS NOT NULL",
    "still_student": "class_year > as_of_fy",
    "years_out": "least(greatest(as_of_fy - class_year, 0), 60)",
    "has_given": "gifts > 0",
    "gift_count": "ln(1 + gifts)",
    "gift_total": "ln(1 + greatest(giving, 0))",
    "largest_size": "ln(1 + greatest(largest_gift, 0))",
    "typical_size": "mean_log_gift",
    "gave_leadership": "has_leadership_gift",
    "gave_this_year": "getbit(habit, 0)",
    "gave_year_before": "getbit(habit, 1)",
    "habit_years": "bit_count(habit)",
    "years_lapsed": "ln(1 + years_since_gift)",
    "contact_count": "ln(1 + contacts)",
    "recent_contact_count": "ln(1 + recent_contacts)",
    "visit_count": "ln(1 + visits)",
    "recent_visit_count": "ln(1 + recent_visits)",
    "declined": "has_declined",
    "gives_elsewhere": "outside_gifts > 0",
    "outside_count": "ln(1 + outside_gifts)",
    "outside_largest_size": "ln(1 + greatest(largest_outside_gift, 0))",
    "outside_typical_size": "mean_log_outside_gift",
}
RATING_FEATURES = {
    "is_rated": "rating IS NOT NULL",
    "rating_size": "ln(rating / 50000)",
}


def summarize_activity_as_of(
    sources: Sources, fiscal_years: Sequence[int], all_activity: bool = False
) -> DataFrame:
    """Return one row per eligible person and year in ``fiscal_years``, with activity to that year.

    External gifts are dated by calendar year, so only earlier years are included to avoid leakage.
    Undated activity is excluded. Models that do not forecast can set ``all_activity``, which counts
    later activity in the as-of year and includes undated activity as not recent.
    """

    def explode_years(df: DataFrame) -> DataFrame:
        return df.withColumn(AS_OF_FY, explode(lit(list(fiscal_years))))

    def filter_as_of(df: DataFrame, year: Column) -> DataFrame:
        age = col(AS_OF_FY) - year
        included = (
            explode_years(df) if all_activity else explode_years(df).filter(age >= 0)
        )
        return included.withColumn("age", when(age < 0, 0).otherwise(age))

    def mean_log(amount_col: str) -> Column:
        return avg(ln(amount_col).cast("decimal(6,3)"))

    constituent_type = col("constituent_type")
    age = col("age")
    visit = is_visit()
    fiscal_year = col("fiscal_year").cast("long")
    is_recent = age < RECENT_YEARS
    people = (
        eligible(sources.constituent)
        .groupBy(CONSTITUENT_ID)
        .agg(
            F.max(constituent_type == "Alumni UG").alias("is_undergraduate"),
            F.max(constituent_type == "Alumni Grad").alias("is_graduate"),
            F.max(constituent_type == "Parent").alias("is_parent"),
            F.max("affiliation_flag").alias("is_affiliated"),
            _max_in_range("class_year", 1900, 2100).alias("class_year"),
            F.max(
                when(col("research_rating_amt") > 0, col("research_rating_amt"))
            ).alias("rating"),
        )
    )
    age_bit = call_function("shiftleft", lit(1), age.cast("int"))
    gifts = (
        filter_as_of(sources.gift.filter(is_hard_credit()), fiscal_year)
        .groupBy(CONSTITUENT_ID, AS_OF_FY)
        .agg(
            count("*").alias("gifts"),
            F.sum("gift_amount").alias("giving"),
            F.max("gift_amount").alias("largest_gift"),
            mean_log("gift_amount").alias("mean_log_gift"),
            F.max(has_level(MAJOR)).alias("has_major_gift"),
            F.max(has_level(LEADERSHIP)).alias("has_leadership_gift"),
            bit_or(when(age < LOOKBACK_YEARS, age_bit)).alias("habit"),
            F.min(age).alias("years_since_gift"),
        )
    )
    contacts = (
        filter_as_of(sources.engagement, fiscal_year)
        .groupBy(CONSTITUENT_ID, AS_OF_FY)
        .agg(
            count("*").alias("contacts"),
            count_if(is_recent).alias("recent_contacts"),
            count_if(visit).alias("visits"),
            count_if(visit & is_recent).alias("recent_visits"),
            F.max(is_declined()).alias("has_declined"),
        )
    )
    external_gifts = (
        filter_as_of(sources.external_giving, col("gift_year").cast("long") + 1)
        .groupBy(CONSTITUENT_ID, AS_OF_FY)
        .agg(
            count("*").alias("outside_gifts"),
            F.max("high_gift_amount").alias("largest_outside_gift"),
            mean_log("high_gift_amount").alias("mean_log_outside_gift"),
        )
    )
    summary = explode_years(people)
    for activity in (gifts, contacts, external_gifts):
        summary = summary.join(activity, [CONSTITUENT_ID, AS_OF_FY], "left")
    return summary


def with_features(
    summary: DataFrame, features: dict[str, str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and each feature as a double, with null features set to 0."""
    feature_exprs = (
        f"coalesce(double({sql}), 0D) AS {name}" for name, sql in features.items()
    )
    return summary.selectExpr(*passthrough_cols, *feature_exprs)


def _max_in_range(column: str, lower: int, upper: int) -> Column:
    return F.max(when(col(column).between(lower, upper), col(column)))
