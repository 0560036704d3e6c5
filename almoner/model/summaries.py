"""Aggregate each activity type (gifts, contacts and external giving) to one row per person.

Counts use distinct ids, while sums and means use all rows, so a duplicated gift row is counted
once but summed twice. Ineligible people and ids missing from the constituent table are included.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, isnotnull, lit, when

from almoner.codes import ANNUAL, LEADERSHIP, MAJOR, CONSTITUENT_ID
from almoner.functions.evaluation import built_once
from almoner.functions.numbers import (
    MONEY_MEAN,
    flag,
    money_sum,
    divide_and_round,
    tier_points,
)
from almoner.functions.predicates import (
    has_level,
    is_declined,
    is_hard_credit,
    is_higher_ed,
    is_visit,
)
from almoner.functions.years import year_bit
from almoner.operators.rollup import Measure, Rollup
from almoner.rules import DEFAULT_RULES, ScoringRules, Years
from almoner.sources.readers import Sources

GIVING_INPUT = (
    "gift_id",
    CONSTITUENT_ID,
    "fiscal_year",
    "gift_amount",
    "gift_level",
    "is_hard_credit",
)
GIVING_COLUMNS = (
    CONSTITUENT_ID,
    "total_gift_count",
    "giving_years",
    "lifetime_giving",
    "largest_gift",
    "avg_gift",
    "first_giving_fy",
    "most_recent_fy",
    "has_major_gift",
    "has_leadership_gift",
    "has_annual_gift",
    "recent_giver_flag",
    "campaign_giving_years",
    "consistency_score",
)
ENGAGEMENT_COLUMNS = (
    CONSTITUENT_ID,
    "total_engagements",
    "total_visits",
    "recent_visit_flag",
    "most_recent_engagement_fy",
    "engagement_years",
)
EXTERNAL_COLUMNS = (
    CONSTITUENT_ID,
    "total_ext_gifts",
    "total_orgs_supported",
    "most_recent_ext_gift_year",
    "total_ext_giving_high",
    "largest_ext_gift",
    "higher_ed_gift_count",
    "has_nonprofit_affiliation",
    "broad_giving_flag",
    "high_frequency_flag",
    "recent_ext_giver_flag",
)

# Distinct years in this range are counted with a bitmask; other years fall back to a slower
# distinct count. The range affects performance only, not results.
TYPICAL_YEARS = Years(1980, 2042)


class Summaries(NamedTuple):
    """The three summaries, including intermediate columns used only for scoring."""

    giving: DataFrame
    engagement: DataFrame
    external: DataFrame


@built_once
def giving_rollup(rules: ScoringRules = DEFAULT_RULES) -> Rollup:
    """Define the per-donor aggregation of hard-credit gifts."""
    amount = col("gift_amount")
    year = col("fiscal_year")
    campaign_year_count = bit_count("campaign_year_set")
    return Rollup(
        key=CONSTITUENT_ID,
        row_id="gift_id",
        where=is_hard_credit(),
        measures={
            "lifetime_giving": Measure(money_sum, amount),
            "amounts": Measure(F.sum, flag(isnotnull(amount))),
            "largest_gift": Measure(F.max, amount),
            "first_giving_fy": Measure(F.min, year),
            "most_recent_fy": Measure(F.max, year),
            "has_major_gift": Measure(F.max, flag(has_level(MAJOR))),
            "has_leadership_gift": Measure(F.max, flag(has_level(LEADERSHIP))),
            "has_annual_gift": Measure(F.max, flag(has_level(ANNUAL))),
            "recent_giver_flag": Measure(
                F.max, flag(rules.recent_giving_years.contains())
            ),
            "campaign_year_set": Measure(bit_or, year_bit(rules.consistency_years)),
            "usual_gift_years": Measure(bit_or, year_bit(TYPICAL_YEARS)),
        },
        id_counts={"total_gift_count": lit(True)},
        value_counts={"other_gift_years": when(~TYPICAL_YEARS.contains(), year)},
        derived={
            "giving_years": bit_count("usual_gift_years") + col("other_gift_years"),
            "avg_gift": divide_and_round(
                col("lifetime_giving"), col("amounts"), MONEY_MEAN
            ),
            "campaign_giving_years": campaign_year_count.cast("long"),
            "consistency_score": tier_points(
                campaign_year_count, rules.consistency_tiers
            ),
        },
    )


@built_once
def engagement_rollup(rules: ScoringRules = DEFAULT_RULES) -> Rollup:
    """Define the per-person aggregation of contacts. Declined opportunities count as contacts."""
    year, visit = col("fiscal_year"), is_visit()
    return Rollup(
        key=CONSTITUENT_ID,
        row_id="engagement_id",
        measures={
            "has_visit": Measure(F.max, flag(visit)),
            "recent_visit_flag": Measure(
                F.max, flag(visit & rules.recent_visit_years.contains())
            ),
            "has_declined": Measure(F.max, flag(is_declined())),
            "most_recent_engagement_fy": Measure(F.max, year),
            "usual_contact_years": Measure(bit_or, year_bit(TYPICAL_YEARS)),
        },
        id_counts={"total_engagements": lit(True), "total_visits": visit},
        value_counts={"other_contact_years": when(~TYPICAL_YEARS.contains(), year)},
        derived={
            "engagement_years": bit_count("usual_contact_years")
            + col("other_contact_years")
        },
    )


@built_once
def external_rollup(rules: ScoringRules = DEFAULT_RULES) -> Rollup:
    """Define the per-person aggregation of external gifts, using each gift's upper-bound amount."""
    amount = col("high_gift_amount")
    org_count = col("total_orgs_supported")
    latest_year = col("most_recent_ext_gift_year")
    return Rollup(
        key=CONSTITUENT_ID,
        row_id="ext_gift_id",
        measures={
            "most_recent_ext_gift_year": Measure(F.max, col("gift_year")),
            "total_ext_giving_high": Measure(money_sum, amount),
            "largest_ext_gift": Measure(F.max, amount),
            "has_nonprofit_affiliation": Measure(F.max, flag(col("is_nonprofit"))),
        },
        id_counts={
            "total_ext_gifts": lit(True),
            "higher_ed_gift_count": is_higher_ed(),
        },
        value_counts={"total_orgs_supported": col("organization_name")},
        derived={
            "broad_giving_flag": flag(org_count >= rules.broad_giving_organizations),
            "high_frequency_flag": flag(
                col("total_ext_gifts") >= rules.frequent_giving_gifts
            ),
            "recent_ext_giver_flag": flag(latest_year >= rules.recent_external_from),
        },
    )


def giving_summary(gift: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Summarize each donor's totals, gift levels, recency and consistency."""
    return giving_rollup(rules).over(gift).select(*GIVING_COLUMNS)


def engagement_summary(
    engagement: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the count and recency of each person's contacts and visits."""
    return engagement_rollup(rules).over(engagement).select(*ENGAGEMENT_COLUMNS)


def external_giving_summary(
    external_giving: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the amount, breadth, frequency and recency of each person's external giving."""
    return external_rollup(rules).over(external_giving).select(*EXTERNAL_COLUMNS)


def summarize(sources: Sources, rules: ScoringRules = DEFAULT_RULES) -> Summaries:
    return Summaries(
        giving_rollup(rules).over(sources.gift),
        engagement_rollup(rules).over(sources.engagement),
        external_rollup(rules).over(sources.external_giving),
    )
