"""Compute the two scores: affinity to the institution and propensity to give.

Each score is the sum of named components derived from a person's record and summaries. If a
summary is missing, the components that depend on it default to 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from almoner.codes import CONSTITUENT_ID
from almoner.functions.evaluation import Built, built_once
from almoner.functions.numbers import SCORE, flag, tier_points
from almoner.functions.predicates import is_eligible
from almoner.model.summaries import engagement_rollup, external_rollup, giving_rollup
from almoner.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.session import run_concurrently

AFFINITY = "total_affinity_score"
PROPENSITY = "total_propensity_score"
COMBINED = "combined_score"

AFFINITY_COMPONENTS = (
    "amount_score",
    "consistency_score",
    "constituent_score",
    "recency_score",
    "visit_score",
    "recent_visit_score",
    "affiliation_score",
    "declined_opp_penalty",
)
PROPENSITY_COMPONENTS = (
    "ext_amount_score",
    "ext_recency_score",
    "ext_spread_score",
    "ext_frequency_score",
    "nonprofit_affiliation_score",
    "higher_ed_bonus_score",
)
AFFINITY_COLUMNS = (
    CONSTITUENT_ID,
    "full_name",
    "constituent_type",
    "research_rating",
    "research_rating_amt",
    *AFFINITY_COMPONENTS,
    AFFINITY,
)
PROPENSITY_COLUMNS = (CONSTITUENT_ID, "full_name", *PROPENSITY_COMPONENTS, PROPENSITY)

# The summary columns that the scores depend on, directly or transitively.
SCORE_INPUT_COLUMNS = frozenset(
    {
        "has_major_gift",
        "has_leadership_gift",
        "has_annual_gift",
        "recent_giver_flag",
        "campaign_year_set",
        "consistency_score",
        "has_visit",
        "recent_visit_flag",
        "has_declined",
        "most_recent_ext_gift_year",
        "largest_ext_gift",
        "has_nonprofit_affiliation",
        "total_ext_gifts",
        "total_orgs_supported",
        "higher_ed_gift_count",
        "broad_giving_flag",
        "high_frequency_flag",
        "recent_ext_giver_flag",
    }
)


@built_once
def record_points(rules: ScoringRules) -> Mapping[str, Column]:
    """Return the affinity components for constituent type and affiliation."""
    constituent_type = col("constituent_type")
    type_cases = [
        when(constituent_type == name, points) for name, points in rules.type_points
    ]
    return {
        "constituent_score": coalesce(*type_cases, lit(0)),
        "affiliation_score": flag(col("affiliation_flag")),
    }


@built_once
def giving_points(rules: ScoringRules) -> Mapping[str, Column]:
    """Return the affinity components for highest lifetime gift level, consistency and recency."""
    points_by_flag = {
        "has_major_gift": rules.major_points,
        "has_leadership_gift": rules.leadership_points,
        "has_annual_gift": rules.annual_points,
    }
    level_cases = [
        when(col(column) == 1, points) for column, points in points_by_flag.items()
    ]
    return {
        "amount_score": coalesce(*level_cases, lit(0)),
        "consistency_score": zeroifnull("consistency_score"),
        "recency_score": zeroifnull("recent_giver_flag"),
    }


@built_once
def contact_points(rules: ScoringRules) -> Mapping[str, Column]:
    """Return the affinity components for contacts.

    A recent visit counts toward both visit components. The decline penalty applies at most once.
    """
    return {
        "visit_score": zeroifnull("has_visit"),
        "recent_visit_score": zeroifnull("recent_visit_flag"),
        "declined_opp_penalty": zeroifnull("has_declined") * rules.declined_points,
    }


@built_once
def propensity_points(rules: ScoringRules) -> Mapping[str, Column]:
    """Return the propensity components, which depend only on external giving."""
    largest_gift = col("largest_ext_gift")
    return {
        "ext_amount_score": tier_points(largest_gift, rules.external_amount_tiers),
        "ext_recency_score": zeroifnull("recent_ext_giver_flag"),
        "ext_spread_score": zeroifnull("broad_giving_flag"),
        "ext_frequency_score": zeroifnull("high_frequency_flag"),
        "nonprofit_affiliation_score": zeroifnull("has_nonprofit_affiliation"),
        "higher_ed_bonus_score": higher_ed_bonus(rules, largest_gift),
    }


def higher_ed_bonus(rules: ScoringRules, largest_gift: Column) -> Column:
    """Return the large-gift bonus, falling back to the bonus for higher-education gift count.

    Despite the name, the model passes the largest gift of *any* category.
    """
    count_bonus = tier_points(col("higher_ed_gift_count"), rules.higher_ed_count_bonus)
    return tier_points(largest_gift, rules.large_gift_bonus, otherwise=count_bonus)


def total(*components: Mapping[str, Column]) -> Column:
    return reduce(add, (points for group in components for points in group.values()))


def eligible(constituent: DataFrame) -> DataFrame:
    """Filter to eligible records. A null flag excludes the record, and duplicates are retained."""
    return constituent.filter(is_eligible())


def get_eligible_ids(constituent: DataFrame) -> DataFrame:
    """Return the distinct ids with at least one eligible record."""
    return eligible(constituent).select(CONSTITUENT_ID).distinct()


def find_hot_ids_while_building(
    people: DataFrame, build_plans: Callable[[], Built]
) -> tuple[HotKeys, Built]:
    """Find hot keys in ``people`` while running ``build_plans`` concurrently; return both results."""
    return tuple(
        run_concurrently(
            people.sparkSession,
            lambda: find_hot_keys(people, [CONSTITUENT_ID]),
            build_plans,
        )
    )


def with_summaries(
    people: DataFrame, summaries: Iterable[DataFrame], hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Join per-person summaries. They are already partitioned by id, so only ``people`` is shuffled."""
    for summary in summaries:
        people = salted_join(people, summary, [CONSTITUENT_ID], hot_left=hot_keys)
    return people


def with_affinity(people: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add the affinity components and their total to records joined to their summaries."""
    points = {**record_points(rules), **giving_points(rules), **contact_points(rules)}
    return people.withColumns({**points, AFFINITY: total(points)})


def with_propensity(people: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add the propensity components and their total to rows joined to the external summary."""
    points = propensity_points(rules)
    return people.withColumns({**points, PROPENSITY: total(points)})


def with_combined_score(scored: DataFrame) -> DataFrame:
    """Add the unweighted mean of the two totals. Their scales differ and are not normalized."""
    mean = (col(AFFINITY) + col(PROPENSITY)) * Decimal("0.5")
    return scored.withColumn(COMBINED, mean.cast(SCORE))


def affinity_score(
    constituent: DataFrame,
    gift: DataFrame,
    engagement: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each eligible record's affinity score (-2 to 12 under the default rules)."""
    people = eligible(constituent)
    hot_keys, summaries = find_hot_ids_while_building(
        people,
        lambda: [
            giving_rollup(rules).over(gift),
            engagement_rollup(rules).over(engagement),
        ],
    )
    score_inputs = with_summaries(people, summaries, hot_keys)
    return with_affinity(score_inputs, rules).select(*AFFINITY_COLUMNS)


def propensity_score(
    constituent: DataFrame,
    external_giving: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each eligible record's propensity score (0 to 8 under the default rules)."""
    people = eligible(constituent)
    hot_keys, summary = find_hot_ids_while_building(
        people, lambda: external_rollup(rules).over(external_giving)
    )
    score_inputs = with_summaries(people, [summary], hot_keys)
    return with_propensity(score_inputs, rules).select(*PROPENSITY_COLUMNS)
