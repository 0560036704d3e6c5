"""Point-in-time scores for past fiscal years, and a backtest against subsequent giving.

Rescoring each year separately would scan all activity once per year. Instead, each person's
activity is aggregated once into a timeline: the first year of each event type, and the year
bitmasks used by the sliding windows. The summary columns for any year are derived from that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lag,
    when,
)

from almoner.codes import ANNUAL, LEADERSHIP, MAJOR, CONSTITUENT_ID
from almoner.functions.numbers import SCORE, flag, money_sum_or_zero, safe_divide
from almoner.functions.predicates import (
    has_level,
    is_declined,
    is_hard_credit,
    is_higher_ed,
    is_visit,
)
from almoner.functions.years import year_bit, mask_years_to_window
from almoner.model.people import get_eligible_people, rank_people, with_person_scores
from almoner.model.scoring import (
    AFFINITY,
    COMBINED,
    PROPENSITY,
    SCORE_INPUT_COLUMNS,
    with_summaries,
)
from almoner.model.summaries import external_rollup, giving_rollup
from almoner.operators.stacking import union_by_name
from almoner.rules import CURRENT_FISCAL_YEAR, DEFAULT_RULES, ScoringRules, Years
from almoner.sources.readers import Sources

HISTORY_YEARS = Years(2012, CURRENT_FISCAL_YEAR)
SNAPSHOT_COLUMNS = (CONSTITUENT_ID, "as_of_fy", AFFINITY, PROPENSITY, COMBINED)

# Summary flags that never reset once set. The timeline stores the first year each was set.
_STICKY_FLAGS = (
    "has_major_gift",
    "has_leadership_gift",
    "has_annual_gift",
    "has_visit",
    "has_declined",
    "has_nonprofit_affiliation",
)
# Summary values that vary by year. The timeline stores each as an array with one entry per year.
_YEARLY_VALUES = (
    "largest_ext_gift",
    "total_ext_gifts",
    "higher_ed_gift_count",
    "total_orgs_supported",
)


def scores_as_of(
    sources: Sources, years: Years = HISTORY_YEARS, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score each eligible person as of each year in ``years``, using activity up to that year.

    The windows in ``rules`` slide with the as-of year. Activity with a null year is ignored.
    Eligibility, type and affiliation use current rather than historical values.
    """
    windows = (
        rules.recent_giving_years,
        rules.consistency_years,
        rules.recent_visit_years,
    )
    span = Years(
        min(window.first for window in windows) + years.first - rules.scoring_year,
        max(window.last for window in windows) + years.last - rules.scoring_year,
    )
    timelines = (
        _build_gift_timeline(
            sources.gift.filter(col("fiscal_year") <= years.last), span
        ),
        _build_contact_timeline(
            sources.engagement.filter(col("fiscal_year") <= years.last), span
        ),
        *_build_external_timelines(sources.external_giving, years),
    )
    people = with_summaries(get_eligible_people(sources.constituent, rules), timelines)
    summary_exprs = _summary_as_of(col("as_of_fy"), years, span, rules)
    score_inputs = people.withColumn("as_of_fy", years.each()).withColumns(
        summary_exprs
    )
    for rollup in (giving_rollup(rules), external_rollup(rules)):
        score_inputs = rollup.only(SCORE_INPUT_COLUMNS - summary_exprs.keys()).finish(
            score_inputs
        )
    return with_person_scores(score_inputs, rules).select(*SNAPSHOT_COLUMNS)


def with_score_change(snapshots: DataFrame) -> DataFrame:
    """Add the year-over-year change in combined score, or null if the prior year is missing."""
    person_window = Window.partitionBy(CONSTITUENT_ID).orderBy("as_of_fy")
    has_prior_year = lag("as_of_fy").over(person_window) == col("as_of_fy") - 1
    change = col(COMBINED) - lag(COMBINED).over(person_window)
    return snapshots.withColumn(
        "score_change", when(has_prior_year, change).cast(SCORE)
    )


def score_backtest(
    sources: Sources, rules: ScoringRules = DEFAULT_RULES, horizon: int = 2
) -> DataFrame:
    """Summarize giving in the ``horizon`` years after the scoring year, by as-of score decile.

    ``lift`` is the decile's donor rate divided by the overall donor rate.
    """
    as_of = rules.scoring_year
    scores = scores_as_of(sources, Years(as_of, as_of), rules)
    outcomes = (
        sources.gift.filter(
            is_hard_credit() & Years(as_of + 1, as_of + horizon).contains()
        )
        .groupBy(CONSTITUENT_ID)
        .agg(
            F.max(flag(has_level(MAJOR))).alias("gave_major"),
            F.sum("gift_amount").alias("gave"),
        )
    )
    ranked = rank_people(
        scores.join(outcomes, CONSTITUENT_ID, "left"),
        ["decile", COMBINED, "gave_major", "gave"],
    )
    deciles = ranked.groupBy("decile").agg(
        count("*").alias("people"),
        F.min(COMBINED).alias("min_score"),
        F.max(COMBINED).alias("max_score"),
        count("gave_major").alias("donors"),
        count_if(col("gave_major") == 1).alias("major_donors"),
        money_sum_or_zero("gave").alias("later_giving"),
    )
    all_deciles = Window.partitionBy()
    overall_rate = safe_divide(
        F.sum("donors").over(all_deciles), F.sum("people").over(all_deciles)
    )
    lift = safe_divide(safe_divide(col("donors"), col("people")), overall_rate)
    return deciles.withColumn("lift", lift).orderBy("decile")


def _first_year(condition: Column, year_column: str = "fiscal_year") -> Column:
    return F.min(when(condition, col(year_column)))


def _build_gift_timeline(gift: DataFrame, span: Years) -> DataFrame:
    return (
        gift.filter(is_hard_credit())
        .groupBy(CONSTITUENT_ID)
        .agg(
            _first_year(has_level(MAJOR)).alias("has_major_gift_since"),
            _first_year(has_level(LEADERSHIP)).alias("has_leadership_gift_since"),
            _first_year(has_level(ANNUAL)).alias("has_annual_gift_since"),
            bit_or(year_bit(span)).alias("gift_years"),
        )
    )


def _build_contact_timeline(engagement: DataFrame, span: Years) -> DataFrame:
    return (
        engagement.filter(is_visit() | is_declined())
        .groupBy(CONSTITUENT_ID)
        .agg(
            _first_year(is_visit()).alias("has_visit_since"),
            _first_year(is_declined()).alias("has_declined_since"),
            bit_or(when(is_visit(), year_bit(span))).alias("visit_years"),
        )
    )


def _build_external_timelines(
    external: DataFrame, years: Years
) -> tuple[DataFrame, DataFrame]:
    """Return running maxima and running distinct counts, counting each value from its first year."""
    external = external.filter(col("gift_year") <= years.last)

    def running_max(column: str) -> Column:
        year, value = col("gift_year"), col(column)
        return array(*(F.max(when(year <= as_of, value)) for as_of in years))

    def running_count(first_year_column: str) -> Column:
        first_year = col(first_year_column)
        return array(*(count_if(first_year <= as_of) for as_of in years))

    maxima = external.groupBy(CONSTITUENT_ID).agg(
        running_max("high_gift_amount").alias("largest_ext_gift_by_year"),
        running_max("gift_year").alias("latest_ext_gift_by_year"),
        _first_year(col("is_nonprofit"), "gift_year").alias(
            "has_nonprofit_affiliation_since"
        ),
    )
    gifts = external.groupBy(CONSTITUENT_ID, "ext_gift_id").agg(
        F.min("gift_year").alias("gift_since"),
        _first_year(is_higher_ed(), "gift_year").alias("higher_ed_since"),
    )
    organizations = (
        external.filter(isnotnull("organization_name"))
        .groupBy(CONSTITUENT_ID, "organization_name")
        .agg(F.min("gift_year").alias("organization_since"))
    )
    counts = (
        union_by_name([gifts, organizations])
        .groupBy(CONSTITUENT_ID)
        .agg(
            running_count("gift_since").alias("total_ext_gifts_by_year"),
            running_count("higher_ed_since").alias("higher_ed_gift_count_by_year"),
            running_count("organization_since").alias("total_orgs_supported_by_year"),
        )
    )
    return maxima, counts


def _summary_as_of(
    as_of: Column, years: Years, span: Years, rules: ScoringRules
) -> dict[str, Column]:
    """Build expressions that derive the score inputs from a timeline for the ``as_of`` year."""
    year_offset = as_of - rules.scoring_year

    def get_value_as_of(name: str) -> Column:
        return get(f"{name}_by_year", as_of - years.first)

    def mask_to_window(bitmask_column: str, window: Years) -> Column:
        capped_window = Years(window.first, min(window.last, rules.scoring_year))
        return mask_years_to_window(bitmask_column, span, capped_window, year_offset)

    return {
        **{name: flag(col(f"{name}_since") <= as_of) for name in _STICKY_FLAGS},
        **{name: get_value_as_of(name) for name in _YEARLY_VALUES},
        "recent_ext_giver_flag": flag(
            get_value_as_of("latest_ext_gift")
            >= rules.recent_external_from + year_offset
        ),
        "campaign_year_set": mask_to_window("gift_years", rules.consistency_years),
        "recent_giver_flag": flag(
            mask_to_window("gift_years", rules.recent_giving_years) != 0
        ),
        "recent_visit_flag": flag(
            mask_to_window("visit_years", rules.recent_visit_years) != 0
        ),
    }
