"""Person-level model with exactly one row per person, so duplicates do not affect ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from almoner.codes import GRADES, CONSTITUENT_ID
from almoner.functions.numbers import money_sum, money_sum_or_zero
from almoner.functions.predicates import is_unmanaged
from almoner.model.scoring import (
    AFFINITY,
    COMBINED,
    PROPENSITY,
    contact_points,
    eligible,
    giving_points,
    propensity_points,
    record_points,
    total,
    with_combined_score,
    with_summaries,
)
from almoner.model.summaries import summarize
from almoner.model.unified import ASSIGNMENT_COLUMNS, GRADE
from almoner.operators.ranking import rank_rows, tile_label, tile_of
from almoner.rules import DEFAULT_RULES, HIGH_CAPACITY, ScoringRules
from almoner.sources.readers import Sources

SCORE_COLUMNS = (CONSTITUENT_ID, AFFINITY, PROPENSITY, COMBINED)
RANK_COLUMNS = ("score_rank", "decile", GRADE)
PERSON_MODEL_COLUMNS = (
    *SCORE_COLUMNS,
    "research_rating_amt",
    "lifetime_giving",
    *RANK_COLUMNS,
    *ASSIGNMENT_COLUMNS,
)


def get_eligible_people(
    constituent: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per eligible id, with the maximum rating and points across its records."""
    return (
        eligible(constituent)
        .groupBy(CONSTITUENT_ID)
        .agg(
            F.max(total(record_points(rules))).alias("record_points"),
            F.max("research_rating_amt").alias("research_rating_amt"),
        )
    )


def with_person_scores(score_inputs: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add the three scores to ``get_eligible_people`` rows already joined to their summaries."""
    affinity = col("record_points") + total(giving_points(rules), contact_points(rules))
    totals = {AFFINITY: affinity, PROPENSITY: total(propensity_points(rules))}
    return with_combined_score(score_inputs.withColumns(totals))


def get_latest_assignments(prospect_assignment: DataFrame) -> DataFrame:
    """Return the latest assignment for each id, regardless of status."""
    sort_columns = (
        "assignment_date",
        "created_at",
        "assignment_id",
        "status",
        "stage",
        "assigned_to",
    )
    return (
        prospect_assignment.groupBy(CONSTITUENT_ID)
        .agg(F.max(struct(*sort_columns)).alias("newest"))
        .select(CONSTITUENT_ID, "newest.assigned_to", "newest.status", "newest.stage")
        .toDF(CONSTITUENT_ID, *ASSIGNMENT_COLUMNS)
    )


def compute_person_scores(
    sources: Sources, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible person's summaries, scores and latest assignment, without ranking."""
    person_details = (
        *summarize(sources, rules),
        get_latest_assignments(sources.prospect_assignment),
    )
    score_inputs = with_summaries(
        get_eligible_people(sources.constituent, rules), person_details
    )
    return with_person_scores(score_inputs, rules).fillna(0, "lifetime_giving")


def rank_people(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a rank, decile and grade by descending score and then id, and select ``columns``."""
    passthrough_columns = [name for name in columns if name not in RANK_COLUMNS]
    ranking = rank_rows(
        scored, [desc(COMBINED), CONSTITUENT_ID], "score_rank", passthrough_columns
    )
    rank = col("score_rank")
    tile_exprs = {
        "decile": tile_of(rank, ranking.total, 10),
        GRADE: tile_label(rank, ranking.total, GRADES),
    }
    return ranking.rows.withColumns(tile_exprs).select(*columns)


def person_prospect_model(
    sources: Sources,
    rules: ScoringRules = DEFAULT_RULES,
    columns: Sequence[str] = PERSON_MODEL_COLUMNS,
) -> DataFrame:
    """Return one ranked and graded row per eligible person, with the requested ``columns``."""
    return rank_people(compute_person_scores(sources, rules), columns)


def affinity_propensity_matrix(
    people: DataFrame, capacity_threshold: int = HIGH_CAPACITY
) -> DataFrame:
    """Aggregate people, giving and unmanaged rated capacity by affinity and propensity score."""
    unmanaged_rating = when(is_unmanaged(), col("research_rating_amt"))
    return people.groupBy(AFFINITY, PROPENSITY).agg(
        count("*").alias("people"),
        count_if(col("lifetime_giving") > 0).alias("donors"),
        count_if(is_unmanaged()).alias("unmanaged"),
        count_if(unmanaged_rating >= capacity_threshold).alias(
            "unmanaged_high_capacity"
        ),
        money_sum_or_zero(unmanaged_rating).alias("unmanaged_capacity"),
        money_sum("lifetime_giving").alias("lifetime_giving"),
    )
