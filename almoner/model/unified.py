"""The unified reporting table: eligible records with summaries, scores, grade and assignments.

The grain is one row per eligible record and assignment. A constituent with two assignments counts
twice in the quartiles and may get two grades; ``almoner.model.people`` has one row per person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from almoner.codes import CONSTITUENT_ID
from almoner.functions.predicates import is_unmanaged
from almoner.model.grading import GRADE, MODEL_ROWS, Grading
from almoner.model.scoring import (
    AFFINITY,
    COMBINED,
    PROPENSITY,
    eligible,
    find_hot_ids_while_building,
    with_affinity,
    with_combined_score,
    with_propensity,
    with_summaries,
)
from almoner.model.summaries import Summaries, summarize
from almoner.operators.skew import (
    JoinHotKeys,
    HotKeys,
    find_join_hot_keys,
    many_to_many_join,
)
from almoner.operators.stacking import union_by_name
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.session import materialize_as_table, run_concurrently
from almoner.sources.readers import Sources

UNMANAGED_ROWS = "unmanaged_rows"

IDENTITY_COLUMNS = (
    "full_name",
    "first_name",
    "last_name",
    "class_year",
    "degree_type",
    "constituent_type",
    "city",
    "state",
    "research_rating",
    "research_rating_amt",
    "affiliation_flag",
)
ACTIVITY_COLUMNS = (
    "gift_count",
    "giving_years",
    "lifetime_giving",
    "largest_gift",
    "avg_gift",
    "most_recent_fy",
    "campaign_giving_years",
    "has_major_gift",
    "has_leadership_gift",
    "recent_giver",
    "total_visits",
    "total_engagements",
    "recent_visit_flag",
    "most_recent_engagement_fy",
    "ext_gift_count",
    "ext_orgs_count",
    "ext_largest_gift",
    "higher_ed_gift_count",
    "has_nonprofit_affiliation",
    "ext_recent_giver",
)
ASSIGNMENT_COLUMNS = ("assigned_to", "assignment_status", "prospect_stage")
UNIFIED_COLUMNS = (
    CONSTITUENT_ID,
    *IDENTITY_COLUMNS,
    *ACTIVITY_COLUMNS,
    AFFINITY,
    PROPENSITY,
    COMBINED,
    GRADE,
    *ASSIGNMENT_COLUMNS,
    "record_last_updated",
)

# Maps summary and constituent columns to their names in the reporting table.
REPORTING_NAMES = {
    "total_gift_count": "gift_count",
    "recent_giver_flag": "recent_giver",
    "total_ext_gifts": "ext_gift_count",
    "total_orgs_supported": "ext_orgs_count",
    "largest_ext_gift": "ext_largest_gift",
    "recent_ext_giver_flag": "ext_recent_giver",
    "updated_at": "record_last_updated",
}

# Scores have low cardinality, so many grades depend on tie-breaking. These columns make it
# deterministic; all other columns are determined by the ID and the score.
TIEBREAKER_COLUMNS = (
    CONSTITUENT_ID,
    "assignment_id",
    *IDENTITY_COLUMNS,
    *ASSIGNMENT_COLUMNS,
    "record_last_updated",
)


def score_records(
    people: DataFrame, summaries: Summaries, rules: ScoringRules, hot_keys: HotKeys
) -> DataFrame:
    """Add the summaries, all score components and the three scores to each record."""
    features = with_summaries(people, summaries, hot_keys)
    return with_combined_score(with_propensity(with_affinity(features, rules), rules))


def with_assignments(
    people: DataFrame,
    prospect_assignment: DataFrame,
    hot_keys: JoinHotKeys | None = None,
) -> DataFrame:
    """Left join each record to all of its assignments, regardless of status.

    The officer-recorded grade is dropped.
    """
    return many_to_many_join(
        people,
        _select_assignment_columns(prospect_assignment),
        CONSTITUENT_ID,
        hot_keys,
    )


def build_weighted_records(
    sources: Sources,
    rules: ScoringRules = DEFAULT_RULES,
    summaries: Summaries | None = None,
) -> DataFrame:
    """Return one row per scored record, with MODEL_ROWS and UNMANAGED_ROWS counts.

    Reports that need no assignment details can use the counts as weights to avoid the join fan-out.
    """
    people = eligible(sources.constituent)
    hot_keys, summaries = find_hot_ids_while_building(
        people, lambda: summaries or summarize(sources, rules)
    )
    scored = score_records(people, summaries, rules, hot_keys)
    assignment_counts = (
        _select_assignment_columns(sources.prospect_assignment)
        .groupBy(CONSTITUENT_ID)
        .agg(
            count("*").alias(MODEL_ROWS), count_if(is_unmanaged()).alias(UNMANAGED_ROWS)
        )
    )
    weighted = with_summaries(
        _to_reporting_schema(scored), [assignment_counts], hot_keys
    )
    return weighted.fillna(1, [MODEL_ROWS, UNMANAGED_ROWS])


def build_graded_records(
    sources: Sources, columns: Sequence[str], rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Grade the output of ``build_weighted_records`` and select ``columns``.

    A record is expanded into its individual rows, each of weight 1, only if their grades differ.
    """
    input_columns = (
        [*columns, "assignment_status"] if UNMANAGED_ROWS in columns else columns
    )
    records = materialize_records(build_weighted_records(sources, rules), input_columns)
    single_grade_df, *split_grade_dfs = _assign_grades(
        records, sources.prospect_assignment, input_columns
    )
    unit_weights = {MODEL_ROWS: lit(1), UNMANAGED_ROWS: is_unmanaged().cast("long")}
    graded_dfs = [
        single_grade_df,
        *(df.withColumns(unit_weights) for df in split_grade_dfs),
    ]
    return union_by_name(df.select(*columns) for df in graded_dfs)


def unified_prospect_model(
    sources: Sources,
    rules: ScoringRules = DEFAULT_RULES,
    columns: Sequence[str] = UNIFIED_COLUMNS,
) -> DataFrame:
    """Build the graded reporting table, optionally limited to ``columns``.

    The scored records are materialized to shared storage, so request only the columns you need:
    the rest are pruned and never aggregated or written.
    """
    people = eligible(sources.constituent)
    assignments = sources.prospect_assignment
    records, hot_keys = run_concurrently(
        people.sparkSession,
        lambda: materialize_records(build_weighted_records(sources, rules), columns),
        lambda: find_join_hot_keys(people, assignments, CONSTITUENT_ID),
    )
    return build_reporting_table(records, assignments, columns, hot_keys)


def materialize_records(weighted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Write weighted records to shared storage, keeping ``columns`` and the grading inputs."""
    required_columns = {COMBINED, MODEL_ROWS, *_get_tiebreakers(columns), *columns}
    return materialize_as_table(
        weighted.select([c for c in weighted.columns if c in required_columns])
    )


def build_reporting_table(
    records: DataFrame,
    prospect_assignment: DataFrame,
    columns: Sequence[str] = UNIFIED_COLUMNS,
    hot_keys: JoinHotKeys | None = None,
) -> DataFrame:
    """Grade the output of ``materialize_records`` and join it to the assignments."""
    single_grade_df, *split_grade_dfs = _assign_grades(
        records, prospect_assignment, columns
    )
    joined_df = with_assignments(single_grade_df, prospect_assignment, hot_keys)
    return union_by_name(df.select(*columns) for df in [joined_df, *split_grade_dfs])


SCORE_GRADE_COLUMNS = (CONSTITUENT_ID, COMBINED, GRADE)


def get_best_score_and_grade(unified: DataFrame) -> DataFrame:
    """Return each constituent's highest score and best grade in the reporting table."""
    return unified.groupBy(CONSTITUENT_ID).agg(
        F.max(COMBINED).alias(COMBINED), F.min(GRADE).alias(GRADE)
    )


def _assign_grades(
    records: DataFrame, prospect_assignment: DataFrame, columns: Sequence[str]
) -> list[DataFrame]:
    """Return the single-grade records, followed by the expanded rows of any that span grades."""
    grading = Grading(records)
    single_grade_df = records.filter(~grading.is_split()).withColumn(
        GRADE, grading.grade()
    )
    if not grading.splits_an_id:
        return [single_grade_df]
    split_grade_df = with_assignments(
        records.filter(grading.is_split()), prospect_assignment
    )
    return [
        single_grade_df,
        grading.with_split_grades(split_grade_df, _get_tiebreakers(columns)),
    ]


def _get_tiebreakers(columns: Sequence[str]) -> Sequence[str]:
    """Return tiebreakers up to the last one in ``columns``; later ones cannot affect the output."""
    last_index = max(
        (i for i, name in enumerate(TIEBREAKER_COLUMNS) if name in columns), default=0
    )
    return TIEBREAKER_COLUMNS[: last_index + 1]


def _select_assignment_columns(prospect_assignment: DataFrame) -> DataFrame:
    selected = prospect_assignment.select(
        CONSTITUENT_ID, "assignment_id", "assigned_to", "status", "stage"
    )
    return selected.toDF(CONSTITUENT_ID, "assignment_id", *ASSIGNMENT_COLUMNS)


def _to_reporting_schema(scored: DataFrame) -> DataFrame:
    """Apply the reporting column names and fill null activity values, including years, with 0."""
    return scored.withColumnsRenamed(REPORTING_NAMES).fillna(0, list(ACTIVITY_COLUMNS))
