"""Officer portfolios, overdue visits and allocation of unassigned prospects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
)

from almoner.codes import GRADES, CONSTITUENT_ID, STAGES
from almoner.functions.numbers import money_sum_or_zero
from almoner.functions.predicates import is_active, is_unmanaged, is_visit
from almoner.model.scoring import COMBINED, get_eligible_ids
from almoner.model.unified import ASSIGNMENT_COLUMNS, GRADE
from almoner.operators.ranking import rank_rows
from almoner.rules import CURRENT_FISCAL_YEAR
from almoner.session import map_concurrently

# The columns that each function reads from the unified table, or from the person model.
BY_STATE_INPUT = (
    CONSTITUENT_ID,
    "state",
    COMBINED,
    GRADE,
    "lifetime_giving",
    "assignment_status",
)
PORTFOLIO_INPUT = (
    CONSTITUENT_ID,
    GRADE,
    "research_rating_amt",
    "lifetime_giving",
    "recent_visit_flag",
    *ASSIGNMENT_COLUMNS,
)
ALLOCATION_INPUT = (
    CONSTITUENT_ID,
    "score_rank",
    GRADE,
    "assigned_to",
    "assignment_status",
)

YEAR_END = date(CURRENT_FISCAL_YEAR, 6, 30)


def top_prospects_by_state(unified: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top unmanaged prospects per state (including null), keeping their model grades."""
    # Spark applies the limit within each task before the shuffle, so a large state stays cheap.
    rank = row_number().over(
        Window.partitionBy("state").orderBy(desc(COMBINED), CONSTITUENT_ID)
    )
    return (
        unified.filter(is_unmanaged())
        .groupBy("state", CONSTITUENT_ID, "lifetime_giving")
        .agg(F.max(COMBINED).alias(COMBINED), F.min(GRADE).alias(GRADE))
        .select(
            "state",
            rank.alias("state_rank"),
            CONSTITUENT_ID,
            COMBINED,
            GRADE,
            "lifetime_giving",
        )
        .filter(col("state_rank") <= limit)
    )


def officer_portfolios(unified: DataFrame) -> DataFrame:
    """Summarize each officer's active portfolio by size, grade, visits, stage and capacity.

    A person counts once per officer, but may count under several stages.
    """
    flags = {
        "grade_a_prospects": col(GRADE) == GRADES[0],
        "recently_visited": col("recent_visit_flag") == 1,
        **{f"in_{stage.lower()}": col("prospect_stage") == stage for stage in STAGES},
    }
    prospects = (
        unified.filter(is_active("assignment_status"))
        .groupBy("assigned_to", CONSTITUENT_ID, "lifetime_giving")
        .agg(
            *(bool_or(flag).alias(name) for name, flag in flags.items()),
            F.max("research_rating_amt").alias("rating"),
        )
    )
    return prospects.groupBy("assigned_to").agg(
        count("*").alias("prospects"),
        *(count_if(name).alias(name) for name in flags),
        money_sum_or_zero("rating").alias("rated_capacity"),
        money_sum_or_zero("lifetime_giving").alias("lifetime_giving"),
    )


def overdue_visits(
    constituent: DataFrame,
    engagement: DataFrame,
    prospect_assignment: DataFrame,
    as_of: date = YEAR_END,
    max_days: int = 365,
) -> DataFrame:
    """Return active assignments of eligible prospects not visited by anyone within ``max_days``."""
    active_assignments = (
        prospect_assignment.filter(is_active())
        .groupBy(CONSTITUENT_ID, "assigned_to")
        .agg(F.min("assignment_date").alias("assigned_since"))
    )
    last_visits = (
        engagement.filter(is_visit() & (col("engagement_date") <= as_of))
        .groupBy(CONSTITUENT_ID)
        .agg(F.max("engagement_date").alias("last_visit_date"))
    )
    days_since_visit = datediff(lit(as_of), "last_visit_date")
    return (
        active_assignments.join(get_eligible_ids(constituent), CONSTITUENT_ID)
        .join(last_visits, CONSTITUENT_ID, "left")
        .withColumn("days_since_visit", days_since_visit)
        .filter(days_since_visit.isNull() | (days_since_visit > max_days))
    )


def prospect_allocation(people: DataFrame, portfolio_limit: int = 100) -> DataFrame:
    """Propose an officer for each unmanaged top-grade prospect, keeping portfolios balanced.

    Equivalent to greedily assigning prospects in rank order to the smallest portfolio until all
    portfolios are full. That fills open slots in order of resulting portfolio size, then officer
    name, so the n-th candidate can be joined directly to the n-th slot.
    """
    open_slots = (
        people.filter(is_active("assignment_status") & isnotnull("assigned_to"))
        .groupBy(col("assigned_to").alias("proposed_officer"))
        .count()
        .filter(col("count") < portfolio_limit)
        .select(
            "proposed_officer",
            explode(sequence(col("count").cast("int") + 1, lit(portfolio_limit))).alias(
                "portfolio_size"
            ),
        )
    )
    candidates = people.filter((col(GRADE) == GRADES[0]) & is_unmanaged())
    ranking_args = [
        (candidates.select(CONSTITUENT_ID, "score_rank"), ["score_rank"]),
        (open_slots, ["portfolio_size", "proposed_officer"]),
    ]
    ranked_candidates, ranked_slots = map_concurrently(
        people.sparkSession, lambda args: rank_rows(*args).rows, ranking_args
    )
    return ranked_candidates.join(ranked_slots, "position", "left").drop("position")
