"""Aggregate prospects by household to avoid soliciting the same family twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, struct

from almoner.codes import CONSTITUENT_ID
from almoner.functions.predicates import is_active
from almoner.model.scoring import COMBINED


def household_prospects(
    groups: DataFrame, person_scores: DataFrame, prospect_assignment: DataFrame
) -> DataFrame:
    """Return one row per shared-credit group with two or more members, at least one eligible.

    ``groups`` comes from ``shared_credit_groups`` and ``person_scores`` from
    ``compute_person_scores``. The lead is the highest-scoring eligible member. ``active_officers``
    counts distinct officers across the eligible members' active assignments; a value above one
    means several officers are cultivating the household separately.
    """
    active_assignments = (
        prospect_assignment.filter(is_active())
        .select(CONSTITUENT_ID, "assigned_to")
        .distinct()
    )
    members = groups.filter(col("group_size") > 1).join(person_scores, CONSTITUENT_ID)
    with_officers = members.join(
        active_assignments.toDF(CONSTITUENT_ID, "officer"), CONSTITUENT_ID, "left"
    )
    return with_officers.groupBy("group_id", "group_size", "group_giving").agg(
        count_distinct(CONSTITUENT_ID).alias("eligible_members"),
        min_by(CONSTITUENT_ID, struct(-col(COMBINED), CONSTITUENT_ID)).alias("lead_id"),
        F.max(COMBINED).alias("lead_score"),
        F.max("research_rating_amt").alias("top_capacity"),
        count_distinct("officer").alias("active_officers"),
    )
