"""Gift attribution to prior visits and assigned officers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    struct,
    when,
)

from almoner.codes import LEADERSHIP, MAJOR, CONSTITUENT_ID
from almoner.functions.numbers import money_sum_or_zero
from almoner.functions.predicates import has_level, is_hard_credit, is_visit
from almoner.giving.campaign import filter_campaign_gifts
from almoner.operators.asof import as_of_join
from almoner.operators.skew import lookup_join
from almoner.operators.stacking import union_by_name
from almoner.rules import CAMPAIGN, Years


def visit_attribution(
    gift: DataFrame, engagement: DataFrame, max_days: int = 365
) -> DataFrame:
    """Left join each hard-credit gift to the donor's latest visit in a ``max_days`` lookback."""
    gifts = gift.filter(is_hard_credit()).select(
        "gift_id", CONSTITUENT_ID, "gift_date", "gift_amount"
    )
    visits = engagement.filter(is_visit()).select(
        CONSTITUENT_ID,
        col("engagement_date").alias("visit_date"),
        col("engagement_id").alias("visit_id"),
        "staff_name",
    )
    matched = as_of_join(
        gifts, visits, CONSTITUENT_ID, "gift_date", "visit_date", max_age_days=max_days
    )
    days_since_visit = datediff("gift_date", "visit_date").alias("days_since_visit")
    return matched.select(
        *gifts.columns, "visit_id", "visit_date", "staff_name", days_since_visit
    )


def officer_gift_credit(
    gift: DataFrame, prospect_assignment: DataFrame, years: Years = CAMPAIGN
) -> DataFrame:
    """Aggregate gifts by fiscal year and the donor's latest assigned officer as of the gift date.

    Assignment status is ignored because it reflects only the current state.
    """
    gifts = filter_campaign_gifts(gift, years).select(
        "gift_id",
        CONSTITUENT_ID,
        "gift_date",
        "fiscal_year",
        "gift_amount",
        "gift_level",
    )
    assignments = prospect_assignment.select(
        CONSTITUENT_ID, "assignment_date", "assignment_id", "assigned_to"
    )
    campaign_date_range = years.first_day, years.last_day
    credited = as_of_join(
        gifts,
        assignments,
        CONSTITUENT_ID,
        "gift_date",
        "assignment_date",
        usual_dates=campaign_date_range,
    )
    was_assigned = isnotnull("assignment_date").alias("was_assigned")
    grouped = credited.groupBy(was_assigned, "assigned_to", "fiscal_year")
    # Run the distinct counts separately, or a task would hold a full-width row per gift and donor.
    gift_counts = grouped.agg(count_distinct("gift_id").alias("gifts"))
    totals = grouped.agg(
        count_distinct(CONSTITUENT_ID).alias("donors"),
        money_sum_or_zero("gift_amount").alias("giving"),
        money_sum_or_zero(when(has_level(MAJOR), col("gift_amount"))).alias(
            "major_giving"
        ),
    )
    # A struct key makes the join null-safe, so rows with a null officer still match.
    join_key = struct("was_assigned", "assigned_to", "fiscal_year")
    keyed_counts = gift_counts.withColumn("group", join_key).hint("merge")
    joined = totals.withColumn("group", join_key).join(keyed_counts, "group")
    return joined.select("group.*", "donors", "gifts", "giving", "major_giving")


def path_to_major_gift(gift: DataFrame, engagement: DataFrame) -> DataFrame:
    """Summarize the time, gifts and visits strictly before each major donor's first major gift."""
    gifts = gift.filter(is_hard_credit()).select(
        CONSTITUENT_ID,
        col("gift_date").alias("day"),
        "gift_id",
        "gift_amount",
        "gift_level",
    )
    visits = engagement.filter(is_visit()).select(
        CONSTITUENT_ID, col("engagement_date").alias("day"), "engagement_id"
    )
    first_major_dates = (
        gifts.filter(has_level(MAJOR))
        .groupBy(CONSTITUENT_ID)
        .agg(F.min("day").alias("first_major_date"))
    )
    event_date = col("day")
    first_major_date = col("first_major_date")
    # Include the major gift itself so that donors with no prior activity still get a row.
    events = lookup_join(
        union_by_name([gifts, visits]),
        first_major_dates,
        [CONSTITUENT_ID],
        "inner",
        event_date <= first_major_date,
    )

    is_prior = event_date < first_major_date
    first_gift_date = F.min(when(isnotnull("gift_id"), event_date))
    paths = events.groupBy(CONSTITUENT_ID, "first_major_date").agg(
        first_gift_date.alias("first_gift_date"),
        datediff(first_major_date, first_gift_date).alias("days_to_major"),
        count_distinct(when(is_prior, col("gift_id"))).alias("prior_gifts"),
        money_sum_or_zero(when(is_prior, col("gift_amount"))).alias("prior_giving"),
        (count_if(is_prior & has_level(LEADERSHIP)) > 0).alias("had_leadership_gift"),
        count_distinct(when(is_prior, col("engagement_id"))).alias("prior_visits"),
        F.min(when(is_prior & isnotnull("engagement_id"), event_date)).alias(
            "first_visit_date"
        ),
    )
    return paths.select(
        CONSTITUENT_ID, "first_gift_date", "first_major_date", *paths.columns[3:]
    )
