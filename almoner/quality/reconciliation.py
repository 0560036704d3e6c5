"""Reconcile raw gift totals with the giving trend and type performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from almoner.codes import CONSTITUENT_ID
from almoner.functions.numbers import money_sum_or_zero
from almoner.functions.predicates import is_eligible, is_hard_credit
from almoner.rules import CAMPAIGN, Years


def giving_reconciliation(
    constituent: DataFrame,
    gift: DataFrame,
    prospect_assignment: DataFrame,
    years: Years = CAMPAIGN,
) -> DataFrame:
    """Aggregate all gift rows by the reason, if any, that a report excludes them.

    The giving trend includes hard-credit campaign rows from any donor. The type performance
    report includes ``in_model`` rows from any year, once for each of the donor's rows in the
    unified table. ``model_amount`` is the total after that join fan-out.
    """
    gift_totals = gift.groupBy(
        CONSTITUENT_ID,
        is_hard_credit().eqNullSafe(True).alias("counts"),
        years.contains().eqNullSafe(True).alias("in_campaign"),
    ).agg(count("*").alias("gift_rows"), F.sum("gift_amount").alias("amount"))
    eligibility = constituent.groupBy(CONSTITUENT_ID).agg(
        count_if(is_eligible()).alias("eligible")
    )
    assignments = prospect_assignment.groupBy(CONSTITUENT_ID).agg(
        count("*").alias("assignments")
    )

    hard_credit = col("counts")
    eligible_count = col("eligible")
    bucket = (
        when(~hard_credit, "not_hard_credit")
        .when(eligible_count.isNull(), "unknown_donor")
        .when(eligible_count == 0, "ineligible")
        .otherwise("in_model")
    )
    model_row_count = when(
        hard_credit, eligible_count * coalesce("assignments", lit(1))
    )
    return (
        gift_totals.join(
            eligibility.join(assignments, CONSTITUENT_ID, "left"),
            CONSTITUENT_ID,
            "left",
        )
        .groupBy(bucket.alias("bucket"), "in_campaign")
        .agg(
            F.sum("gift_rows").alias("gift_rows"),
            money_sum_or_zero("amount").alias("amount"),
            money_sum_or_zero(col("amount") * model_row_count).alias("model_amount"),
        )
    )
