"""Prospect stage transitions, from identification to stewardship."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    struct,
    when,
)

from almoner.codes import CONSTITUENT_ID, STAGES
from almoner.functions.numbers import safe_divide
from almoner.rules import CURRENT_FISCAL_YEAR

YEAR_END = date(CURRENT_FISCAL_YEAR, 6, 30)


def build_stage_periods(
    prospect_assignment: DataFrame, as_of: date = YEAR_END
) -> DataFrame:
    """Collapse consecutive same-stage assignments into periods with rank, next_rank and days.

    Dated assignments are deduplicated to the last one created per person and date, which bounds
    each window partition by the number of dates. A person's final period ends at ``as_of``.
    """
    rank = array_position(lit(list(STAGES)), col("stage")).cast("int")
    date_window = Window.partitionBy(CONSTITUENT_ID).orderBy("assignment_date")
    end_date = coalesce(lead("assignment_date").over(date_window), lit(as_of))
    return (
        prospect_assignment.withColumn("rank", rank)
        .filter((col("rank") > 0) & isnotnull("assignment_date"))
        .groupBy(CONSTITUENT_ID, "assignment_date")
        .agg(F.max(struct("created_at", "assignment_id", "rank"))["rank"].alias("rank"))
        .withColumn("continues", lag("rank").over(date_window).eqNullSafe(col("rank")))
        .filter(~col("continues"))
        .select(
            CONSTITUENT_ID,
            "rank",
            lead("rank").over(date_window).alias("next_rank"),
            greatest(datediff(end_date, "assignment_date"), lit(0)).alias("days"),
        )
    )


def stage_progression(
    prospect_assignment: DataFrame, as_of: date = YEAR_END
) -> DataFrame:
    """Return the frequency, distinct people and median duration of each stage transition.

    The median is exact. It stores one count per distinct duration in days, so its state is
    bounded by the date range.
    """
    rank = col("rank")
    next_rank = col("next_rank")
    stage_names = lit(list(STAGES))
    movement = (
        when(next_rank > rank, "forward")
        .when(next_rank < rank, "back")
        .otherwise("open")
    )
    stage_total = F.sum("spells").over(Window.partitionBy(rank))
    return (
        build_stage_periods(prospect_assignment, as_of)
        .groupBy(rank, next_rank)
        .agg(
            count("*").alias("spells"),
            count_distinct(CONSTITUENT_ID).alias("people"),
            median("days").alias("median_days"),
        )
        .select(
            get(stage_names, rank - 1).alias("stage"),
            get(stage_names, next_rank - 1).alias("next_stage"),
            movement.alias("movement"),
            "spells",
            "people",
            safe_divide(col("spells"), stage_total).alias("stage_share"),
            "median_days",
        )
    )
