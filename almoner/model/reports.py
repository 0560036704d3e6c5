"""The five standard reports.

Reports on the unified table operate on its rows, so a person with multiple assignments can be
listed or counted more than once. Reports with a ``weight`` parameter also accept weighted records,
where that column holds the number of qualifying rows each record represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from almoner.codes import GRADES, LEADERSHIP, MAJOR, CONSTITUENT_ID
from almoner.functions.evaluation import built_once
from almoner.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    PERCENT,
    SCORE,
    flag,
    money_sum,
    divide_and_round,
)
from almoner.functions.predicates import has_level, is_hard_credit, is_unmanaged
from almoner.model.grading import GRADE
from almoner.model.scoring import AFFINITY, COMBINED, PROPENSITY
from almoner.operators.rollup import Measure, Rollup
from almoner.rules import CAMPAIGN, HIGH_CAPACITY, Years

_IDENTITY_COLUMNS = (CONSTITUENT_ID, "full_name", "constituent_type", "research_rating")
_GIVING_COLUMNS = ("lifetime_giving", "ext_largest_gift")
_VISIT_COLUMNS = ("total_visits", "recent_visit_flag")

TOP_UNASSIGNED_COLUMNS = (
    *_IDENTITY_COLUMNS,
    AFFINITY,
    PROPENSITY,
    COMBINED,
    GRADE,
    *_GIVING_COLUMNS,
    *_VISIT_COLUMNS,
)
GRADE_DISTRIBUTION_INPUT = (
    GRADE,
    AFFINITY,
    PROPENSITY,
    COMBINED,
    "lifetime_giving",
    "has_major_gift",
)
HIGH_CAPACITY_COLUMNS = (
    *_IDENTITY_COLUMNS,
    "research_rating_amt",
    GRADE,
    AFFINITY,
    PROPENSITY,
    *_GIVING_COLUMNS,
)
HIGH_CAPACITY_INPUT = (*HIGH_CAPACITY_COLUMNS, COMBINED)
TREND_COLUMNS = (
    "fiscal_year",
    "unique_donors",
    "total_gifts",
    "total_giving",
    "avg_gift",
    "largest_gift",
    "major_gift_total",
    "leadership_gift_total",
)


def top_unassigned_prospects(
    unified: DataFrame, limit: int = 50, weight: str | None = None
) -> DataFrame:
    """Return the highest-scoring unmanaged rows. An inactive assignment still counts as managed."""
    tiebreakers = [
        name
        for name in TOP_UNASSIGNED_COLUMNS
        if name not in (COMBINED, CONSTITUENT_ID, GRADE)
    ]

    def get_top_rows(df: DataFrame) -> DataFrame:
        return df.orderBy(desc(COMBINED), CONSTITUENT_ID, GRADE, *tiebreakers).limit(
            limit
        )

    if not weight:
        return get_top_rows(
            unified.filter(is_unmanaged()).select(*TOP_UNASSIGNED_COLUMNS)
        )
    copy_index = explode(sequence(lit(1), least(col(weight), lit(limit))))
    candidates = get_top_rows(unified.filter(col(weight) > 0)).withColumn(
        "copy", copy_index
    )
    return get_top_rows(candidates.select(*TOP_UNASSIGNED_COLUMNS))


def grade_distribution(unified: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the row count, mean scores and mean giving per grade, including non-donors."""
    row_weight = col(weight) if weight else lit(1)

    def weighted_mean(column: str, result_type: DecimalType) -> Column:
        return divide_and_round(
            money_sum(col(column) * row_weight), F.sum(row_weight), result_type
        )

    return (
        unified.groupBy(GRADE)
        .agg(
            F.sum(row_weight).alias("prospect_count"),
            weighted_mean(AFFINITY, SCORE).alias("avg_affinity_score"),
            weighted_mean(PROPENSITY, SCORE).alias("avg_propensity_score"),
            weighted_mean(COMBINED, SCORE).alias("avg_combined_score"),
            weighted_mean("lifetime_giving", MONEY_TOTAL).alias("avg_lifetime_giving"),
            F.sum(col("has_major_gift") * row_weight).alias("count_with_major_gift"),
        )
        .orderBy(GRADE)
    )


@built_once
def trend_rollup(years: Years = CAMPAIGN) -> Rollup:
    """Define the aggregation of hard-credit gifts by fiscal year."""
    amount = col("gift_amount")

    def sum_for_level(level: str) -> Measure:
        return Measure(money_sum, when(has_level(level), amount).otherwise(0))

    return Rollup(
        key="fiscal_year",
        row_id="gift_id",
        where=is_hard_credit() & years.contains(),
        measures={
            "total_giving": Measure(money_sum, amount),
            "amounts": Measure(F.sum, flag(isnotnull(amount))),
            "largest_gift": Measure(F.max, amount),
            "major_gift_total": sum_for_level(MAJOR),
            "leadership_gift_total": sum_for_level(LEADERSHIP),
        },
        id_counts={"total_gifts": lit(True)},
        value_counts={"unique_donors": col(CONSTITUENT_ID)},
        derived={
            "avg_gift": divide_and_round(col("total_giving"), col("amounts"), MONEY)
        },
    )


def giving_trend(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Summarize donors, gifts and amounts per fiscal year, including ineligible and unknown donors."""
    return trend_rollup(years).over(gift).select(*TREND_COLUMNS).orderBy("fiscal_year")


def type_performance(unified: DataFrame, weight: str | None = None) -> DataFrame:
    """Summarize participation, giving and affinity per constituent type. Grades are not required.

    Each person is counted once, but giving and affinity are summed over all their rows. The
    optional ``weight`` column holds the number of rows each input record represents.
    """
    row_weight = col(weight) if weight else lit(1)
    person_totals = unified.groupBy("constituent_type", CONSTITUENT_ID).agg(
        F.sum(row_weight).alias("rows"),
        bool_or(col("lifetime_giving") > 0).alias("is_donor"),
        money_sum(col("lifetime_giving") * row_weight).alias("giving"),
        F.sum(col(AFFINITY) * row_weight).alias("affinity"),
    )
    person_count = count("*")
    donor_count = count_if("is_donor")
    row_count = F.sum("rows")
    return (
        person_totals.groupBy("constituent_type")
        .agg(
            person_count.alias("total_constituents"),
            donor_count.alias("total_donors"),
            divide_and_round(donor_count * 100, person_count, PERCENT).alias(
                "donor_participation_rate"
            ),
            money_sum("giving").alias("total_lifetime_giving"),
            divide_and_round(F.sum("giving"), row_count, MONEY_TOTAL).alias(
                "avg_lifetime_giving"
            ),
            divide_and_round(F.sum("affinity"), row_count, SCORE).alias(
                "avg_affinity_score"
            ),
        )
        .orderBy(desc("total_lifetime_giving"), asc_nulls_last("constituent_type"))
    )


def high_capacity_unvisited(
    unified: DataFrame,
    min_rating: int = HIGH_CAPACITY,
    grades: Sequence[str] = GRADES[:2],
    visits: str = "total_visits",
) -> DataFrame:
    """Return high-capacity rows in ``grades`` with no personal visit, highest rating first.

    ``visits`` may name a flag column, which is cheaper to compute than the visit count.
    """
    return (
        unified.filter(col("research_rating_amt") >= min_rating)
        .filter(col(GRADE).isin(*grades) & (zeroifnull(visits) == 0))
        .orderBy(desc("research_rating_amt"), desc(COMBINED), CONSTITUENT_ID, GRADE)
        .select(*HIGH_CAPACITY_COLUMNS)
    )
