"""Year-over-year donor retention and loyalty metrics.

A donor counts as giving in a year if a hard-credit row has that stored fiscal year, regardless
of amount. Gifts are always aggregated to one row per donor and year before any window function,
so a pooled record with millions of gifts does not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from almoner.codes import CONSTITUENT_ID
from almoner.functions.numbers import money_sum_or_zero, safe_divide
from almoner.functions.predicates import is_hard_credit
from almoner.functions.years import has_year, year_bit
from almoner.model.scoring import get_eligible_ids
from almoner.operators.stacking import union_by_name
from almoner.rules import CAMPAIGN, CURRENT_FISCAL_YEAR, Years


def donor_retention(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Count new, retained, reactivated and lapsed donors for each year."""
    span = Years(years.first - 1, years.last)
    # Donors with the same first year and year bitmask are classified together.
    patterns = (
        _filter_dated_hard_credits(gift)
        .filter(col("fiscal_year") <= years.last)
        .groupBy(CONSTITUENT_ID)
        .agg(
            F.min("fiscal_year").alias("first_year"),
            bit_or(year_bit(span)).alias("gave_in"),
        )
        .groupBy("first_year", "gave_in")
        .count()
    )
    # A zero-count placeholder row keeps every year in the report, even if there are no gifts.
    placeholder = gift.sparkSession.range(0, 1, 1, 1).toDF("count")
    year = col("fiscal_year")
    gave_this_year = has_year("gave_in", span, year)
    gave_prior_year = has_year("gave_in", span, year - 1)
    is_new = col("first_year") == year
    conditions = {
        "donors": gave_this_year,
        "new_donors": is_new,
        "retained_donors": gave_this_year & gave_prior_year,
        "reactivated_donors": gave_this_year & ~gave_prior_year & ~is_new,
        "lapsed_donors": gave_prior_year & ~gave_this_year,
    }
    retained = col("retained_donors")
    return (
        union_by_name([patterns, placeholder])
        .withColumn("fiscal_year", years.each())
        .groupBy("fiscal_year")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "retention_rate", safe_divide(retained, retained + col("lapsed_donors"))
        )
        .orderBy("fiscal_year")
    )


def giving_gain_loss(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Break down the year-over-year change in giving by donor movement.

    Each donor is classified as new, reactivated, upgraded, level, downgraded or lapsed. Within a
    year, ``giving_change`` sums to that year's giving minus the previous year's.
    """
    year = col("fiscal_year")
    giving = col("giving")
    donor_window = Window.partitionBy(CONSTITUENT_ID).orderBy(year)
    donor_years = (
        _filter_dated_hard_credits(gift)
        .filter(year <= years.last)
        .groupBy(CONSTITUENT_ID, year)
        .agg(money_sum_or_zero("gift_amount").alias("giving"))
        .withColumns(
            {
                "last_year": lag(year).over(donor_window),
                "last_giving": lag(giving).over(donor_window),
                "next_year": lead(year).over(donor_window),
            }
        )
    )
    prior_giving = when(col("last_year") + 1 == year, col("last_giving"))
    movement = (
        when(isnull("last_year"), "new")
        .when(prior_giving.isNull(), "reactivated")
        .when(giving > prior_giving, "upgraded")
        .when(giving < prior_giving, "downgraded")
        .otherwise("level")
    )

    def build_entry(
        fiscal_year: Column, movement_type: Column, change: Column
    ) -> Column:
        return struct(
            fiscal_year.alias("fiscal_year"),
            movement_type.alias("movement"),
            change.alias("by"),
        )

    lapses_next_year = ~col("next_year").eqNullSafe(year + 1)
    entries = array(
        build_entry(year, movement, giving - zeroifnull(prior_giving)),
        when(lapses_next_year, build_entry(year + 1, lit("lapsed"), -giving)),
    )
    return (
        donor_years.select(inline(entries))
        .filter(years.contains())
        .groupBy("fiscal_year", "movement")
        .agg(count("*").alias("donors"), money_sum_or_zero("by").alias("giving_change"))
    )


def donor_cohorts(gift: DataFrame) -> DataFrame:
    """Return yearly retention and cumulative value per donor for each first-gift-year cohort."""
    cohort_years = (
        _filter_dated_hard_credits(gift)
        .groupBy(CONSTITUENT_ID, "fiscal_year")
        .agg(F.sum("gift_amount").alias("giving"))
        .withColumn(
            "cohort_fy", F.min("fiscal_year").over(Window.partitionBy(CONSTITUENT_ID))
        )
        .groupBy("cohort_fy", "fiscal_year")
        .agg(
            count("*").alias("active_donors"),
            money_sum_or_zero("giving").alias("giving"),
        )
    )
    running_window = Window.partitionBy("cohort_fy").orderBy("fiscal_year")
    # Every member gives in the cohort's first year, so that year's count is the cohort size.
    cohort_size = first("active_donors").over(running_window)
    return cohort_years.select(
        "cohort_fy",
        "fiscal_year",
        cohort_size.alias("cohort_size"),
        "active_donors",
        safe_divide(col("active_donors"), cohort_size).alias("active_share"),
        "giving",
        safe_divide(F.sum("giving").over(running_window), cohort_size).alias(
            "value_per_donor"
        ),
    )


def lapsed_donors(
    constituent: DataFrame, gift: DataFrame, current_year: int = CURRENT_FISCAL_YEAR
) -> DataFrame:
    """List eligible donors who last gave before ``current_year``, with their most frequent fund."""
    # Aggregate each donor by year and by fund in one pass. Fund rows have a null year, and year
    # rows have a null fund.
    subtotals = (
        _filter_dated_hard_credits(gift)
        .groupingSets(
            [(CONSTITUENT_ID, "fiscal_year"), (CONSTITUENT_ID, "fund_code")],
            CONSTITUENT_ID,
            "fiscal_year",
            "fund_code",
        )
        .agg(
            money_sum_or_zero("gift_amount").alias("giving"), count("*").alias("gifts")
        )
    )
    fund_sort_key = when(isnotnull("fund_code"), struct(-col("gifts"), "fund_code"))
    donors = subtotals.groupBy(CONSTITUENT_ID).agg(
        F.max("fiscal_year").alias("last_giving_fy"),
        count("fiscal_year").alias("giving_years"),
        max_by("giving", "fiscal_year").alias("last_fy_giving"),
        min_by("fund_code", fund_sort_key).alias("usual_fund"),
    )
    last_giving_year = col("last_giving_fy")
    segment = when(last_giving_year == current_year - 1, "last_year").otherwise(
        "earlier"
    )
    return (
        donors.filter(last_giving_year < current_year)
        .join(get_eligible_ids(constituent), CONSTITUENT_ID)
        .select(CONSTITUENT_ID, segment.alias("segment"), *donors.columns[1:])
    )


def giving_streaks(
    gift: DataFrame, current_year: int = CURRENT_FISCAL_YEAR
) -> DataFrame:
    """Summarize each donor's streaks of consecutive giving years: count, longest and current.

    If several streaks tie for longest, the most recent is reported.
    """
    # Gaps and islands: the year minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(CONSTITUENT_ID).orderBy("fiscal_year")
    )
    streaks = (
        _filter_dated_hard_credits(gift)
        .select(CONSTITUENT_ID, "fiscal_year")
        .distinct()
        .withColumn("run", col("fiscal_year").cast("long") - row_number)
        .groupBy(CONSTITUENT_ID, "run")
        .agg(
            count("*").cast("int").alias("length"),
            F.min("fiscal_year").alias("start"),
            F.max("fiscal_year").alias("end"),
        )
    )
    is_current = lit(current_year).between(col("start"), col("end"))
    current_length = when(is_current, current_year + 1 - col("start")).otherwise(0)
    return (
        streaks.groupBy(CONSTITUENT_ID)
        .agg(
            count("*").cast("int").alias("streak_count"),
            F.max(struct("length", "start", "end")).alias("longest"),
            F.max(current_length).alias("current_streak"),
        )
        .select(
            CONSTITUENT_ID,
            "streak_count",
            col("longest.length").alias("longest_streak"),
            col("longest.start").alias("longest_start_fy"),
            col("longest.end").alias("longest_end_fy"),
            "current_streak",
        )
    )


def _filter_dated_hard_credits(gift: DataFrame) -> DataFrame:
    return gift.filter(is_hard_credit() & isnotnull("fiscal_year"))
