"""Campaign performance by day, fund, class year and donor size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    rank,
    when,
)

from almoner.codes import ALUMNI_TYPES, CONSTITUENT_ID
from almoner.functions.numbers import (
    MONEY_TOTAL,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from almoner.functions.predicates import is_hard_credit
from almoner.functions.years import fiscal_year_end_date
from almoner.model.scoring import eligible
from almoner.operators.ranking import rank_rows, tile_of
from almoner.operators.skew import lookup_join
from almoner.operators.stacking import union_by_name
from almoner.rules import CAMPAIGN, Years

FUND_DIMENSIONS = ("fund_code", "fiscal_year", "gift_type")
ROLLUP_LEVELS = {
    "detail": FUND_DIMENSIONS,
    "fund_year": ("fund_code", "fiscal_year"),
    "fund": ("fund_code",),
    "year": ("fiscal_year",),
    "total": (),
}
# Inclusive lower bound of each band in a gift range chart.
RANGE_FLOORS = (
    0,
    100,
    1_000,
    10_000,
    25_000,
    50_000,
    100_000,
    250_000,
    500_000,
    1_000_000,
)


def filter_campaign_gifts(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Return the hard-credit rows whose stored fiscal year is in ``years``."""
    return gift.filter(is_hard_credit() & years.contains())


def campaign_progress(
    gift: DataFrame, years: Years = CAMPAIGN, active_days: int = 365
) -> DataFrame:
    """Return giving, cumulative donors and active donors for each day in ``years``, by gift date.

    A donor is active for ``active_days`` from each gift. Exploding each gift into that many rows
    would be expensive, so each donor emits start and lapse events instead, and a running sum
    over the calendar gives the active count.
    """
    num_days = (years.last_day - years.first_day).days + 1
    gifts = gift.filter(
        is_hard_credit() & col("gift_date").between(years.first_day, years.last_day)
    ).withColumn("day", datediff("gift_date", lit(years.first_day)))

    # A donor cannot lapse between gifts in one bucket, so only its first and last are needed.
    intervals = gifts.groupBy(CONSTITUENT_ID, F.floor(col("day") / active_days)).agg(
        F.min("day").alias("start"), (F.max("day") + active_days).alias("lapse")
    )
    prev_lapse = lag("lapse").over(Window.partitionBy(CONSTITUENT_ID).orderBy("start"))
    events = intervals.select(
        greatest("start", prev_lapse).alias("start"),
        "lapse",
        when(prev_lapse.isNull(), col("start")).alias("first_gift"),
    ).unpivot([], None, "turn", "day")

    calendar = gift.sparkSession.range(num_days).select(
        col("id").cast("int").alias("day")
    )
    event_type = col("turn")
    daily = (
        union_by_name(
            [
                calendar,
                gifts.select("day", "gift_amount"),
                events.filter(col("day") < num_days),
            ]
        )
        .groupBy("day")
        .agg(
            money_sum_or_zero("gift_amount").alias("day_giving"),
            count_if(event_type == "first_gift").alias("new_donors"),
            (count_if(event_type == "start") - count_if(event_type == "lapse")).alias(
                "change"
            ),
        )
    )
    # An unpartitioned window is safe: there is one row per day, regardless of gift volume.
    running_window = Window.orderBy("day")
    return daily.select(
        date_add(lit(years.first_day), "day").alias("campaign_date"),
        "day_giving",
        F.sum("day_giving")
        .over(running_window)
        .cast(MONEY_TOTAL)
        .alias("cumulative_giving"),
        "new_donors",
        F.sum("new_donors").over(running_window).alias("cumulative_donors"),
        F.sum("change").over(running_window).alias("active_donors"),
    )


def donor_concentration(gift: DataFrame, num_tiles: int = 100) -> DataFrame:
    """Return each donor percentile's share of total giving, ranking the largest donors first."""
    donors = (
        gift.filter(is_hard_credit())
        .groupBy(CONSTITUENT_ID)
        .agg(money_sum("gift_amount").alias("total"))
        .filter(col("total") > 0)
    )
    ranking = rank_rows(donors, [desc("total")], keep=["total"])
    percentile = tile_of(col("position"), ranking.total, num_tiles).alias("percentile")
    tiles = ranking.rows.groupBy(percentile).agg(
        count("*").alias("donors"),
        F.min("total").alias("smallest_total"),
        F.max("total").alias("largest_total"),
        money_sum("total").alias("giving"),
    )
    # Unpartitioned windows are safe: there is only one row per tile.
    total_giving = F.sum("giving").over(Window.partitionBy())
    cumulative_giving = F.sum("giving").over(Window.orderBy("percentile"))
    return tiles.withColumns(
        {
            "giving_share": safe_divide(col("giving"), total_giving),
            "cumulative_share": safe_divide(cumulative_giving, total_giving),
        }
    )


def gift_range_chart(
    constituent: DataFrame,
    gift: DataFrame,
    years: Years = CAMPAIGN,
    floors: Sequence[int] = RANGE_FLOORS,
) -> DataFrame:
    """Summarize donors and giving by campaign total band, with the prospects rated in each band.

    ``open_prospects`` counts eligible constituents who are rated in a band but whose total is
    below it, so they can still be asked for a gift of that size.
    """

    def get_band_floor(amount_col: str) -> Column:
        cases = (
            when(col(amount_col) >= floor, floor)
            for floor in sorted(floors, reverse=True)
        )
        return when(col(amount_col) > 0, coalesce(*cases))

    totals = (
        filter_campaign_gifts(gift, years)
        .groupBy(CONSTITUENT_ID)
        .agg(F.sum("gift_amount").alias("total"))
    )
    ratings = (
        eligible(constituent)
        .groupBy(CONSTITUENT_ID)
        .agg(F.max("research_rating_amt").alias("rated"))
    )
    bands = (
        totals.join(ratings, CONSTITUENT_ID, "full")
        .select(
            "total",
            get_band_floor("total").alias("gave"),
            get_band_floor("rated").alias("could_give"),
        )
        .unpivot("total", None, "role", "band_floor")
        .filter(isnotnull("band_floor"))
    )
    is_donor_row = col("role") == "gave"
    total = col("total")
    is_below_band = ~(get_band_floor("total") >= col("band_floor")).eqNullSafe(True)
    return (
        bands.groupBy("band_floor")
        .agg(
            count_if(is_donor_row).alias("donors"),
            money_sum_or_zero(when(is_donor_row, total)).alias("giving"),
            count_if(~is_donor_row).alias("rated_prospects"),
            count_if(~is_donor_row & is_below_band).alias("open_prospects"),
        )
        .orderBy(desc("band_floor"))
    )


def fund_giving_rollup(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Roll up giving by fund, year and gift type, with exact distinct counts at each level.

    ``rollup_level`` distinguishes subtotal nulls from nulls in the data. Grouping sets with two
    distinct counts would shuffle every row fifteen times, so the counts are computed separately.
    """
    gifts = filter_campaign_gifts(gift, years)
    group_cols = ("rollup_level", *FUND_DIMENSIONS)
    totals = gifts.groupBy(*FUND_DIMENSIONS).agg(
        count("*").alias("gifts"), F.sum("gift_amount").alias("giving")
    )
    # Duplicate gift IDs are rare, so count only those per level and use them to correct row counts.
    duplicate_ids = (
        gifts.groupBy("gift_id").count().filter(col("count") > 1).drop("count")
    )
    duplicate_gifts = lookup_join(
        gifts.select("gift_id", *FUND_DIMENSIONS), duplicate_ids, ["gift_id"], "inner"
    )
    corrections = (
        _expand_rollup_levels(duplicate_gifts)
        .groupBy(*group_cols)
        .agg((count_distinct("gift_id") - count("*")).alias("gifts"))
    )
    # Co-locate each donor's few detail groups, then expand and deduplicate within the partition.
    donor_groups = (
        gifts.select(CONSTITUENT_ID, *FUND_DIMENSIONS)
        .distinct()
        .repartition(CONSTITUENT_ID)
    )
    donors = _expand_rollup_levels(donor_groups).distinct().withColumn("donors", lit(1))
    return (
        union_by_name([_expand_rollup_levels(totals), corrections, donors])
        .groupBy(*group_cols)
        .agg(
            F.sum("donors").alias("donors"),
            F.sum("gifts").alias("gifts"),
            money_sum_or_zero("giving").alias("giving"),
        )
    )


def class_participation(
    constituent: DataFrame, gift: DataFrame, years: Years = CAMPAIGN
) -> DataFrame:
    """Rank classes by the share of eligible alumni who gave, for each year since graduation."""
    alumni = (
        eligible(constituent)
        .filter(
            col("constituent_type").isin(*ALUMNI_TYPES)
            & (col("class_year") <= years.last)
        )
        .select(CONSTITUENT_ID, "class_year")
        .distinct()
    )
    class_giving = (
        filter_campaign_gifts(gift, years)
        .groupBy(CONSTITUENT_ID, "fiscal_year")
        .agg(F.sum("gift_amount").alias("giving"))
        .join(alumni, CONSTITUENT_ID)
        .groupBy("class_year", "fiscal_year")
        .agg(count("*").alias("donors"), money_sum("giving").alias("giving"))
    )
    rank_window = Window.partitionBy("fiscal_year").orderBy(desc("participation"))
    return (
        alumni.groupBy("class_year")
        .agg(count("*").alias("alumni"))
        .withColumn("fiscal_year", years.each())
        .filter(col("fiscal_year") >= col("class_year"))
        .join(class_giving, ["class_year", "fiscal_year"], "left")
        .fillna(0, ["donors", "giving"])
        .withColumn("participation", safe_divide(col("donors"), col("alumni")))
        .withColumn("class_rank", rank().over(rank_window))
    )


def late_gift_restatement(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Compare each year's giving and donor count at year-end close with the current values.

    A row is late-arriving if it was created after its fiscal year ended. Rows with a null
    ``created_at`` count as on time.
    """
    delay_days = datediff(
        col("created_at").cast("date"), fiscal_year_end_date("fiscal_year")
    )
    is_late = isnotnull("days_late")
    amount = col("gift_amount")
    donor_years = (
        filter_campaign_gifts(gift, years)
        .withColumn("days_late", when(delay_days > 0, delay_days))
        .groupBy("fiscal_year", CONSTITUENT_ID)
        .agg(
            F.sum(when(~is_late, amount)).alias("on_time_giving"),
            F.sum(when(is_late, amount)).alias("late_giving"),
            count_if(is_late).alias("late_rows"),
            bool_or(~is_late).alias("was_known"),
            F.max("days_late").alias("days_late"),
        )
    )
    giving_at_close = money_sum_or_zero("on_time_giving")
    late_giving = money_sum_or_zero("late_giving")
    return (
        donor_years.groupBy("fiscal_year")
        .agg(
            giving_at_close.alias("giving_at_close"),
            late_giving.alias("late_giving"),
            (giving_at_close + late_giving).cast(MONEY_TOTAL).alias("giving_now"),
            F.sum("late_rows").alias("late_rows"),
            count_if("was_known").alias("donors_at_close"),
            count("*").alias("donors_now"),
            F.max("days_late").alias("max_days_late"),
        )
        .orderBy("fiscal_year")
    )


def _expand_rollup_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one per rollup level, nulling dimensions the level does not use."""

    def mask_dimension(dimension: str) -> Column:
        levels = [
            name
            for name, dimensions in ROLLUP_LEVELS.items()
            if dimension in dimensions
        ]
        return when(col("rollup_level").isin(levels), col(dimension))

    exploded = df.withColumn("rollup_level", explode(lit(list(ROLLUP_LEVELS))))
    return exploded.withColumns(
        {dimension: mask_dimension(dimension) for dimension in FUND_DIMENSIONS}
    )
