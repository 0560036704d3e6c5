"""Approximate aggregations using sketches whose size is independent of the number of gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from almoner.codes import CONSTITUENT_ID
from almoner.functions.predicates import is_hard_credit
from almoner.giving.campaign import filter_campaign_gifts
from almoner.rules import CAMPAIGN, Years

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
DONOR_SKETCH_BITS = 14
# The rank error of an approximate percentile is at most 1/10,000 of the group's row count.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)


def build_donor_sketches(gift: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Return the gift row count and a HyperLogLog sketch of donors for each fund and year."""
    return (
        filter_campaign_gifts(gift, years)
        .filter(isnotnull("fund_code"))
        .groupBy("fund_code", "fiscal_year")
        .agg(
            count("*").alias("gift_rows"),
            hll_sketch_agg(xxhash64(CONSTITUENT_ID), DONOR_SKETCH_BITS).alias("donors"),
        )
    )


def estimate_donor_reach(sketches: DataFrame, years: Years = CAMPAIGN) -> DataFrame:
    """Merge sketches to estimate each fund's distinct donors for every subrange of ``years``."""
    return (
        sketches.filter(years.contains())
        .withColumn("first_fy", explode(sequence(lit(years.first), "fiscal_year")))
        .withColumn("last_fy", explode(sequence("fiscal_year", lit(years.last))))
        .groupBy("fund_code", "first_fy", "last_fy")
        .agg(
            F.sum("gift_rows").alias("gift_rows"),
            hll_sketch_estimate(hll_union_agg("donors")).alias("approx_donors"),
        )
    )


def estimate_gift_percentiles(gift: DataFrame) -> DataFrame:
    """Estimate gift amount percentiles per year and level. Each estimate is an observed amount."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    return (
        gift.filter(is_hard_credit() & isnotnull("gift_amount"))
        .groupBy("fiscal_year", "gift_level")
        .agg(
            count("*").alias("gift_rows"),
            percentile_approx("gift_amount", quantiles, PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .withColumns(
            {f"p{percent}": get("amounts", i) for i, percent in enumerate(PERCENTILES)}
        )
        .drop("amounts")
    )
