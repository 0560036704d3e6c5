"""Giving analysis queries that read source tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.giving import appeals, campaign, estimates, loyalty, projection
from almoner.sources.readers import read_table
from almoner.sources.schemas import CONSTITUENT, GIFT
from almoner.sources.store import TableStore


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lost donors for each campaign year."""
    return loyalty.donor_retention(read_table(spark, data_dir, GIFT))


def giving_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down year-over-year growth by gained, lost, upgraded and downgraded donors."""
    return loyalty.giving_gain_loss(read_table(spark, data_dir, GIFT))


def donor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each year's cohort of first-time donors over subsequent years."""
    return loyalty.donor_cohorts(read_table(spark, data_dir, GIFT))


def lapsed_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List eligible donors who have not given this fiscal year, for a renewal appeal."""
    tables = (read_table(spark, data_dir, spec) for spec in (CONSTITUENT, GIFT))
    return loyalty.lapsed_donors(*tables)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment eligible donors for appeals by recency, frequency and monetary value (RFM)."""
    tables = (read_table(spark, data_dir, spec) for spec in (CONSTITUENT, GIFT))
    return appeals.rfm_segments(*tables)


def giving_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each donor's streaks of consecutive giving years."""
    return loyalty.giving_streaks(read_table(spark, data_dir, GIFT))


def campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily campaign progress: amount raised, cumulative donors and active donors."""
    return campaign.campaign_progress(read_table(spark, data_dir, GIFT))


def donor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total giving by donor percentile."""
    return campaign.donor_concentration(read_table(spark, data_dir, GIFT))


def gift_range_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count donors by range of total campaign giving, and the prospects rated for each range."""
    tables = (read_table(spark, data_dir, spec) for spec in (CONSTITUENT, GIFT))
    return campaign.gift_range_chart(*tables)


def fund_giving_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up campaign giving by fund, year and gift type, with subtotals."""
    return campaign.fund_giving_rollup(read_table(spark, data_dir, GIFT))


def class_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank graduating classes by participation rate in each campaign year."""
    tables = (read_table(spark, data_dir, spec) for spec in (CONSTITUENT, GIFT))
    return campaign.class_participation(*tables)


def late_gift_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how gifts entered after each year's close changed the originally reported figures."""
    return campaign.late_gift_restatement(read_table(spark, data_dir, GIFT))


def giving_level_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the campaign's donors and their giving ten years ahead."""
    return projection.giving_level_projection(read_table(spark, data_dir, GIFT))


def approx_donor_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a donor sketch per fund and year, then estimate distinct donors for each span."""
    sketches = estimates.build_donor_sketches(read_table(spark, data_dir, GIFT))
    return estimates.estimate_donor_reach(
        TableStore(spark, store_dir).replace("donor_sketch", sketches)
    )


def approx_gift_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gift amount percentiles per year and level."""
    return estimates.estimate_gift_percentiles(read_table(spark, data_dir, GIFT))
