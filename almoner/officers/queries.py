"""Entry points that run the gift officer reports on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.model.people import person_prospect_model
from almoner.model.unified import unified_prospect_model
from almoner.officers import attribution, portfolios, stages
from almoner.sources.readers import read_sources, read_table
from almoner.sources.schemas import CONSTITUENT, ENGAGEMENT, GIFT, PROSPECT_ASSIGNMENT


def top_prospects_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 50 unassigned prospects in each state."""
    model = unified_prospect_model(
        read_sources(spark, data_dir), columns=portfolios.BY_STATE_INPUT
    )
    return portfolios.top_prospects_by_state(model)


def officer_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each gift officer's active portfolio."""
    sources = read_sources(spark, data_dir)
    model = unified_prospect_model(sources, columns=portfolios.PORTFOLIO_INPUT)
    return portfolios.officer_portfolios(model)


def overdue_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actively managed prospects who have had no personal visit for over a year."""
    specs = (CONSTITUENT, ENGAGEMENT, PROSPECT_ASSIGNMENT)
    return portfolios.overdue_visits(
        *(read_table(spark, data_dir, spec) for spec in specs)
    )


def prospect_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an officer for every unassigned top-grade prospect."""
    sources = read_sources(spark, data_dir)
    people = person_prospect_model(sources, columns=portfolios.ALLOCATION_INPUT)
    return portfolios.prospect_allocation(people)


def visit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each gift to the donor's most recent personal visit in the preceding year."""
    tables = (read_table(spark, data_dir, spec) for spec in (GIFT, ENGAGEMENT))
    return attribution.visit_attribution(*tables)


def officer_gift_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each campaign gift to the officer assigned to the donor as of the gift date."""
    tables = (read_table(spark, data_dir, spec) for spec in (GIFT, PROSPECT_ASSIGNMENT))
    return attribution.officer_gift_credit(*tables)


def path_to_major_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time, gifts and visits before each donor's first major gift."""
    tables = (read_table(spark, data_dir, spec) for spec in (GIFT, ENGAGEMENT))
    return attribution.path_to_major_gift(*tables)


def stage_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often prospects advance, regress or stay, and how long each stage takes."""
    return stages.stage_progression(read_table(spark, data_dir, PROSPECT_ASSIGNMENT))
