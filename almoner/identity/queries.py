"""Identity resolution queries that read source tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.identity import households, linking
from almoner.model.people import compute_person_scores
from almoner.sources.readers import read_sources, read_table
from almoner.sources.schemas import CONSTITUENT, GIFT


def duplicate_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who are recorded under multiple ids."""
    return linking.duplicate_constituents(read_table(spark, data_dir, CONSTITUENT))


def shared_credit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families and giving circles, with their joint giving."""
    return linking.shared_credit_groups(read_table(spark, data_dir, GIFT))


def household_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each household's lead prospect and its number of actively assigned officers."""
    sources = read_sources(spark, data_dir)
    groups = linking.shared_credit_groups(sources.gift)
    person_scores = compute_person_scores(sources)
    return households.household_prospects(
        groups, person_scores, sources.prospect_assignment
    )
