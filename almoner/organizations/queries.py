"""Entry points that run the external organization analyses on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.organizations import names, support
from almoner.sources.readers import read_table
from almoner.sources.schemas import CONSTITUENT, EXTERNAL_GIVING, GIFT


def wallet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each eligible constituent's giving to the institution with their external giving."""
    tables = (
        read_table(spark, data_dir, spec)
        for spec in (CONSTITUENT, GIFT, EXTERNAL_GIVING)
    )
    return support.wallet_share(*tables)


def organization_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of external organizations that share supporters."""
    return support.organization_overlap(read_table(spark, data_dir, EXTERNAL_GIVING))


def approx_frequent_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the external organizations that receive the most gifts in each category."""
    return support.frequent_organizations(read_table(spark, data_dir, EXTERNAL_GIVING))


def similar_organization_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate organization names, which inflate the spread score."""
    return names.similar_organization_names(
        read_table(spark, data_dir, EXTERNAL_GIVING)
    )
