"""Queries that read the source tables with their declared schemas and check data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.codes import CONSTITUENT_ID
from almoner.operators.stacking import union_by_name
from almoner.sources import export
from almoner.sources.constraints import violations
from almoner.sources.readers import conform, read_sources, read_table, table_path
from almoner.sources.schemas import (
    CONSTITUENT,
    CRM_EXPORT,
    ENGAGEMENT,
    EXTERNAL_GIVING,
    GIFT,
    PROSPECT_ASSIGNMENT,
    TableSpec,
)
from almoner.sources.store import TableStore


def source_constituent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the constituents, cast to their declared types and with ``full_name`` added."""
    return _read_conformed(spark, data_dir, CONSTITUENT)


def source_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gifts to the institution, cast to their declared types."""
    return _read_conformed(spark, data_dir, GIFT)


def source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the engagement records, cast to their declared types."""
    return _read_conformed(spark, data_dir, ENGAGEMENT)


def source_external_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gifts to other organizations, cast to their declared types."""
    return _read_conformed(spark, data_dir, EXTERNAL_GIVING)


def source_prospect_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gift officers' assignments, cast to their declared types."""
    return _read_conformed(spark, data_dir, PROSPECT_ASSIGNMENT)


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, first name, last name and generated full name of each constituent record."""
    constituent_df = read_table(spark, data_dir, CONSTITUENT)
    return constituent_df.select(CONSTITUENT_ID, "first_name", "last_name", "full_name")


def table_roundtrip(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the gifts, write them partitioned by fiscal year and read them back."""
    gift_df = read_table(spark, data_dir, GIFT)
    return TableStore(spark, store_dir).replace_checked(
        GIFT, gift_df, partition_by=["fiscal_year"]
    )


def stored_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint in the five source tables."""
    return union_by_name(
        violations(df, spec) for spec, df in read_sources(spark, data_dir).with_specs()
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the CRM export by table, column and rule."""
    return export.constraint_violations(read_table(spark, data_dir, CRM_EXPORT))


def _read_conformed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, spec)), spec)
