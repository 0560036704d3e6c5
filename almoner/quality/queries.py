"""Entry points for the data quality checks, which run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.model.layers import build_layers
from almoner.model.unified import SCORE_GRADE_COLUMNS, unified_prospect_model
from almoner.quality import audits, derivations, dictionary, reconciliation
from almoner.sources.readers import read_sources, read_table
from almoner.sources.schemas import CONSTITUENT, ENGAGEMENT, GIFT, PROSPECT_ASSIGNMENT
from almoner.sources.store import TableStore


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids, duplicate rows and orphans in the five source tables."""
    return audits.key_integrity_audit(read_sources(spark, data_dir))


def value_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coded values outside their documented domains."""
    return audits.value_domain_audit(read_sources(spark, data_dir))


def fiscal_year_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gift's and engagement's stored fiscal year with one derived from its date."""
    tables = (read_table(spark, data_dir, spec) for spec in (GIFT, ENGAGEMENT))
    return derivations.fiscal_year_derivation(*tables)


def rating_amount_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored capacity amount with the lower bound of its rating label."""
    return derivations.rating_amount_derivation(
        read_table(spark, data_dir, CONSTITUENT)
    )


def stored_grade_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the grades recorded by officers with the model's grades."""
    sources = read_sources(spark, data_dir)
    model = unified_prospect_model(sources, columns=SCORE_GRADE_COLUMNS)
    return derivations.stored_grade_drift(sources.prospect_assignment, model)


def giving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw gift totals with the giving trend and type performance reports."""
    specs = (CONSTITUENT, GIFT, PROSPECT_ASSIGNMENT)
    tables = (read_table(spark, data_dir, spec) for spec in specs)
    return reconciliation.giving_reconciliation(*tables)


def data_dictionary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the type, description and profile of every column in the five tables and six layers."""
    sources = read_sources(spark, data_dir)
    entries = dictionary.data_dictionary(sources._asdict(), build_layers(sources))
    return TableStore(spark, store_dir).replace("data_dictionary", entries)
