"""Entry points for the batch jobs, which run on a directory of source tables.

Each job stores its tables under ``store_dir``, or starts from scratch in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.model.summaries import GIVING_COLUMNS, GIVING_INPUT, giving_rollup
from almoner.plans import (
    changes,
    erasure,
    incremental,
    live,
    loading,
    refresh,
    rescoring,
)
from almoner.sources.readers import read_sources, read_table
from almoner.sources.schemas import (
    CONSTITUENT,
    CONSTITUENT_CHANGE,
    CRM_EXPORT,
    ENGAGEMENT,
    EXTERNAL_GIVING,
    GIFT,
    PROSPECT_ASSIGNMENT,
    TableSpec,
)
from almoner.sources.store import TableStore

# Gift batch boundaries: a new batch begins at the start of each of these calendar years.
GIFT_DELIVERY_YEARS = (2015, 2016, 2017)
LIVE_DATABASE = "prospect_model"


def model_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the five tables, six layers and five reports, and return the counts for each."""
    store = TableStore(spark, store_dir)
    refresh.refresh_model(data_dir, store)
    return refresh.model_inventory(store)


def constituent_erasure(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Erase deleted constituents from every table, layer and report, and anonymize their giving.

    Runs a full refresh first if the store does not contain the complete model.
    """
    store = TableStore(spark, store_dir)
    if refresh.OBJECT_KINDS.keys() - store.tables():
        refresh.refresh_model(data_dir, store)
    change_feed = read_table(spark, data_dir, CONSTITUENT_CHANGE)
    return erasure.erase_people(store, erasure.get_deleted_ids(change_feed))


def live_layer_views(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    database: str = LIVE_DATABASE,
) -> DataFrame:
    """Keep the six published layer views up to date through a load, a merge and an append."""
    feeds = (
        read_table(spark, data_dir, spec) for spec in (CONSTITUENT_CHANGE, CRM_EXPORT)
    )
    store = TableStore(spark, store_dir)
    return live.load_live_model(read_sources(spark, data_dir), *feeds, store, database)


def load_constituent(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported constituents into a typed table and quarantine invalid records."""
    return _load(spark, data_dir, store_dir, CONSTITUENT)


def load_gift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported gifts into a typed table and quarantine invalid records."""
    return _load(spark, data_dir, store_dir, GIFT)


def load_engagement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported engagements into a typed table and quarantine invalid records."""
    return _load(spark, data_dir, store_dir, ENGAGEMENT)


def load_external_giving(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported external gifts into a typed table and quarantine invalid records."""
    return _load(spark, data_dir, store_dir, EXTERNAL_GIVING)


def load_prospect_assignment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported officer assignments into a typed table and quarantine invalid records."""
    return _load(spark, data_dir, store_dir, PROSPECT_ASSIGNMENT)


def checked_table_replace(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the gift table with each export batch, rejecting batches with invalid records."""
    export = read_table(spark, data_dir, CRM_EXPORT)
    return loading.try_load_gift_batches(export, TableStore(spark, store_dir))


def constituent_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored constituent table."""
    table = changes.PeopleTable(TableStore(spark, store_dir))
    table.seed(read_table(spark, data_dir, CONSTITUENT))
    table.merge(read_table(spark, data_dir, CONSTITUENT_CHANGE))
    return table.read()


def constituent_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store SCD Type 2 history of the attributes that drive eligibility, scores and capacity."""
    tables = (
        read_table(spark, data_dir, spec) for spec in (CONSTITUENT, CONSTITUENT_CHANGE)
    )
    versions = changes.constituent_history(*tables)
    return TableStore(spark, store_dir).replace("constituent_history", versions)


def giving_summary_incremental(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the stored giving summary incrementally, skipping batches already applied."""
    store = TableStore(spark, store_dir)
    summary = incremental.IncrementalSummary(
        store, "running_giving_summary", giving_rollup(), GIVING_COLUMNS
    )
    gift = read_table(spark, data_dir, GIFT).select(*GIVING_INPUT, "created_at")
    summary.catch_up(gift, incremental.batches_by_entry_year(GIFT_DELIVERY_YEARS))
    return summary.read()


def append_and_rescore(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the export to the sources, rebuild the model and return score and grade changes."""
    sources = read_sources(spark, data_dir)
    export = read_table(spark, data_dir, CRM_EXPORT)
    return rescoring.append_and_rescore(sources, export, TableStore(spark, store_dir))


def golden_record_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge duplicate constituents into golden records, reassign their activity and rescore."""
    return rescoring.merge_and_rescore(
        read_sources(spark, data_dir), TableStore(spark, store_dir)
    )


def score_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill scores for a range of fiscal years, shifting the scoring windows for each year."""
    store = TableStore(spark, store_dir)
    rescoring.backfill_scores(read_sources(spark, data_dir), store)
    return rescoring.read_score_history(store)


def _load(
    spark: SparkSession, data_dir: str, store_dir: str | None, spec: TableSpec
) -> DataFrame:
    export = read_table(spark, data_dir, CRM_EXPORT)
    return loading.load_table(export, spec, TableStore(spark, store_dir))
