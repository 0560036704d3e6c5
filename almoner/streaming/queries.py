"""Entry points for the streaming jobs, which read new files from a directory of tables.

Each job stores its tables and checkpoints under ``store_dir`` and resumes from there. Without it,
the job starts from scratch in the checkpoint directory. It processes the available files and
returns the stored result, or keeps polling if ``every`` sets a trigger interval such as '1 minute'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.readers import read_table, stream_table
from almoner.sources.schemas import (
    CONSTITUENT,
    CONSTITUENT_CHANGE,
    CRM_EXPORT,
    ENGAGEMENT,
    EXTERNAL_GIVING,
    GIFT,
    PROSPECT_ASSIGNMENT,
)
from almoner.sources.store import TableStore
from almoner.streaming import alerts, ingest, summaries, timelines


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route each incoming export record to its typed table or to quarantine, exactly once."""
    export = stream_table(spark, data_dir, CRM_EXPORT)
    return ingest.ingest_export(export, TableStore(spark, store_dir), every)


def stream_constituent_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert changes into the people table, handling late and duplicate records."""
    constituent = read_table(spark, data_dir, CONSTITUENT)
    changes = stream_table(spark, data_dir, CONSTITUENT_CHANGE)
    return ingest.apply_change_stream(
        constituent, changes, TableStore(spark, store_dir), every
    )


def stream_giving_trend(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the campaign's yearly giving report as gifts arrive."""
    gift = stream_table(spark, data_dir, GIFT)
    return summaries.maintain_giving_trend(
        gift, TableStore(spark, store_dir), every=every
    )


def stream_engagement_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each person's engagement summary as contact reports arrive."""
    contacts = stream_table(spark, data_dir, ENGAGEMENT)
    return summaries.maintain_engagement_summary(
        contacts, TableStore(spark, store_dir), every=every
    )


def stream_prospect_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update prospect scores as gifts, contacts and external gifts arrive."""
    people = read_table(spark, data_dir, CONSTITUENT)
    streams = (
        stream_table(spark, data_dir, spec)
        for spec in (GIFT, ENGAGEMENT, EXTERNAL_GIVING)
    )
    return summaries.maintain_scores(
        people, *streams, TableStore(spark, store_dir), every=every
    )


def stream_major_gift_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert a donor's active officers once for each major gift as it arrives."""
    gift = stream_table(spark, data_dir, GIFT)
    assignments = read_table(spark, data_dir, PROSPECT_ASSIGNMENT)
    return alerts.follow_major_gifts(
        gift, assignments, TableStore(spark, store_dir), every
    )


def stream_visit_conversion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match visits to gifts made within the next 90 days, regardless of arrival order."""
    streams = (stream_table(spark, data_dir, spec) for spec in (ENGAGEMENT, GIFT))
    return timelines.maintain_visit_conversion(
        *streams, TableStore(spark, store_dir), every=every
    )


def stream_contact_episodes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each person's incoming contacts into episodes separated by long inactivity."""
    contacts = stream_table(spark, data_dir, ENGAGEMENT)
    return timelines.maintain_contact_episodes(
        contacts, TableStore(spark, store_dir), every=every
    )
