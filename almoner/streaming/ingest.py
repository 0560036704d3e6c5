"""Streaming ingestion of the donor database's export and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit

from almoner.operators.stacking import union_by_name
from almoner.plans.changes import PeopleTable, get_latest_changes
from almoner.plans.loading import QUARANTINE, route_records
from almoner.sources.export import validate_records
from almoner.sources.schemas import SOURCE_TABLES
from almoner.sources.store import BatchId, TableStore
from almoner.streaming.running import held, run_stream

LINEAGE_COLUMNS = ("record_id", "batch_no")


def ingest_export(
    export: DataFrame, store: TableStore, every: str | None = None
) -> DataFrame:
    """Append each streamed record to its typed table or to quarantine, and return record counts."""
    validated_df = validate_records(export)
    store.create_if_absent(
        {
            name: df.schema
            for name, df in route_records(validated_df, LINEAGE_COLUMNS).items()
        }
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with held(batch_df):
            staged_writes = store.stage_all(route_records(batch_df, LINEAGE_COLUMNS))
        store.commit(append=staged_writes.values(), delivery=batch_id)
        for table in staged_writes:
            store.compact(table)

    run_stream(validated_df, store, "export_ingest", write_batch, every)
    return count_ingested_records(store)


def count_ingested_records(store: TableStore) -> DataFrame:
    """Count accepted and quarantined records by target table and export batch."""
    accepted = (
        store.read(spec.name).select(lit(spec.name).alias("target_table"), "batch_no")
        for spec in SOURCE_TABLES
    )
    rejected = store.read(QUARANTINE).select(
        "target_table", "batch_no", lit(1).alias("bad")
    )
    return (
        union_by_name([*accepted, rejected])
        .groupBy("target_table", "batch_no")
        .agg(count_if(isnull("bad")).alias("accepted"), count("bad").alias("rejected"))
    )


def apply_change_stream(
    constituent: DataFrame,
    changes: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> DataFrame:
    """Seed the people table from ``constituent`` and apply a stream of changes to it.

    The state store holds the latest change per ID, so micro-batches never read the table.
    """
    people = PeopleTable(store)
    people.seed(constituent)
    run_stream(
        get_latest_changes(changes), store, "constituent_changes", people.put, every
    )
    return people.read()
