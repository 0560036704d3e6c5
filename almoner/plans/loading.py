"""Load the donor database export into stored tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from almoner.functions.numbers import money_sum_or_zero
from almoner.operators.stacking import union_by_name
from almoner.session import materialize
from almoner.sources.export import (
    accepted_rows,
    validate_records,
    is_rejected,
    rejected_records,
)
from almoner.sources.schemas import GIFT, SOURCE_TABLES, TableSpec
from almoner.sources.store import StagedWrite, TableStore

QUARANTINE = "quarantine"
APPENDED_RECORDS = "appended_record"

BATCH_RESULT_SCHEMA = (
    "batch_no int, records bigint, bad_records bigint, replaced boolean, "
    "table_rows bigint, table_amount decimal(25,2)"
)


def load_table(export: DataFrame, spec: TableSpec, store: TableStore) -> DataFrame:
    """Overwrite a table with its valid records from the export and return the stored result.

    Rejected records overwrite ``<table>_quarantine`` in the same commit.
    """
    validated = _validate_table_records(export, spec)
    writes = store.stage_all(
        {
            spec.name: accepted_rows(validated, spec, ["record_id"]),
            f"{spec.name}_{QUARANTINE}": rejected_records(validated),
        }
    )
    store.commit(replace=writes.values())
    return store.read(spec.name)


def try_load_gift_batches(export: DataFrame, store: TableStore) -> DataFrame:
    """Try to overwrite the gift table with each export batch, in batch order.

    A batch with any invalid record is rejected and leaves the table unchanged. Returns each
    batch's outcome and the table totals after it. Every run starts from its own empty version
    of the table, but readers see the previous run's data until a batch overwrites it.
    """
    store.create_if_absent({GIFT.name: GIFT.schema})
    validated = _validate_table_records(export, GIFT)
    # Safe to collect: one row per batch, regardless of batch size.
    batch_counts = validated.groupBy("batch_no").agg(
        count("*"), count_if(is_rejected())
    )
    results = []
    table = store.read_part(StagedWrite(GIFT.name, GIFT.schema))
    for batch_no, record_count, rejected_count in sorted(batch_counts.collect()):
        if not rejected_count:
            batch = validated.filter(col("batch_no") == batch_no)
            table = store.replace(GIFT.name, accepted_rows(batch, GIFT))
        results.append(
            table.agg(
                lit(batch_no).alias("batch_no"),
                lit(record_count).cast("long").alias("records"),
                lit(rejected_count).cast("long").alias("bad_records"),
                lit(not rejected_count).alias("replaced"),
                count("*").alias("table_rows"),
                money_sum_or_zero("gift_amount").alias("table_amount"),
            )
        )
    return (
        union_by_name(results)
        if results
        else store.spark.createDataFrame([], BATCH_RESULT_SCHEMA)
    )


def append_export(export: DataFrame, store: TableStore) -> None:
    """Append the export's valid records to the five stored tables and quarantine the rest.

    Processed record ids are stored in the same commit, which makes the append idempotent: an
    export can be replayed, with or without new records, and no record is written twice.
    """
    store.commit(append=stage_export(export, store))


def stage_export(export: DataFrame, store: TableStore) -> list[StagedWrite]:
    """Stage the writes that ``append_export`` commits."""
    if APPENDED_RECORDS in store:
        export = export.join(store.read(APPENDED_RECORDS), "record_id", "left_anti")
    validated = materialize(validate_records(export))
    writes = store.stage_all(
        {**route_records(validated), APPENDED_RECORDS: validated.select("record_id")}
    )
    return list(writes.values())


def route_records(
    validated: DataFrame, lineage: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Split validated records by destination table. Each record goes to exactly one table."""
    accepted = {
        spec.name: accepted_rows(validated, spec, lineage) for spec in SOURCE_TABLES
    }
    return {**accepted, QUARANTINE: rejected_records(validated)}


def _validate_table_records(export: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate one table's records and materialize them so they are parsed only once."""
    return materialize(
        validate_records(export.filter(col("target_table") == spec.name), [spec])
    )
