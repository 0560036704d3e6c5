"""Helpers for writing streams to a table store with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from almoner.operators.rollup import Rollup
from almoner.operators.stacking import union_by_name
from almoner.sources.store import BatchId, TableStore

# State grows with the data, so keep it on disk in RocksDB and upload only the changelog.
_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def run_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, BatchId], None],
    every: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``write_batch`` to commit with its batch ID.

    Without ``every``, this processes the available data and returns. With a trigger interval such
    as '1 minute', it runs until the query is stopped. The checkpoint is kept inside the store, so
    later runs resume from it. A committed batch that Spark replays on restart is not written again.

    Spark saves a batch's state as its rows are consumed, so ``write_batch`` must consume each row
    of a stateful stream once. It should materialize the batch with ``held`` before a join,
    because the join might skip rows.
    """

    def write_idempotently(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(name, batch_number)
        if store.is_applied(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder.path_of(f"_streams/{name}"))
        .foreachBatch(write_idempotently)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``rows`` for the duration of the block, leaving no files behind."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however late they arrive.

    On a stream, Spark shuffles all duplicates of a row to one task before dropping any. To limit
    skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def running_totals(rollup_streams: Iterable[tuple[Rollup, DataFrame]]) -> DataFrame:
    """Aggregate streams whose rollups share a key, emitting totals for each updated key.

    The state for distinct counts is partitioned by value rather than by key alone, and the totals
    take one state row per key. Hot keys are partially aggregated within each task first.
    """
    rollups, increments = [], []
    for rollup, stream in rollup_streams:
        members = rollup.members(stream)
        new_members = None if members is None else deduplicate_stream(members)
        rollups.append(rollup)
        increments.append(rollup.increments(stream, new_members))
    merge_exprs = (expr for rollup in rollups for expr in rollup.mergers)
    totals = union_by_name(increments).groupBy(rollups[0].key).agg(*merge_exprs)
    for rollup in rollups:
        totals = rollup.finish(totals)
    return totals


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at start."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
