"""Test helpers that simulate large-scale query plans, lost shuffle output and job crashes."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from almoner.operators import skew
from almoner.sources.store import TableStore

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def planned_as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans: disable coalescing and auto-broadcast, and salt frequent keys."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_SAMPLED_ROWS", 2)
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        for key, value in LARGE_TABLE_SETTINGS.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in LARGE_TABLE_SETTINGS:
                spark.conf.unset(key)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering one map task's output from each shuffle.

    If the output is still needed, Spark reruns the task and combines its new output with the other
    tasks' original output. Yields the IDs of the shuffles that were recomputed this way.
    """
    shuffle_statuses = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    recomputed_ids = set()
    stop_event = Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.001):
            for shuffle_id in sorted(
                get_shuffle_ids() - existing_ids - recomputed_ids, reverse=True
            ):
                status = shuffle_statuses.get(shuffle_id)
                if status.isEmpty() or status.get().findMissingPartitions().nonEmpty():
                    continue
                if shuffle_id in lost_ids:
                    recomputed_ids.add(shuffle_id)
                elif map_status := next(iter(status.get().mapStatuses()), None):
                    # The scheduler handles events serially, so after this dummy job it is done with
                    # the stage. Real executor loss is also an event, and never interrupts another.
                    spark._jsc.parallelize([0], 1).count()
                    status.get().removeMapOutput(0, map_status.location())
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield recomputed_ids
        finally:
            stop_event.set()
        future.result()


@contextmanager
def shares_looked_up() -> Iterator[dict[str, float]]:
    """Record the fraction of each table's rows scanned by its last lookup within the block."""
    original_scans_for = TableStore.scans_for
    scan_fractions = {}

    def measure_scans(
        store: TableStore, table: str, keys: DataFrame
    ) -> list[DataFrame]:
        scans = original_scans_for(store, table, keys)
        scan_fractions[table] = (
            sum(scan.count() for scan in scans) / store.read(table).count()
        )
        return scans

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "scans_for", measure_scans)
        yield scan_fractions


@contextmanager
def stopped_at_commit(number: int = 1, *, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the ``number``-th commit and expect the job to raise."""
    original_commit = TableStore.commit
    call_counter = count(1)

    def commit_with_failure(store: TableStore, **kwargs) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(store, **kwargs)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(TableStore, "commit", commit_with_failure)
        yield
