"""Key-based upserts and lookups for stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from almoner.operators.stacking import union_by_name
from almoner.sources.layout import Layout
from almoner.sources.store import BatchId, StagedWrite, TableStore


class KeyedTable:
    """A merge-on-read table in which upserted rows supersede all earlier rows with the same key.

    Only rows for changed keys are written, so small updates to a large table stay cheap. The store
    records the ``Layout`` so that every reader sees the current rows.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        key: str,
        deleted: str | None = None,
        shown: Sequence[str] = (),
    ) -> None:
        self.store, self.name, self.key = store, name, key
        self._layout = Layout([key], upserted=True, deleted=deleted, shown=shown)

    def upsert(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        along_with: Iterable[StagedWrite] = (),
    ) -> None:
        """Upsert ``df`` by key, in the same commit as the staged writes in ``along_with``."""
        staged_write = self.store.stage(self.name, df, layout=self._layout)
        self.store.commit(append=[staged_write, *along_with], delivery=batch_id)
        self.store.compact(self.name)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table, as exposed to all readers."""
        return self.store.read(self.name)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the given distinct keys, with tombstones and all columns."""
        versions_df = union_by_name(
            scan_df.withColumn("_write", lit(n))
            for n, scan_df in enumerate(self.store.scans_for(self.name, keys_df))
        )
        rank = F.rank().over(Window.partitionBy(self.key).orderBy(desc("_write")))
        matched_df = versions_df.join(keys_df, self.key, "left_semi")
        return (
            matched_df.withColumn("_age", rank)
            .filter(col("_age") == 1)
            .drop("_write", "_age")
        )
