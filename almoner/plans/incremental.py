"""Keeping a stored summary current from deliveries, without reading earlier ones again."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when, year

from almoner.operators.rollup import Rollup
from almoner.operators.stacking import union_by_name
from almoner.session import materialize_as_table
from almoner.sources.keyed import KeyedTable
from almoner.sources.layout import Layout
from almoner.sources.store import BatchId, TableStore


class IncrementalSummary:
    """A rollup's stored totals, and the values that its distinct counts have counted so far.

    Both are kept in buckets, of which a delivery reads only those that it touches. Readers of the
    totals see the ``shown`` columns, or else all.
    """

    def __init__(
        self, store: TableStore, name: str, rollup: Rollup, shown: Sequence[str] = ()
    ) -> None:
        self._store, self._rollup = store, rollup
        self._totals = KeyedTable(store, name, rollup.key, shown=shown)
        self._counted = f"{name}_counted"

    def apply(self, delivery_name: str, rows: DataFrame) -> bool:
        """Merge a delivery in, unless one of that name was applied before. Says whether it did.

        Only the keys in the delivery are written. Their totals, the newly counted values and the
        delivery's name become visible in one commit.
        """
        store, rollup = self._store, self._rollup
        delivery = self._delivery(delivery_name)
        if store.is_applied(delivery):
            return False

        members = rollup.members(rows).filter(isnotnull(rollup.key)).distinct()
        earlier_totals = []
        if self._counted in store:
            # An anti join alone would shuffle all values of the buckets. The semi join lets a
            # small delivery be looked up where the stored values lie.
            nearby = store.read_for(self._counted, members)
            seen = nearby.join(members, members.columns, "left_semi")
            members = members.join(seen, members.columns, "left_anti")
            earlier_totals.append(
                self._totals.look_up(rows.select(rollup.key).distinct())
            )
        new_members = store.stage(
            self._counted, members, layout=Layout(members.columns)
        )

        increments = rollup.increments(rows, store.read_part(new_members))
        totals = (
            union_by_name([increments, *earlier_totals])
            .groupBy(rollup.key)
            .agg(*rollup.mergers)
        )
        self._totals.upsert(rollup.finish(totals), delivery, along_with=[new_members])
        store.compact(self._counted)
        return True

    def catch_up(self, rows: DataFrame, deliveries: Mapping[str, Column]) -> None:
        """Apply, in order, the deliveries still missing from a table that holds them all.

        Each is named with the condition that picks its rows. They are first sorted into folders
        of their own, so that applying one reads no rows of another.
        """
        missing = [
            name
            for name in deliveries
            if not self._store.is_applied(self._delivery(name))
        ]
        if not missing:
            return
        turn = coalesce(*(when(deliveries[name], n) for n, name in enumerate(missing)))
        waiting = rows.withColumn("turn", turn).filter(isnotnull("turn"))
        waiting = materialize_as_table(waiting, partition_by=["turn"])
        for n, name in enumerate(missing):
            self.apply(name, waiting.filter(col("turn") == n))

    def read(self) -> DataFrame:
        return self._totals.read()

    def _delivery(self, name: str) -> BatchId:
        return BatchId(f"{self._totals.name}/{name}")


def batches_by_entry_year(cut_years: Sequence[int]) -> dict[str, Column]:
    """Deliveries that end where each of ``cut_years`` starts. The first takes undated rows too."""
    entered = year("created_at")
    first = cut_years[0]
    last = cut_years[-1]
    return {
        f"before {first}": entered.isNull() | (entered < first),
        **{
            f"{a} to {b - 1}": entered.between(a, b - 1) for a, b in pairwise(cut_years)
        },
        f"from {last}": entered >= last,
    }
