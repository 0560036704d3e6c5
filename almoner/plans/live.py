"""A persisted model whose layers have stable SQL names and refresh on every source change."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.model.scoring import AFFINITY, COMBINED, PROPENSITY
from almoner.operators.stacking import union_by_name
from almoner.plans.changes import apply_changes
from almoner.plans.loading import APPENDED_RECORDS, QUARANTINE, stage_export
from almoner.plans.refresh import stage_layers
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.sources.readers import Sources
from almoner.sources.schemas import (
    CONSTITUENT,
    ENGAGEMENT,
    EXTERNAL_GIVING,
    GIFT,
    SOURCE_TABLES,
)
from almoner.sources.store import StagedWrite, TableStore

# Column summed as each layer's control total, a quick check that two copies of the layer match.
CONTROL_COLUMNS = {
    "giving_summary": "lifetime_giving",
    "engagement_summary": "total_engagements",
    "external_giving_summary": "total_ext_giving_high",
    "affinity_score": AFFINITY,
    "propensity_score": PROPENSITY,
    "unified_prospect_model": COMBINED,
}
# Maps each summary to its only source table.
SUMMARIZED_TABLES = {
    "giving_summary": GIFT.name,
    "engagement_summary": ENGAGEMENT.name,
    "external_giving_summary": EXTERNAL_GIVING.name,
}
LAYER_TOTALS_SQL = """
    SELECT '{layer}' AS layer, count(*) AS row_count,
           count(DISTINCT constituent_id) AS constituents,
           CAST(zeroifnull(sum({column})) AS DECIMAL(25, 2)) AS control_total
    FROM {database}.{layer}
"""
STEP_TOTALS_SCHEMA = "step_no int, layer string, row_count bigint, constituents bigint, control_total decimal(25,2)"


class LiveModel:
    """Commits each source change atomically with the six layers rebuilt from it.

    The layers are never stale, and a failed write leaves both sources and layers unchanged. Once
    the store is published, its views reflect every commit. A summary built by this instance is
    reused as long as neither it nor its source table has been written to.
    """

    def __init__(self, store: TableStore, rules: ScoringRules = DEFAULT_RULES) -> None:
        self._store, self._rules = store, rules
        self._committed: dict[str, list[str]] = {}

    def start_empty(self, database: str) -> None:
        """Truncate the five sources, append log and quarantine, then publish to ``database``."""
        store = self._store
        logs = (
            store.content(name)
            for name in (APPENDED_RECORDS, QUARANTINE)
            if name in store
        )
        empty_sources = [StagedWrite(spec.name, spec.schema) for spec in SOURCE_TABLES]
        self._commit([*empty_sources, *(log._replace(folders=()) for log in logs)])
        store.publish(database)

    def replace(self, sources: Sources) -> None:
        self._commit(self._store.stage_all(sources._asdict()).values())

    def merge(self, changes: DataFrame) -> None:
        """Apply the latest change for each constituent."""
        merged = apply_changes(self._store.read(CONSTITUENT.name), changes)
        self._commit([self._store.stage(CONSTITUENT.name, merged)])

    def append(self, export: DataFrame) -> None:
        """Append valid records and quarantine invalid ones, skipping any already processed."""
        self._commit(map(self._store.with_appended, stage_export(export, self._store)))

    def _commit(self, staged_writes: Iterable[StagedWrite]) -> None:
        store, writes = self._store, {write.table: write for write in staged_writes}
        writes |= {
            name: store.content(name) for name in Sources._fields if name not in writes
        }
        sources = Sources.of(lambda spec: store.read_part(writes[spec.name]))
        reusable_summaries = [
            store.content(summary)
            for summary, table in SUMMARIZED_TABLES.items()
            if self._is_unchanged(writes[table])
            and self._is_unchanged(store.content(summary))
        ]
        writes |= stage_layers(sources, store, self._rules, reusable_summaries)
        store.commit(replace=writes.values())
        self._committed = {name: list(write.folders) for name, write in writes.items()}

    def _is_unchanged(self, write: StagedWrite) -> bool:
        return self._committed.get(write.table) == list(write.folders)


def layer_totals(spark: SparkSession, database: str) -> DataFrame:
    """Query each layer's published view for its row count, constituent count and control total."""
    return union_by_name(
        spark.sql(
            LAYER_TOTALS_SQL.format(database=database, layer=layer, column=column)
        )
        for layer, column in CONTROL_COLUMNS.items()
    )


def load_live_model(
    sources: Sources,
    changes: DataFrame,
    export: DataFrame,
    store: TableStore,
    database: str,
) -> DataFrame:
    """Create, load, merge into and append to a live model, returning its totals after each step.

    The totals are queried from a separate session, so they match what an analyst would see.
    """
    model = LiveModel(store)
    reader_session = store.spark.newSession()
    steps = (
        partial(model.start_empty, database),
        partial(model.replace, sources),
        partial(model.merge, changes),
        partial(model.append, export),
    )
    totals = []
    for step_no, step in enumerate(steps, 1):
        step()
        totals += [
            (step_no, *row) for row in layer_totals(reader_session, database).collect()
        ]
    return store.spark.createDataFrame(totals, STEP_TOTALS_SCHEMA)
