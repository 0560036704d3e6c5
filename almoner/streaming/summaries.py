"""Streaming model summaries and scores, built from the same definitions as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from almoner.codes import CONSTITUENT_ID
from almoner.model.people import SCORE_COLUMNS, get_eligible_people, with_person_scores
from almoner.model.reports import TREND_COLUMNS, trend_rollup
from almoner.model.scoring import (
    AFFINITY,
    PROPENSITY,
    SCORE_INPUT_COLUMNS,
    with_combined_score,
)
from almoner.model.summaries import (
    ENGAGEMENT_COLUMNS,
    engagement_rollup,
    external_rollup,
    giving_rollup,
)
from almoner.rules import CAMPAIGN, DEFAULT_RULES, ScoringRules, Years
from almoner.sources.keyed import KeyedTable
from almoner.sources.layout import Layout
from almoner.sources.store import BatchId, TableStore
from almoner.streaming.running import held, run_stream, running_totals

SCORED_PEOPLE = "live_score_population"


def maintain_giving_trend(
    gift: DataFrame,
    store: TableStore,
    years: Years = CAMPAIGN,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the yearly giving report from a stream of gifts."""
    updates = running_totals([(trend_rollup(years), gift)]).select(*TREND_COLUMNS)
    report = _upsert_stream(
        updates, KeyedTable(store, "live_giving_trend", "fiscal_year"), every
    )
    return report.orderBy("fiscal_year")


def maintain_engagement_summary(
    engagement: DataFrame,
    store: TableStore,
    rules: ScoringRules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each person's engagement summary from a stream of contacts."""
    updates = running_totals([(engagement_rollup(rules), engagement)]).select(
        *ENGAGEMENT_COLUMNS
    )
    return _upsert_stream(
        updates, KeyedTable(store, "live_engagement_summary", CONSTITUENT_ID), every
    )


def maintain_scores(
    constituent: DataFrame,
    gift: DataFrame,
    engagement: DataFrame,
    external_giving: DataFrame,
    store: TableStore,
    rules: ScoringRules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update every eligible person's scores from the three activity streams.

    Eligible people and their ``record_points`` are snapshotted from ``constituent`` on the first
    run. Each micro-batch reads only the buckets of the people with activity in that batch.
    """
    scores = KeyedTable(store, "live_scores", CONSTITUENT_ID)
    if scores.name not in store:
        people = get_eligible_people(constituent, rules)
        population = store.stage(SCORED_PEOPLE, people, layout=Layout([CONSTITUENT_ID]))
        baseline_scores = store.read_part(population).select(
            CONSTITUENT_ID,
            col("record_points").alias(AFFINITY),
            lit(0).alias(PROPENSITY),
        )
        scores.upsert(with_combined_score(baseline_scores), along_with=[population])
    store.compact(SCORED_PEOPLE)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with held(batch_df) as totals:
            score_inputs = store.read_for(SCORED_PEOPLE, totals).join(
                totals, CONSTITUENT_ID
            )
            scores.upsert(
                with_person_scores(score_inputs, rules).select(*SCORE_COLUMNS), batch_id
            )

    streams = {
        giving_rollup: gift,
        engagement_rollup: engagement,
        external_rollup: external_giving,
    }
    updates = running_totals(
        (rollup(rules).only(SCORE_INPUT_COLUMNS), stream)
        for rollup, stream in streams.items()
    )
    run_stream(updates, store, scores.name, write_batch, every)
    return scores.read()


def _upsert_stream(
    updates: DataFrame, table: KeyedTable, every: str | None
) -> DataFrame:
    table.store.create_if_absent({table.name: updates.schema})
    run_stream(updates, table.store, table.name, table.upsert, every)
    return table.read()
