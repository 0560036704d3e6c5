"""Rescore after appending records or merging duplicates, and backfill scores for past years."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, when, zeroifnull

from almoner.codes import CONSTITUENT_ID
from almoner.functions.predicates import is_eligible
from almoner.identity.linking import duplicate_constituents
from almoner.identity.survivorship import merge_constituents
from almoner.model.history import HISTORY_YEARS, scores_as_of, with_score_change
from almoner.model.people import get_latest_assignments
from almoner.model.scoring import AFFINITY, COMBINED, PROPENSITY, with_summaries
from almoner.model.summaries import summarize
from almoner.model.unified import (
    SCORE_GRADE_COLUMNS,
    get_best_score_and_grade,
    score_records,
    unified_prospect_model,
)
from almoner.operators.skew import NO_HOT_KEYS
from almoner.operators.stacking import union_by_name
from almoner.plans.loading import append_export
from almoner.rules import DEFAULT_RULES, ScoringRules, Years
from almoner.session import run_concurrently
from almoner.sources.readers import Sources
from almoner.sources.store import TableStore

SNAPSHOTS = "score_history"
MASTER_IDS = "master_id"
MERGED_ACTIVITY = (
    "total_gift_count",
    "lifetime_giving",
    "total_engagements",
    "total_ext_gifts",
)


def append_and_rescore(
    sources: Sources,
    export: DataFrame,
    store: TableStore,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the export to stored copies of ``sources`` and overwrite the stored unified model.

    Returns the constituents whose score or grade differs from a model built on ``sources`` alone.
    """

    def rebuild_model() -> DataFrame:
        missing_tables = {
            name: df for name, df in sources._asdict().items() if name not in store
        }
        if missing_tables:
            store.commit(replace=store.stage_all(missing_tables).values())
        append_export(export, store)
        updated_model = unified_prospect_model(store.read_sources(), rules)
        return store.replace("unified_prospect_model", updated_model)

    build_baseline = partial(
        unified_prospect_model, sources, rules, SCORE_GRADE_COLUMNS
    )
    return diff_scores_and_grades(
        *run_concurrently(store.spark, build_baseline, rebuild_model)
    )


def diff_scores_and_grades(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ids whose best score or grade differs between unified tables, including new ids."""
    old = get_best_score_and_grade(before).toDF(
        CONSTITUENT_ID, "old_score", "old_grade"
    )
    new = get_best_score_and_grade(after).toDF(CONSTITUENT_ID, "new_score", "new_grade")
    is_unchanged = equal_null("old_score", "new_score") & equal_null(
        "old_grade", "new_grade"
    )
    return (
        old.join(new, CONSTITUENT_ID, "full")
        .filter(~is_unchanged)
        .select(CONSTITUENT_ID, "old_score", "new_score", "old_grade", "new_grade")
    )


def merge_and_rescore(
    sources: Sources, store: TableStore, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Store the five tables with constituents deduplicated, plus a mapping of ids to master ids.

    Returns each golden record with its number of merged ids, combined activity, most recently
    assigned officer and new scores. Scores are null for ineligible constituents.
    """
    master_ids = store.stage(MASTER_IDS, duplicate_constituents(sources.constituent))
    writes = store.stage_all(
        merge_constituents(sources, store.read_part(master_ids))._asdict()
    )
    store.commit(replace=[master_ids, *writes.values()])

    merged = store.read_sources()
    id_counts = (
        store.read(MASTER_IDS)
        .filter(col("master_id") == col(CONSTITUENT_ID))
        .drop("master_id")
    )
    scored = score_records(
        merged.constituent, summarize(merged, rules), rules, NO_HOT_KEYS
    )
    golden_records = with_summaries(
        scored, [id_counts, get_latest_assignments(merged.prospect_assignment)]
    )
    score_columns = (AFFINITY, PROPENSITY, COMBINED)
    return golden_records.select(
        *merged.constituent.columns,
        "id_count",
        *(zeroifnull(name).alias(name) for name in MERGED_ACTIVITY),
        "assigned_to",
        *(when(is_eligible(), col(name)).alias(name) for name in score_columns),
    )


def backfill_scores(
    sources: Sources,
    store: TableStore,
    years: Years = HISTORY_YEARS,
    rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Write a snapshot of all scores for each of ``years``, leaving other years unchanged."""
    scores = scores_as_of(sources, years, rules)
    store.commit(replace=store.stage_by_value(SNAPSHOTS, scores, "as_of_fy", years))


def read_score_history(store: TableStore) -> DataFrame:
    """Read all snapshots. Score changes are computed on read, so reruns cannot leave them stale."""
    snapshots = [name for name in store.tables() if name.startswith(f"{SNAPSHOTS}_")]
    return with_score_change(union_by_name(map(store.read, snapshots)))
