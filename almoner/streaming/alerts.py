"""Streaming alerts that notify officers of major gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from almoner.codes import MAJOR, CONSTITUENT_ID
from almoner.functions.predicates import has_level, is_active, is_hard_credit
from almoner.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from almoner.sources.layout import Layout
from almoner.sources.store import BatchId, StagedWrite, TableStore
from almoner.streaming.running import deduplicate_stream, held, run_stream

ALERTS = "major_gift_alert"
OFFICERS = "active_officer"
GIFT_DEDUP_KEY = ("gift_id", CONSTITUENT_ID, "gift_date", "gift_amount")


def follow_major_gifts(
    gift: DataFrame,
    prospect_assignment: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> DataFrame:
    """Append one alert per streamed major gift and active officer, and return all alerts.

    A duplicate gift raises no second alert, however late it arrives; a reversal does. A gift whose
    donor has no active officer raises one alert flagged ``needs_officer``. Active officers are
    stored once per run, and each micro-batch reads only the buckets containing its donors.
    """
    assignments = prospect_assignment.filter(is_active()).select(
        CONSTITUENT_ID, "assigned_to"
    )
    officers = store.stage(
        OFFICERS, assignments.dropna().distinct(), layout=Layout([CONSTITUENT_ID])
    )
    unique_gifts = deduplicate_stream(
        gift.filter(is_hard_credit() & has_level(MAJOR)).select(*GIFT_DEDUP_KEY)
    )
    empty_alerts = StagedWrite(ALERTS, _build_alerts(unique_gifts, assignments).schema)
    store.commit(replace=[officers], append=[empty_alerts])
    store.compact(OFFICERS)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with held(batch_df) as gifts:
            alerts = _build_alerts(
                gifts,
                store.read_for(OFFICERS, gifts),
                find_hot_keys(gifts, [CONSTITUENT_ID]),
            )
            staged = store.stage(ALERTS, alerts)
        store.commit(append=[staged], delivery=batch_id)
        store.compact(ALERTS)

    run_stream(unique_gifts, store, ALERTS, write_batch, every)
    return store.read(ALERTS)


def _build_alerts(
    gifts: DataFrame, officers: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    return salted_join(gifts, officers, [CONSTITUENT_ID], hot_left=hot_keys).select(
        *GIFT_DEDUP_KEY, "assigned_to", isnull("assigned_to").alias("needs_officer")
    )
