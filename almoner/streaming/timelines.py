"""Streaming jobs that compute order-dependent results from out-of-order activity.

A late row can change results both before and after its date. Spark's stream-stream joins and
session windows allow that only up to a watermark. These jobs instead store a pre-aggregated
timeline and recompute results only for the people in each micro-batch, reading only their buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from almoner.codes import CONSTITUENT_ID
from almoner.functions.numbers import MONEY_TOTAL, money_sum
from almoner.functions.predicates import is_declined, is_hard_credit, is_visit
from almoner.operators.skew import lookup_join
from almoner.operators.stacking import union_by_name
from almoner.sources.keyed import KeyedTable
from almoner.sources.layout import Layout
from almoner.sources.store import BatchId, StagedWrite, TableStore
from almoner.streaming.running import held, run_stream

Step = Callable[[DataFrame], DataFrame]


def maintain_visit_conversion(
    engagement: DataFrame,
    gift: DataFrame,
    store: TableStore,
    within_days: int = 90,
    every: str | None = None,
) -> DataFrame:
    """Maintain gift totals per person and visit date, covering the next ``within_days`` days."""
    visits = engagement.filter(is_visit()).select(
        CONSTITUENT_ID, col("engagement_date").alias("day"), lit(True).alias("visited")
    )
    gifts = gift.filter(is_hard_credit()).select(
        CONSTITUENT_ID,
        col("gift_date").alias("day"),
        lit(1).alias("gift_rows"),
        col("gift_amount").alias("giving"),
    )
    activity = union_by_name([visits, gifts]).filter(isnotnull("day"))
    results = KeyedTable(store, "visit_conversion", CONSTITUENT_ID)
    return _maintain_results(
        activity,
        results,
        _aggregate_daily,
        partial(_compute_conversions, within_days=within_days),
        every,
    )


def maintain_contact_episodes(
    engagement: DataFrame,
    store: TableStore,
    max_gap_days: int = 365,
    every: str | None = None,
) -> DataFrame:
    """Maintain each person's episodes: sessions of contacts with no gap above ``max_gap_days``."""
    contacts = engagement.filter(isnotnull("engagement_date")).select(
        CONSTITUENT_ID,
        col("engagement_date").alias("day"),
        "engagement_id",
        is_visit().alias("visited"),
        is_declined().alias("declined"),
    )
    results = KeyedTable(store, "contact_episode", CONSTITUENT_ID)
    sessionize = partial(_sessionize_contacts, max_gap_days=max_gap_days)
    return _maintain_results(
        contacts, results, lambda df: df.distinct(), sessionize, every
    )


def _maintain_results(
    activity: DataFrame,
    results: KeyedTable,
    merge_rows: Step,
    compute_results: Step,
    every: str | None,
) -> DataFrame:
    """Maintain ``results`` by applying ``compute_results`` to each affected person's full history.

    ``merge_rows`` pre-aggregates or deduplicates activity, and must be able to merge its own
    outputs the same way. ``compute_results`` must accept any union of those partial outputs.
    """
    store = results.store
    timeline_table = f"{results.name}_timeline"
    if timeline_table not in store:
        empty = StagedWrite(timeline_table, merge_rows(activity).schema)
        store.commit(
            replace=[
                empty,
                StagedWrite(
                    results.name, compute_results(store.read_part(empty)).schema
                ),
            ]
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        staged = store.stage(
            timeline_table, merge_rows(batch_df), layout=Layout([CONSTITUENT_ID])
        )
        new_df = store.read_part(staged)
        with ExitStack() as stack:
            activity_dfs = [new_df]
            if store.content(timeline_table).folders:
                candidates = store.read_for(timeline_table, new_df)
                affected_ids = new_df.select(CONSTITUENT_ID)
                history_df = lookup_join(
                    candidates, affected_ids.distinct(), [CONSTITUENT_ID], "inner"
                )
                activity_dfs.append(stack.enter_context(held(history_df)))
            results.upsert(
                compute_results(union_by_name(activity_dfs)),
                batch_id,
                along_with=[staged],
            )
        store.compact(timeline_table, merge_rows)

    run_stream(activity, store, results.name, write_batch, every)
    return results.read()


def _aggregate_daily(activity: DataFrame) -> DataFrame:
    return activity.groupBy(CONSTITUENT_ID, "day").agg(
        F.max("visited").alias("visited"),
        F.sum("gift_rows").alias("gift_rows"),
        money_sum("giving").alias("giving"),
    )


def _compute_conversions(activity: DataFrame, within_days: int) -> DataFrame:
    # Activity is pre-aggregated by day, so the date range bounds each person's row count. A single
    # shuffle by person serves both the merge of the partial aggregates and the window.
    window = (
        Window.partitionBy(CONSTITUENT_ID)
        .orderBy(unix_date("day"))
        .rangeBetween(0, within_days)
    )
    gift_day = when(isnotnull("gift_rows"), col("day"))
    return (
        _aggregate_daily(activity.repartition(CONSTITUENT_ID))
        .select(
            CONSTITUENT_ID,
            col("day").alias("visit_date"),
            zeroifnull(F.sum("gift_rows").over(window)).alias("gift_rows"),
            zeroifnull(F.sum("giving").over(window)).cast(MONEY_TOTAL).alias("giving"),
            F.min(gift_day).over(window).alias("first_gift_date"),
            "visited",
        )
        .filter("visited")
        .drop("visited")
    )


def _sessionize_contacts(contacts: DataFrame, max_gap_days: int) -> DataFrame:
    # Sessionize each person's distinct days, so the date range bounds the window partition size.
    # The number of contacts is unbounded, so they are counted with a regular aggregation.
    window = Window.partitionBy(CONSTITUENT_ID).orderBy("day")
    gap = datediff("day", lag("day").over(window))
    episode_days = (
        contacts.select(CONSTITUENT_ID, "day")
        .distinct()
        .withColumn("opens", when(gap.isNull() | (gap > max_gap_days), col("day")))
        .select(CONSTITUENT_ID, "day", F.max("opens").over(window).alias("start_date"))
    )
    return (
        lookup_join(contacts, episode_days, [CONSTITUENT_ID, "day"])
        .groupBy(CONSTITUENT_ID, "start_date", "engagement_id")
        .agg(*(F.max(name).alias(name) for name in ("day", "visited", "declined")))
        .groupBy(CONSTITUENT_ID, "start_date")
        .agg(
            F.max("day").alias("end_date"),
            count("*").alias("contacts"),
            count_if("visited").alias("visits"),
            (count_if("declined") > 0).alias("declined"),
        )
    )
