"""Erase deleted constituents from a stored model and anonymize their giving."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from almoner.codes import ANONYMOUS_DONOR_ID, CONSTITUENT_ID
from almoner.functions.predicates import is_hard_credit
from almoner.operators.skew import lookup_join
from almoner.operators.stacking import union_by_name
from almoner.plans.changes import get_latest_changes
from almoner.plans.refresh import OBJECT_KINDS, publish_layers, stage_model
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.session import map_concurrently, materialize_as_table, scratch_tables
from almoner.sources.readers import Sources
from almoner.sources.store import BatchId, StagedWrite, TableStore

RECEIPT = "erasure_receipt"


class ErasureError(RuntimeError):
    """The rebuilt model failed validation, so the store was left unchanged."""


class StaleVersionsError(UserWarning):
    """Folders written by other runs may still contain erased constituents."""


def get_deleted_ids(changes: DataFrame) -> DataFrame:
    """Return the ids whose latest change is a delete, whether or not they have a stored record."""
    return get_latest_changes(changes).filter("is_deleted").select(CONSTITUENT_ID)


def erase_people(
    store: TableStore,
    ids: DataFrame,
    anonymous_id: str = ANONYMOUS_DONOR_ID,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Erase ``ids`` from a refreshed store and return a receipt with one row per object.

    Their hard-credit gifts are reassigned to ``anonymous_id``, which is never erased. All their
    other rows are deleted, and all grades are recomputed. The result is validated, then committed
    atomically with the receipt, which contains only counts. A rerun returns the same receipt.

    Obsolete folders written through ``store`` are removed. This job does not remove folders from
    earlier runs; it lists them in a warning until their owner deletes them.
    """
    with scratch_tables(store.spark):
        requested_ids = (
            ids.select(CONSTITUENT_ID)
            .filter(col(CONSTITUENT_ID) != anonymous_id)
            .distinct()
        )
        erased_ids = materialize_as_table(
            requested_ids.withColumn("is_erased", lit(True))
        )
        before = _collect_object_counts(
            {name: store.read(name) for name in OBJECT_KINDS}, erased_ids, anonymous_id
        )
        if _find_objects_with_erased_rows(before) or not store.is_applied(
            _erasure_marker(store.content("gift"))
        ):
            sources = store.read_sources()
            staged_writes = stage_model(
                _without(sources, erased_ids, anonymous_id), store, rules
            )
            rebuilt = {
                name: store.read_part(staged) for name, staged in staged_writes.items()
            }
            after = _collect_object_counts(rebuilt, erased_ids, anonymous_id)
            _verify_erasure(after, sources.gift, rebuilt["gift"])
            receipt = store.stage(RECEIPT, _build_receipt(before, after))
            store.commit(
                replace=[*staged_writes.values(), receipt],
                delivery=_erasure_marker(staged_writes["gift"]),
            )
    publish_layers(store)
    store.remove_own_obsolete_folders()
    if obsolete_folders := store.obsolete_folders():
        message = "\n".join(
            ["to complete the erasure, remove these folders:", *obsolete_folders]
        )
        warnings.warn(message, StaleVersionsError, stacklevel=2)
    return store.read(RECEIPT)


def _erasure_marker(gift_write: StagedWrite) -> BatchId:
    """Return the batch id marking this gift table version as an erasure result with a receipt."""
    return BatchId(" ".join(["erasure", *gift_write.folders]))


def _without(sources: Sources, erased_ids: DataFrame, anonymous_id: str) -> Sources:
    def apply_erasure(df: DataFrame) -> DataFrame:
        if df is not sources.gift:
            return lookup_join(df, erased_ids, [CONSTITUENT_ID], "left_anti").select(
                *df.columns
            )
        is_retained = isnull("is_erased")
        return (
            lookup_join(df, erased_ids, [CONSTITUENT_ID])
            .filter(is_retained | is_hard_credit())
            .withColumn(
                CONSTITUENT_ID,
                when(is_retained, col(CONSTITUENT_ID)).otherwise(anonymous_id),
            )
            .select(*df.columns)
        )

    return Sources(*map_concurrently(erased_ids.sparkSession, apply_erasure, sources))


def _collect_object_counts(
    objects: Mapping[str, DataFrame], erased_ids: DataFrame, anonymous_id: str
) -> DataFrame:
    """Compute the rows, erased_rows, pooled_rows and constituents counts for each object.

    The last three are null for objects with no id column. Rows are counted per id before the join.
    """

    def count_rows_by_id(name: str, df: DataFrame) -> DataFrame:
        has_id_col = CONSTITUENT_ID in df.columns
        row_counts = df.groupBy([CONSTITUENT_ID] if has_id_col else []).agg(
            count("*").alias("rows")
        )
        # A zero-count placeholder row keeps empty objects in the result.
        placeholder = df.sparkSession.range(0, 1, 1, 1).toDF("rows")
        metadata = {
            "object_name": name,
            "kind": OBJECT_KINDS[name],
            "has_people": has_id_col,
        }
        return union_by_name([row_counts, placeholder]).withColumns(
            {k: lit(v) for k, v in metadata.items()}
        )

    def count_rows_where(condition: Column) -> Column:
        return when(col("has_people"), F.sum(when(condition, col("rows")).otherwise(0)))

    return materialize_as_table(
        union_by_name(count_rows_by_id(name, df) for name, df in objects.items())
        .join(erased_ids, CONSTITUENT_ID, "left")
        .groupBy("object_name", "kind", "has_people")
        .agg(
            F.sum("rows").alias("rows"),
            count_rows_where(col("is_erased")).alias("erased_rows"),
            count_rows_where(col(CONSTITUENT_ID) == anonymous_id).alias("pooled_rows"),
            when(col("has_people"), count(CONSTITUENT_ID)).alias("constituents"),
        )
    )


def _find_objects_with_erased_rows(object_counts: DataFrame) -> list[str]:
    return sorted(
        row.object_name for row in object_counts.filter("erased_rows > 0").collect()
    )


def _verify_erasure(
    after: DataFrame, old_gifts: DataFrame, new_gifts: DataFrame
) -> None:
    if failed_objects := _find_objects_with_erased_rows(after):
        raise ErasureError(f"erased ids would remain in {failed_objects}")
    old_totals, new_totals = (
        tuple(
            gifts.filter(is_hard_credit()).agg(count("*"), F.sum("gift_amount")).first()
        )
        for gifts in (old_gifts, new_gifts)
    )
    if old_totals != new_totals:
        raise ErasureError(
            f"hard-credit gifts and their total would go from {old_totals} to {new_totals}"
        )


def _build_receipt(before: DataFrame, after: DataFrame) -> DataFrame:
    before_counts = before.select(
        "object_name", col("rows").alias("rows_before"), "erased_rows"
    )
    after_counts = after.drop("erased_rows").withColumnRenamed("rows", "rows_after")
    count_cols = (
        "rows_before",
        "rows_after",
        "erased_rows",
        "pooled_rows",
        "constituents",
    )
    return before_counts.join(after_counts, "object_name").select(
        "object_name", "kind", *count_cols
    )
