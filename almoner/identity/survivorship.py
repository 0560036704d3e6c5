"""Merge duplicate constituents into golden records and remap their activity to the master id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, size, struct

from almoner.codes import CONSTITUENT_ID
from almoner.functions.text import folded
from almoner.operators.skew import lookup_join
from almoner.session import materialize_as_table
from almoner.sources.readers import Sources, with_generated_columns
from almoner.sources.schemas import CONSTITUENT

# Related columns are taken from the same record so that their values stay consistent.
SURVIVORSHIP_COLUMN_GROUPS = (
    ("first_name", "last_name"),
    ("class_year", "degree_type"),
    ("constituent_type",),
    ("primary_email",),
    ("city", "state"),
    ("research_rating", "research_rating_amt"),
)
# A flag set on any record stays set: a merge must not make a deceased person eligible for contact.
STICKY_FLAGS = ("is_deceased", "is_disqualified", "affiliation_flag")


def merge_constituents(sources: Sources, master_ids: DataFrame) -> Sources:
    """Deduplicate constituents and remap all sources to the ``master_id`` in ``master_ids``.

    No activity rows are dropped or added. Rows with no matching constituent are left unchanged.
    """
    # Few ids change. With the mapping's size known, Spark can often avoid shuffling the activity.
    id_mapping = materialize_as_table(
        master_ids.filter(col("master_id") != col(CONSTITUENT_ID)).select(
            CONSTITUENT_ID, "master_id"
        )
    )

    def remap_ids(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, id_mapping, [CONSTITUENT_ID])
        return joined.withColumn(
            CONSTITUENT_ID, coalesce("master_id", CONSTITUENT_ID)
        ).select(*df.columns)

    remapped = Sources(*map(remap_ids, sources))
    return remapped._replace(constituent=build_golden_records(remapped.constituent))


def build_golden_records(constituent: DataFrame) -> DataFrame:
    """Return one row per id, taking each column group from the most complete, then latest, record."""
    survivors = {
        f"pick_{index}": _pick_surviving_values(group)
        for index, group in enumerate(SURVIVORSHIP_COLUMN_GROUPS)
    }
    merged = constituent.groupBy(CONSTITUENT_ID).agg(
        *(survivor.alias(name) for name, survivor in survivors.items()),
        *(F.max(name).alias(name) for name in STICKY_FLAGS),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )
    return with_generated_columns(
        merged.select("*", *(f"{name}.*" for name in survivors)), CONSTITUENT
    )


def _pick_surviving_values(columns: tuple[str, ...]) -> Column:
    """Aggregate to the surviving record's values, breaking ties by value for determinism."""
    populated_count = size(
        array_compact(array(*(folded(col(c).cast("string")) for c in columns)))
    )
    return F.max(
        struct(populated_count, "updated_at", struct(*columns).alias("values"))
    )["values"]
