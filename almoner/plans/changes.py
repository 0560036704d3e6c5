"""Apply the constituent change data capture (CDC) feed to build current records and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from almoner.codes import CONSTITUENT_ID
from almoner.operators.sequences import build_state_periods
from almoner.operators.skew import join_using, lookup_join
from almoner.operators.stacking import union_by_name
from almoner.sources.keyed import KeyedTable
from almoner.sources.schemas import CONSTITUENT
from almoner.sources.store import BatchId, TableStore

DELETE = "delete"

# The attributes that determine a constituent's eligibility, scores and capacity.
TRACKED_COLUMNS = (
    "constituent_type",
    "is_deceased",
    "is_disqualified",
    "research_rating_amt",
    "affiliation_flag",
)


class PeopleTable:
    """The current constituent table, maintained from changes that may be late or duplicated.

    Each changed id stores its latest ``change_id``, and deletes are kept as tombstones, so a stale
    change can never overwrite a newer one or restore a deleted constituent.
    """

    def __init__(self, store: TableStore) -> None:
        self._rows = KeyedTable(
            store,
            "current_constituent",
            CONSTITUENT_ID,
            deleted="is_deleted",
            shown=CONSTITUENT.columns,
        )

    def seed(self, constituent: DataFrame) -> None:
        """Initialize the table from ``constituent`` if it does not already exist."""
        if self._rows.name not in self._rows.store:
            cdc_defaults = {
                "change_id": lit(None).cast("long"),
                "is_deleted": lit(False),
            }
            self._rows.upsert(
                constituent.select(*CONSTITUENT.columns).withColumns(cdc_defaults)
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply each id's latest change, unless the same or a newer one was already applied."""
        existing = self._rows.store.read_for(self._rows.name, changes)
        applied = existing.select(
            CONSTITUENT_ID, col("change_id").alias("applied_id")
        ).dropna()
        is_stale = col("change_id") <= col("applied_id")
        self.put(
            join_using(
                get_latest_changes(changes),
                applied,
                [CONSTITUENT_ID],
                "left_anti",
                is_stale,
            )
        )

    def put(self, latest_changes: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert rows from ``get_latest_changes``, which must be no older than the stored rows."""
        self._rows.upsert(latest_changes, batch_id)

    def read(self) -> DataFrame:
        """Return the current records. Unchanged ids keep all their rows, including duplicates."""
        return self._rows.read()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the record with the highest ``change_id`` for each id. Supports streaming input."""
    value_cols = [name for name in CONSTITUENT.columns if name != CONSTITUENT_ID]
    record = struct(*value_cols, "change_id", _is_delete().alias("is_deleted"))
    latest = changes.groupBy(CONSTITUENT_ID).agg(
        max_by(record, "change_id").alias("latest")
    )
    return latest.select(CONSTITUENT_ID, "latest.*")


def apply_changes(constituent: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each id's latest change, replacing or deleting all constituent rows for that id."""
    unchanged = lookup_join(
        constituent,
        changes.select(CONSTITUENT_ID).distinct(),
        [CONSTITUENT_ID],
        "left_anti",
    )
    changed = get_latest_changes(changes).filter(~col("is_deleted"))
    return union_by_name(df.select(*CONSTITUENT.columns) for df in (unchanged, changed))


def constituent_history(constituent: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each constituent's tracked attributes.

    The latest record in ``constituent`` is the first version. A change opens a new version only if
    it alters a tracked value, and a delete closes the current version.
    """
    tracked_state = struct(*TRACKED_COLUMNS)
    initial_states = (
        constituent.groupBy(CONSTITUENT_ID)
        .agg(F.max(struct("updated_at", tracked_state.alias("state"))).alias("newest"))
        .select(CONSTITUENT_ID, "newest.*")
    )
    change_events = changes.select(
        CONSTITUENT_ID,
        "change_id",
        "updated_at",
        when(~_is_delete(), tracked_state).alias("state"),
    ).distinct()
    # The initial record has a null change_id, so it sorts before all changes.
    versions = build_state_periods(
        union_by_name([initial_states, change_events]),
        CONSTITUENT_ID,
        "change_id",
        "state",
        "updated_at",
    )
    return versions.select(
        CONSTITUENT_ID,
        col("number").cast("int").alias("version_no"),
        "state.*",
        col("updated_at").alias("valid_from"),
        col("ended.at").alias("valid_to"),
        isnull("ended").alias("is_current"),
    )


def _is_delete() -> Column:
    return col("change_type") == DELETE
