"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Jobs therefore stage
every result in a new folder, then publish a small versioned manifest that lists each table's
current folders. A job that fails before committing changes nothing, and readers are unaffected.

A store supports one writer at a time. Jobs never delete data written by other jobs;
``obsolete_folders`` lists the folders that can be cleaned up.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from almoner.operators.stacking import union_by_name
from almoner.session import map_concurrently, new_checkpoint_path
from almoner.sources.constraints import validate_constraints
from almoner.sources.files import Folder
from almoner.sources.layout import Layout
from almoner.sources.readers import Sources, conform
from almoner.sources.schemas import TableSpec

MAX_FOLDERS = 16
BUCKET_BYTES = 16 * 2**20
# Limits the number of bucket IDs that a lookup collects to the driver.
MAX_BUCKETS = 2**16

# A bucketed folder's name ends with this marker followed by the bucket count.
_BUCKETED = "-buckets-"
_FOLDER_NAME = re.compile(rf"[0-9a-f]{{32}}({_BUCKETED}\d+)?")


class StagedWrite(NamedTuple):
    """Data written for a table, which becomes visible to readers once committed."""

    table: str
    schema: StructType
    folders: Sequence[str] = ()
    layout: Layout = Layout()


class BatchId(NamedTuple):
    """The source and sequence number of an input batch that must be applied exactly once."""

    origin: str
    number: int = 0


class TableStore:
    """Tables under one root folder, which defaults to a new path in the checkpoint directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        max_folders: int = MAX_FOLDERS,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self.spark = spark
        self._max_folders = max_folders
        self._bucket_bytes = bucket_bytes
        self.folder = Folder(spark, root or new_checkpoint_path(spark))
        self._version = 0
        self._listing: dict = {"tables": {}, "applied": {}}

    def __contains__(self, table: str) -> bool:
        return table in self._current()["tables"]

    def tables(self) -> list[str]:
        return sorted(self._current()["tables"])

    def content(self, table: str) -> StagedWrite:
        """Return a table's schema, layout and folders (oldest first)."""
        entry = self._current()["tables"].get(table)
        if entry is None:
            raise KeyError(f"there is no table {table!r} in {self.folder.path}")
        layout = Layout(**entry.get("layout", {}))
        return StagedWrite(
            table, StructType.fromJson(entry["schema"]), entry["folders"], layout
        )

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the DataFrame."""
        return self.read_part(self.content(table))

    def read_part(self, staged: StagedWrite) -> DataFrame:
        """Read the rows and columns that a staged write's layout exposes."""
        if staged.layout.upserted:
            return self.spark.sql(self._select(staged))
        df = self._scan(staged)
        return df.select(*staged.layout.shown) if staged.layout.shown else df

    def read_for(self, table: str, keys: DataFrame) -> DataFrame:
        """Read all stored row versions for ``keys``, plus any other rows in the same buckets."""
        return union_by_name(self.scans_for(table, keys))

    def scans_for(self, table: str, keys: DataFrame) -> list[DataFrame]:
        """Return one scan per folder, oldest first, pruned to buckets that may contain ``keys``."""
        snapshot = self.content(table)
        max_buckets = max(map(_bucket_count, snapshot.folders), default=1)
        bucket_ids = []
        if max_buckets > 1:
            bucket_ids = (
                keys.select(_bucket_of(snapshot.layout, max_buckets))
                .distinct()
                .collect()
            )

        def scan_folder(folder: str) -> DataFrame:
            paths = [folder]
            num_buckets = _bucket_count(folder)
            bucket_paths = sorted(
                {f"{folder}/_bucket={bucket % num_buckets}" for (bucket,) in bucket_ids}
            )
            if 1 < num_buckets and len(bucket_paths) < num_buckets:
                paths = list(filter(self.folder.exists, bucket_paths))
            return self._scan(snapshot._replace(folders=paths))

        return [scan_folder(folder) for folder in snapshot.folders] or [
            self._scan(snapshot)
        ]

    def sql(self, statement: str) -> DataFrame:
        """Register each table's current snapshot as a temp view and run the SQL statement."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)
        return self.spark.sql(statement)

    def read_sources(self) -> Sources:
        return Sources.of(lambda spec: self.read(spec.name).select(*spec.columns))

    def is_applied(self, delivery: BatchId) -> bool:
        return self._current()["applied"].get(delivery.origin, -1) >= delivery.number

    def stage(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> StagedWrite:
        """Write rows to a new folder that is not yet visible to readers.

        A partitioned write can replace a table, but cannot be combined with other writes.
        """
        folder = self.folder.new_subfolder(table)
        df.write.partitionBy(*partition_by).parquet(self.folder.path_of(folder))
        return StagedWrite(table, df.schema, [folder], layout)

    def stage_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, StagedWrite]:
        """Stage several tables concurrently."""
        staged_writes = map_concurrently(
            self.spark, lambda item: self.stage(*item), dfs.items()
        )
        return {staged.table: staged for staged in staged_writes}

    def stage_by_value(
        self, prefix: str, df: DataFrame, column: str, values: Iterable[int]
    ) -> list[StagedWrite]:
        """Stage a table ``<prefix>_<value>`` for each of a column's ``values`` in a single pass."""
        [folder] = self.stage(
            prefix, df.withColumn("value", df[column]), ["value"]
        ).folders
        partition_paths = {value: f"{folder}/value={value}" for value in values}
        return [
            StagedWrite(
                f"{prefix}_{value}",
                df.schema,
                [path] if self.folder.exists(path) else [],
            )
            for value, path in partition_paths.items()
        ]

    def with_appended(self, staged: StagedWrite) -> StagedWrite:
        """Return the table content that would result from appending ``staged``."""
        existing = (
            self.content(staged.table)
            if staged.table in self
            else staged._replace(folders=())
        )
        if existing.schema.simpleString() != staged.schema.simpleString():
            raise ValueError(
                f"the appended rows don't have the columns of {staged.table}"
            )
        return staged._replace(folders=[*existing.folders, *staged.folders])

    def commit(
        self,
        *,
        replace: Iterable[StagedWrite] = (),
        append: Iterable[StagedWrite] = (),
        delivery: BatchId | None = None,
    ) -> None:
        """Atomically make staged writes visible and mark the batch ``delivery`` as applied.

        Each table may appear only once. Any published views are refreshed immediately.
        """
        manifest = self._current()
        tables = dict(manifest["tables"])
        applied = dict(manifest["applied"])
        for staged in (*replace, *map(self.with_appended, append)):
            tables[staged.table] = _entry(staged)
        if delivery:
            applied[delivery.origin] = delivery.number
        self._write_listing({**manifest, "tables": tables, "applied": applied})

    def publish(self, database: str) -> list[str]:
        """Register every table as a persistent view in ``database`` and return the view names.

        Every later commit refreshes the views, whichever job makes it. That job must share this
        session's metastore.
        """
        self._create_database(database)
        manifest = self._current()
        databases = sorted({database, *manifest.get("databases", ())})
        self._write_listing({**manifest, "databases": databases})
        return [f"{database}.{table}" for table in self.tables()]

    def obsolete_folders(self) -> list[str]:
        """Return the paths of unreferenced folders: superseded, or staged but never committed.

        They are safe to delete once no job is writing or still reading an older snapshot.
        """
        referenced = self._used_folders()
        return [
            self.folder.path_of(f"{table}/{name}")
            for table in self.folder.names("")
            for name in self.folder.names(table)
            if _FOLDER_NAME.fullmatch(name) and f"{table}/{name}" not in referenced
        ]

    def remove_own_obsolete_folders(self) -> None:
        """Delete only the obsolete folders written by this instance."""
        self.folder.remove_own(except_for=self._used_folders())

    def create_if_absent(self, schemas: Mapping[str, StructType]) -> None:
        """Create any missing tables as empty, so they can be read before any rows arrive."""
        missing = [
            StagedWrite(table, schema)
            for table, schema in schemas.items()
            if table not in self
        ]
        if missing:
            self.commit(replace=missing)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, then read it back."""
        self.commit(replace=[self.stage(table, df)])
        return self.read(table)

    def replace_checked(
        self, spec: TableSpec, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace the table defined by ``spec``, unless a row violates a constraint.

        Validation runs on the staged files, so ``df`` is computed only once.
        """
        staged = self.stage(spec.name, conform(df, spec), partition_by)
        validate_constraints(self.read_part(staged), spec)
        self.commit(replace=[staged])
        return self.read(spec.name).select(*spec.columns)

    def compact(
        self, table: str, merge_rows: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Rewrite a table's newest folders as one when needed, to keep reads cheap.

        Compaction runs when appends have produced too many folders, or one large enough to bucket.
        An older folder is skipped until the newer ones together match its size, so most data is
        rarely rewritten. ``merge_rows`` optionally aggregates or deduplicates the rewritten rows.
        """
        snapshot = self.content(table)
        start = len(snapshot.folders) - 1
        if start >= self._max_folders:
            sizes = [self.folder.size_of(folder) for folder in snapshot.folders]
            start = next(
                (i for i in range(start) if sizes[i] <= sum(sizes[i + 1 :])), start - 1
            )
        to_compact = snapshot.folders[start:]
        num_buckets = 1
        if snapshot.layout.key:
            full_buckets = (
                sum(map(self.folder.size_of, to_compact)) // self._bucket_bytes
            )
            num_buckets = min(1 << full_buckets.bit_length(), MAX_BUCKETS)
        if len(to_compact) < 2 and (
            num_buckets == 1 or _bucket_count(to_compact[0]) > 1
        ):
            return

        layout = snapshot.layout.with_bookkeeping()
        df = self.read_part(snapshot._replace(folders=to_compact, layout=layout))
        folder = self._write_buckets(
            table, merge_rows(df) if merge_rows else df, layout, num_buckets
        )
        self.commit(
            replace=[snapshot._replace(folders=[*snapshot.folders[:start], folder])]
        )

    def _used_folders(self) -> set[str]:
        entries = self._current()["tables"].values()
        return {
            "/".join(folder.split("/")[:2])
            for entry in entries
            for folder in entry["folders"]
        }

    def _write_buckets(
        self, table: str, df: DataFrame, layout: Layout, num_buckets: int
    ) -> str:
        if num_buckets == 1:
            return self.stage(table, df).folders[0]
        folder = self.folder.new_subfolder(table, f"{_BUCKETED}{num_buckets}")
        bucketed_df = df.withColumn("_bucket", _bucket_of(layout, num_buckets))
        # Unlike repartition, rebalance splits a bucket with a hot key across several tasks.
        sorted_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *layout.key
        )
        sorted_df.write.partitionBy("_bucket").parquet(self.folder.path_of(folder))
        return folder

    def _scan(self, staged: StagedWrite) -> DataFrame:
        """Scan all folders of a staged write, without inferring a partition column for buckets."""
        reader = self.spark.read.option("recursiveFileLookup", bool(staged.layout.key))
        return reader.schema(staged.schema).parquet(
            *map(self.folder.path_of, staged.folders)
        )

    def _select(self, staged: StagedWrite) -> str:
        return staged.layout.select(
            staged.schema, list(map(self.folder.path_of, staged.folders))
        )

    def _write_listing(self, manifest: dict) -> None:
        self.folder.publish_text(
            _manifest_path(self._version + 1), json.dumps(manifest)
        )
        self._version, self._listing = self._version + 1, manifest
        # Refresh every view, which also repairs any left stale by an earlier crash at this point.
        for database in manifest.get("databases", ()):
            self._create_database(database)
            view_statements = [
                f"CREATE OR REPLACE VIEW {database}.{table} AS {self._select(self.content(table))}"
                for table in manifest["tables"]
            ]
            map_concurrently(self.spark, self.spark.sql, view_statements)

    def _create_database(self, database: str) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )

    def _current(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so exponential search finds it."""

        def is_missing(offset: int) -> bool:
            return not self.folder.exists(_manifest_path(self._version + offset))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            version = self._version + bisect_left(
                range(1, upper_bound), True, key=is_missing
            )
            manifest = json.loads(self.folder.read_text(_manifest_path(version)))
            self._version, self._listing = version, manifest
        return self._listing


def _entry(staged: StagedWrite) -> dict:
    schema = staged.schema.jsonValue()
    layout = staged.layout._asdict()
    return {"schema": schema, "folders": [*staged.folders], "layout": layout}


def _bucket_count(folder: str) -> int:
    return int(folder.partition(_BUCKETED)[2] or 1)


def _bucket_of(layout: Layout, num_buckets: int) -> Column:
    """Hash the key to a bucket ID. Counts are powers of two, so modulo maps it to fewer buckets."""
    return pmod(xxhash64(*layout.key), lit(num_buckets))


def _manifest_path(version: int) -> str:
    return f"_listings/{version:010d}.json"
