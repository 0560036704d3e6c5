"""Build the SQL query that all readers use to merge a table's directories into its current rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import StructType


class Layout(NamedTuple):
    """A table's storage layout. By default, a table is the union of its data directories.

    * ``key``: the columns used for row lookups and for bucketing large directories.
    * ``upserted``: whether rows supersede those with the same key in earlier directories.
    * ``deleted``: a boolean column that marks tombstone rows.
    * ``shown``: the columns exposed to readers, if the others are internal to the writer.
    """

    key: Sequence[str] = ()
    upserted: bool = False
    deleted: str | None = None
    shown: Sequence[str] = ()

    def with_bookkeeping(self) -> Layout:
        """Return the writer's layout, which exposes tombstones and internal columns."""
        return self._replace(deleted=None, shown=())

    def select(self, schema: StructType, paths: Sequence[str]) -> str:
        """Build SQL that selects the current rows from Parquet ``paths``, given oldest first."""
        all_cols = _format_column_list(schema.names)
        key_cols = _format_column_list(self.key)
        queries = [
            f"SELECT {all_cols}, {n} AS _write FROM parquet.`{p}`"
            for n, p in enumerate(paths)
        ]
        if self.upserted and len(queries) > 1:
            # The oldest directory holds most of the data and may have a hot key, so exclude it
            # from the window. AQE can split skewed partitions in a join of plain scans.
            deltas = " UNION ALL ".join(queries[1:])
            rank = f"rank() OVER (PARTITION BY {key_cols} ORDER BY _write DESC) AS _age"
            queries = [
                f"SELECT {all_cols}, _write FROM ({queries[0]}) ANTI JOIN ({deltas}) USING ({key_cols})",
                f"SELECT {all_cols}, _write FROM (SELECT *, {rank} FROM ({deltas})) WHERE _age = 1",
            ]
        # An empty first branch sets the column types, even when there are no paths.
        nulls = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
        )
        union_sql = " UNION ALL ".join(
            [f"SELECT {', '.join(nulls)}, 0 AS _write WHERE false", *queries]
        )
        tombstone_filter = f" WHERE NOT `{self.deleted}`" if self.deleted else ""
        return f"SELECT {_format_column_list(self.shown) or all_cols} FROM ({union_sql}){tombstone_filter}"


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)
