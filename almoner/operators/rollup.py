"""Per-key aggregations defined once for batch, incremental and streaming execution."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)


class Measure(NamedTuple):
    """A per-row expression and an aggregate that can merge partial results, such as sum or max."""

    merge: Callable[[Column | str], Column]
    value: Column


@dataclass(frozen=True)
class Rollup:
    """Aggregations to compute per non-null ``key`` over the rows matching ``where``.

    * ``measures`` can be merged across any partitioning of the rows.
    * ``id_counts`` count distinct ``row_id`` values among the rows that meet a condition.
    * ``value_counts`` count the distinct non-null values of an expression.
    * ``derived`` columns are computed from those three after aggregation.

    Both kinds of count are exact. They can also be merged, provided each value is counted only on
    its first occurrence.
    """

    key: str
    row_id: str
    measures: Mapping[str, Measure]
    id_counts: Mapping[str, Column]
    value_counts: Mapping[str, Column]
    derived: Mapping[str, Column]
    where: Column | None = None

    def over(self, df: DataFrame) -> DataFrame:
        """Aggregate a full table. Spark prunes any columns the caller does not read.

        With multiple distinct counts, Spark expands each row once per count and shuffles every
        copy at full width. Duplicate IDs are rare, so this counts rows instead and subtracts the
        duplicates found by a separate pass over fewer columns. That halves the work.
        """
        df = self._used(df)
        totals = df.groupBy(self.key).agg(*self._aggregates, *self._row_counts)
        if self.id_counts:
            duplicate_counts = (
                df.groupBy(self.key, self.row_id)
                .agg(count("*").alias("rows"), *self._row_counts)
                .filter(f"rows > 1 OR {self.row_id} IS NULL")
                .groupBy(self.key)
                .agg(self._repeats)
            )
            distinct_counts = {
                name: expr(f"{name} - zeroifnull(repeats.{name})")
                for name in self.id_counts
            }
            totals = (
                totals.join(duplicate_counts, self.key, "left")
                .withColumns(distinct_counts)
                .drop("repeats")
            )
        return self.finish(totals)

    def members(self, df: DataFrame) -> DataFrame | None:
        """Return (key, counter, member) rows for the distinct counts, or None if none are defined."""
        if not self._counted:
            return None
        members = (
            struct(lit(name).alias("counter"), value.cast("string").alias("member"))
            for name, value in self._counted.items()
        )
        exploded = self._used(df).select(self.key, inline(array(*members)))
        return exploded.filter(isnotnull("member"))

    def increments(self, df: DataFrame, new_members: DataFrame | None) -> DataFrame:
        """Return the increments to the totals from ``df`` and its previously unseen members."""
        values = (measure.value for measure in self.measures.values())
        measure_increments = (
            self._used(df).select(self.key, *values).toDF(self.key, *self.measures)
        )
        if new_members is None:
            return measure_increments
        indicators = (
            (col("counter") == name).cast("long").alias(name) for name in self._counted
        )
        return measure_increments.unionByName(
            new_members.select(self.key, *indicators), allowMissingColumns=True
        )

    @cached_property
    def mergers(self) -> list[Column]:
        """Aggregate expressions that merge increments, previous totals or both."""
        return [
            *(
                measure.merge(name).alias(name)
                for name, measure in self.measures.items()
            ),
            *(zeroifnull(F.sum(name)).alias(name) for name in self._counted),
        ]

    def finish(self, totals: DataFrame) -> DataFrame:
        """Add the derived columns."""
        return totals.withColumns(dict(self.derived)) if self.derived else totals

    def only(self, names: Collection[str]) -> Rollup:
        """Return a rollup limited to the named columns, so no state is kept for the others."""

        def filter_columns(columns: Mapping) -> dict:
            return {name: column for name, column in columns.items() if name in names}

        return replace(
            self,
            measures=filter_columns(self.measures),
            id_counts=filter_columns(self.id_counts),
            value_counts=filter_columns(self.value_counts),
            derived=filter_columns(self.derived),
        )

    def _used(self, df: DataFrame) -> DataFrame:
        return df if self.where is None else df.filter(self.where)

    @cached_property
    def _counted(self) -> dict[str, Column]:
        """The expression whose distinct values are counted, for each ID count and value count."""
        id_exprs = {
            name: when(condition, col(self.row_id))
            for name, condition in self.id_counts.items()
        }
        return {**id_exprs, **self.value_counts}

    @cached_property
    def _aggregates(self) -> list[Column]:
        return [
            *(
                merge(value).alias(name)
                for name, (merge, value) in self.measures.items()
            ),
            *(
                count_distinct(value).alias(name)
                for name, value in self.value_counts.items()
            ),
        ]

    @cached_property
    def _row_counts(self) -> list[Column]:
        return [
            count_if(condition).alias(name)
            for name, condition in self.id_counts.items()
        ]

    @cached_property
    def _repeats(self) -> Column:
        """Aggregate over per-ID row counts that gives the overcount from duplicate or null IDs."""
        has_id = isnotnull(self.row_id)
        overcounts = (
            (F.sum(name) - count_if(has_id & (col(name) > 0))).alias(name)
            for name in self.id_counts
        )
        return struct(*overcounts).alias("repeats")
