"""Exact global ``row_number`` and ``ntile`` without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from almoner.functions.numbers import integer_divide
from almoner.operators.skew import SALTED_COLUMNS
from almoner.session import materialize

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition ID above.
ROW_BITS = 33


class Ranking(NamedTuple):
    """Ranked rows and their total count."""

    rows: DataFrame
    total: int


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    keep: Sequence[str] | None = None,
) -> Ranking:
    """Assign 1-based row numbers in the given order, equivalent to a global ``row_number``.

    Rows are sorted across the cluster and numbered within each partition. The result is
    materialized to shared storage so the numbers stay stable if an executor is lost. Partition
    offsets are then derived from per-partition row counts. Only ``keep`` columns are written.
    """
    output_columns = df.columns if keep is None else keep
    numbered = materialize(
        # Break ties on the sort key by source partition, so a large group of duplicates is
        # not forced into a single range partition.
        df.withColumn("_origin", spark_partition_id())
        # A sort reads its input twice, first to sample it. With a shuffle in between, the
        # upstream joins and aggregations of ``df`` run only once.
        .repartition("_origin", *output_columns[:SALTED_COLUMNS])
        .orderBy(*order_by, "_origin")
        .select(*output_columns, monotonically_increasing_id().alias(name))
    )
    partition_id = shiftright(name, ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_offset = lit(list(accumulate(ordered_sizes, initial=1)))[partition_id]
    local_index = col(name).bitwiseAND((1 << ROW_BITS) - 1)
    ranked = numbered.withColumn(name, partition_offset + local_index)
    return Ranking(ranked, sum(partition_sizes.values()))


def tile_of(position: Column, total: int, num_tiles: int) -> Column:
    """Return the ``ntile`` of a position. Tile sizes differ by at most one, larger tiles first."""
    tile_size, remainder = divmod(total, num_tiles)
    row_index = position - 1
    tile = when(
        row_index < remainder * (tile_size + 1),
        integer_divide(row_index, tile_size + 1),
    ).otherwise(integer_divide(row_index - remainder, max(tile_size, 1)))
    return (tile + 1).cast("int")


def tile_label(position: Column, total: int, labels: Sequence[str]) -> Column:
    """Return the label of a position's tile, given one label per tile."""
    return element_at(lit(list(labels)), tile_of(position, total, len(labels)))
