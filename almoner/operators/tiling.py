"""A many-to-many join whose work is cut into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from almoner.operators.skew import join_using, lookup_join
from almoner.operators.stacking import union_by_name
from almoner.session import materialize, shuffle_partitions

TILE_ROWS = 2_000


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on ``key`` and ``condition``, for sides that are cheap to read again.

    The work on a key is the product of its rows on both sides, so a key can swamp a task while
    holding too few rows to look skewed. Such a key is cut into a grid of tiles with about
    ``tile_rows`` rows a side, and the tiles are spread over the cluster. No match is left out.
    """
    sides = union_by_name(
        side.select(key, lit(side_is_left).alias("is_left"))
        for side, side_is_left in ((left, True), (right, False))
    )
    grids = materialize(
        sides.groupBy(key)
        .agg(
            ceil(count_if("is_left") / tile_rows).alias("_rows"),
            ceil(count_if(~col("is_left")) / tile_rows).alias("_columns"),
        )
        .filter(col("_rows") * col("_columns") > 1)
    )
    keys = [key]
    if not grids.isEmpty():
        left = _replicate_to_tiles(left, grids, key, own="_row", across="_column")
        right = _replicate_to_tiles(right, grids, key, own="_column", across="_row")
        keys += ["_row", "_column"]
    # A fixed number of tasks: small inputs would be merged into few, however large the output.
    tasks = shuffle_partitions(left.sparkSession)
    left, right = left.repartition(tasks, *keys), right.repartition(tasks, *keys)
    return join_using(left, right.hint("merge"), keys, "inner", condition).drop(
        "_row", "_column"
    )


def _replicate_to_tiles(
    side: DataFrame, grids: DataFrame, key: str, own: str, across: str
) -> DataFrame:
    """Put each row in one band of its key's grid, and copy it to every tile of that band."""
    bands, tiles = (coalesce(f"{axis}s", lit(1)) for axis in (own, across))
    return lookup_join(side, grids, [key]).select(
        *side.columns,
        pmod(xxhash64(*side.columns), bands).alias(own),
        explode(sequence(lit(0), tiles - 1)).alias(across),
    )
