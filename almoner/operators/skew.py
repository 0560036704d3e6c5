"""Joins and group aggregates that handle data skew by salting hot keys.

Hot keys are detected by sampling, and only those are salted. Sampling affects partitioning, never
results. Adaptive query execution is not enough, because it does not split a skewed join when one
side comes directly from an aggregation, as summaries do.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from almoner.session import estimated_bytes, shuffle_partitions

# Target sample size, in bytes on disk. Duplicate rows compress very well, so a table whose
# estimated size is below this is counted in full.
SAMPLED_BYTES = 2**20
MIN_SAMPLE_FRACTION = 0.002
# Minimum rows per key: in the sample for a reliable estimate, and in total to be salted.
MIN_SAMPLED_ROWS = 20
MIN_HOT_ROWS = 256
SALTS_PER_PARTITION = 8
TILES_PER_PARTITION = 32
# Hashing a few leading columns distinguishes most rows and still lets Spark prune the others.
SALTED_COLUMNS = 4

# Maps the hash of each key that is too frequent for one task to its salt count.
HotKeys = Mapping[int, int]
NO_HOT_KEYS: HotKeys = MappingProxyType({})
# The hot keys of the left and right sides of a many-to-many join.
JoinHotKeys = tuple[HotKeys, HotKeys]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would fill over half of an average shuffle partition on their own.

    There are at most two such keys per partition, which bounds the rows collected to the driver.
    Salt counts are proportional to key frequency, which bounds replication on the other side of a
    join. This scans the key columns of ``df`` once, so pass a table or a materialized DataFrame.
    """
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLED_BYTES / max(estimated_bytes(df), 1))
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    top_keys = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .filter(col("count") >= max(MIN_SAMPLED_ROWS, MIN_HOT_ROWS * fraction))
        .orderBy(desc("count"))
        .take(2 * num_partitions + 1)
    )
    sample_counts = dict(top_keys)
    sample_size = sample_counts.pop(None, 0)
    # Use powers of two so that any row's salt count takes only a few set lookups to find.
    return {
        key_hash: 1
        << (
            SALTS_PER_PARTITION * num_partitions * row_count // sample_size
        ).bit_length()
        for key_hash, row_count in sample_counts.items()
        if 2 * num_partitions * row_count > sample_size
    }


def find_join_hot_keys(left: DataFrame, right: DataFrame, key: str) -> JoinHotKeys:
    """Return per-side salt counts for keys whose join output exceeds half an average partition."""
    num_partitions = shuffle_partitions(left.sparkSession)
    tagged_keys = left.selectExpr(f"xxhash64({key}) AS key", "true AS is_left").union(
        right.filter(isnotnull(key)).selectExpr(f"xxhash64({key})", "false")
    )
    top_keys = (
        tagged_keys.groupBy("key")
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .selectExpr("*", "greatest(lefts, 1) * double(greatest(rights, 1)) AS pairs")
        # Collapse keys too small to salt into one row, so they still count toward the total.
        .groupBy(F.expr(f"if(pairs < {MIN_HOT_ROWS}, NULL, key) AS key"))
        .agg(F.expr("sum(pairs) AS pairs"), F.expr("max(lefts)"), F.expr("max(rights)"))
        .orderBy(isnotnull("key"), desc("pairs"))
        .take(SALTS_PER_PARTITION * num_partitions)
    )
    total_pairs = sum(row.pairs for row in top_keys)
    hot_left, hot_right = {}, {}
    for key_hash, pair_count, left_count, right_count in top_keys:
        if key_hash is not None and 2 * num_partitions * pair_count > total_pairs:
            # Halve the longer side of the tiles at each step to minimize row replication.
            left_salts = right_salts = 1
            while (
                left_salts * right_salts * total_pairs
                < TILES_PER_PARTITION * num_partitions * pair_count
            ):
                if left_count / left_salts >= right_count / right_salts:
                    left_salts = hot_left[key_hash] = 2 * left_salts
                else:
                    right_salts = hot_right[key_hash] = 2 * right_salts
    return hot_left, hot_right


def is_hot(keys: Sequence[str], hot_keys: Iterable[int]) -> Column:
    return xxhash64(*keys).isin(*hot_keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot_left: HotKeys = NO_HOT_KEYS,
    hot_right: HotKeys = NO_HOT_KEYS,
    condition: Column | None = None,
    spread: bool = False,
) -> DataFrame:
    """Join on ``keys``, salting each side's hot keys and replicating the other side's matches.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Hot keys on the right require an inner
    join, or a left join without ``condition``, and must be non-null and present in ``right``.
    ``spread`` repartitions explicitly so Spark does not coalesce a small input into a few tasks.
    """
    if hot_right and not (how == "inner" or (how == "left" and condition is None)):
        raise ValueError(f"cannot scatter the right side of this {how} join")
    salt_cols = []
    if hot_left:
        left = _with_salt(left, keys, hot_left, "_left_salt")
        right = _explode_salts(right, keys, hot_left, "_left_salt")
        salt_cols.append("_left_salt")
    if hot_right:
        left = _explode_salts(left, keys, hot_right, "_right_salt")
        right = _with_salt(right, keys, hot_right, "_right_salt")
        right = right.withColumn("_matched", lit(True))
        salt_cols.append("_right_salt")
    if spread and salt_cols:
        num_partitions = shuffle_partitions(left.sparkSession)
        left = left.repartition(num_partitions, *keys, *salt_cols)
        right = right.repartition(num_partitions, *keys, *salt_cols).hint("merge")
    joined = join_using(left, right, [*keys, *salt_cols], how, condition)
    if hot_right:
        # Drop left replicas whose salt has no right rows; the key matches under another salt.
        joined = joined.filter(col("_matched") | ~is_hot(keys, hot_right))
    return joined.drop("_matched", *salt_cols) if salt_cols else joined


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per key."""
    return salted_join(
        rows, lookup, keys, how, hot_left=find_hot_keys(rows, keys), condition=condition
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: JoinHotKeys | None = None
) -> DataFrame:
    """Left join two DataFrames that may both have many rows per key.

    A key's output size is the product of its row counts, so it can overload a task without being
    frequent on either side. Both sides are therefore counted in full, and hot keys are spread over
    a grid of salts. Pass tables or materialized DataFrames, or supply ``hot_keys`` by calling
    ``find_join_hot_keys`` on their source tables.
    """
    hot_left, hot_right = hot_keys or find_join_hot_keys(left, right, key)
    if hot_left:
        left = _with_duplicate_index(left, "_left_row")
    if hot_right:
        right = _with_duplicate_index(right, "_right_row")
    joined = salted_join(
        left, right, [key], hot_left=hot_left, hot_right=hot_right, spread=True
    )
    return joined.drop("_left_row", "_right_row")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row, grouping by the non-null ``keys``.

    A window needs only one shuffle, but processes each group in a single task. Hot keys are
    therefore salted, and their values are aggregated separately and joined back.
    """

    def with_window_aggregates(rows: DataFrame, *salt: str) -> DataFrame:
        window = Window.partitionBy(*keys, *salt)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return with_window_aggregates(df)
    agg_struct = struct(*(expr.alias(name) for name, expr in aggregates.items()))
    # Safe to broadcast: one row per hot key, and at most two hot keys per shuffle partition.
    hot_aggregates = broadcast(
        df.filter(is_hot(keys, hot_keys)).groupBy(*keys).agg(agg_struct.alias("_hot"))
    )
    salted = _with_salt(df, keys, hot_keys, "_salt")
    joined = with_window_aggregates(salted, "_salt").join(
        hot_aggregates, list(keys), "left"
    )
    agg_cols = (coalesce(f"_hot.{name}", name).alias(name) for name in aggregates)
    return joined.select(*df.columns, *agg_cols)


def join_using(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on same-named ``keys`` and an optional condition, keeping the left key columns."""
    if condition is None:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*right_aliases.values())


def _with_duplicate_index(df: DataFrame, name: str) -> DataFrame:
    """Prepend a unique row id so that duplicate rows are spread across salts.

    Sorting first keeps the ids deterministic across task retries.
    """
    sorted_df = df.sortWithinPartitions(*df.columns)
    return sorted_df.select(monotonically_increasing_id().alias(name), "*")


def _with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt: str
) -> DataFrame:
    # The partition id spreads duplicate rows across salts. Unlike a random salt, this one is
    # deterministic, so a task retry cannot drop or duplicate rows.
    row_hash = F.hash(spark_partition_id(), *df.columns[:SALTED_COLUMNS])
    return df.withColumn(salt, pmod(row_hash, _salt_count(keys, hot_keys)))


def _explode_salts(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt: str
) -> DataFrame:
    return df.withColumn(
        salt, explode(sequence(lit(0), _salt_count(keys, hot_keys) - 1))
    )


def _salt_count(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    count_cases = (
        when(
            is_hot(
                keys,
                (key_hash for key_hash in hot_keys if hot_keys[key_hash] == num_salts),
            ),
            num_salts,
        )
        for num_salts in sorted(set(hot_keys.values()))
    )
    return coalesce(*count_cases, lit(1))
