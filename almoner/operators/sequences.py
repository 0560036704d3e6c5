"""Build state periods from per-key event sequences, with handling for skewed keys."""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from almoner.functions.numbers import flag
from almoner.operators.skew import find_hot_keys, is_hot
from almoner.session import materialize, shuffle_partitions


def build_state_periods(
    events: DataFrame, key: str, order_col: str, state_col: str, time_col: str
) -> DataFrame:
    """Return the events at which a key transitions to a new, non-null state.

    A null state ends the current period without starting another. ``order_col`` must be numeric
    and unique within a key; nulls sort first. Two columns are added: ``number``, the 1-based
    period number per key, and ``ended``, which is null for an open period and otherwise a struct
    whose ``at`` field is the time of the event that ended the period.

    A window partitioned by key alone would process a hot key in a single task. Hot keys are
    therefore split into contiguous blocks of ``order_col``. Windows run per block, using boundary
    values computed from the preceding and following blocks.
    """
    events = materialize(events)
    hot_keys = find_hot_keys(events, [key])
    if hot_keys:
        is_hot_key = is_hot([key], hot_keys)
        block_events = _with_block(events, is_hot_key, order_col)
        context = _block_context(
            block_events.filter(is_hot_key), key, order_col, state_col, time_col
        )
        block_events = block_events.join(context, [key, "_block"], "left")
        state_before, periods_before, end_after = map(col, context.columns[2:])
    else:
        block_events = events.withColumn("_block", lit(0))
        state_before = periods_before = end_after = lit(None)

    block_window = Window.partitionBy(key, "_block").orderBy(order_col)
    previous_state = when(
        F.row_number().over(block_window) == 1, state_before
    ).otherwise(lag(state_col).over(block_window))
    transitions = block_events.withColumn(
        "_same", col(state_col).eqNullSafe(previous_state)
    ).filter(~col("_same"))
    return transitions.select(
        *events.columns,
        (count(state_col).over(block_window) + zeroifnull(periods_before)).alias(
            "number"
        ),
        coalesce(lead(_wrap_event_time(time_col)).over(block_window), end_after).alias(
            "ended"
        ),
    ).filter(isnotnull(state_col))


def _wrap_event_time(time_col: str) -> Column:
    """Wrap the event time in a struct to distinguish a null time from a missing event."""
    return struct(col(time_col).alias("at"))


def _with_block(events: DataFrame, is_hot_key: Column, order_col: str) -> DataFrame:
    """Assign hot-key events to blocks by quantile of ``order_col``, and all others to block 0."""
    num_blocks = max(2, shuffle_partitions(events.sparkSession))
    bucketizer = QuantileDiscretizer(
        numBuckets=num_blocks,
        relativeError=0.1 / num_blocks,
        inputCol=order_col,
        outputCol="_block",
    ).fit(events.filter(is_hot_key))
    block_id = zeroifnull(when(is_hot_key, col("_block").cast("int")))
    return bucketizer.transform(events).withColumn("_block", block_id)


def _block_context(
    block_events: DataFrame, key: str, order_col: str, state_col: str, time_col: str
) -> DataFrame:
    """Compute the prior state, prior period count and first later transition per key and block."""
    block_window = Window.partitionBy(key, "_block").orderBy(order_col)
    row_number = F.row_number().over(block_window)
    is_inner_transition = (row_number > 1) & ~col(state_col).eqNullSafe(
        lag(state_col).over(block_window)
    )
    block_summaries = (
        block_events.withColumns(
            {"place": row_number, "inner_turn": is_inner_transition}
        )
        .groupBy(key, "_block")
        .agg(
            min_by(state_col, "place").alias("first_state"),
            min_by(_wrap_event_time(time_col), "place").alias("first_moment"),
            max_by(state_col, "place").alias("last_state"),
            min_by(
                _wrap_event_time(time_col), when(col("inner_turn"), col("place"))
            ).alias("inner_end"),
            count_if(col("inner_turn") & isnotnull(state_col)).alias("inner_periods"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_blocks = preceding_blocks.orderBy(desc("_block"))
    starts_with_transition = ~col("first_state").eqNullSafe(col("_state_before"))
    period_count = col("inner_periods") + flag(
        starts_with_transition & isnotnull("first_state")
    )
    first_transition = when(starts_with_transition, col("first_moment")).otherwise(
        col("inner_end")
    )
    return block_summaries.withColumn(
        "_state_before", lag("last_state").over(key_window)
    ).select(
        key,
        "_block",
        "_state_before",
        F.sum(period_count).over(preceding_blocks).alias("_periods_before"),
        last(first_transition, ignorenulls=True)
        .over(following_blocks)
        .alias("_end_after"),
    )
