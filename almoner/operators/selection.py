"""Select a table's k-th smallest key without a full sort (Floyd and Rivest, 1975)."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import accumulate, count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rand, when

from almoner.session import materialize

SAMPLE_ROWS = 8_192


class KeyPosition(NamedTuple):
    """A key, the total weight of all smaller keys (``before``) and its own weight (``places``)."""

    key: Any
    before: int
    places: int


def find_key_at_position(
    df: DataFrame, position: int, total_weight: int, sample_size: int = SAMPLE_ROWS
) -> KeyPosition:
    """Find the key at a 1-based ``position`` in (key, weight) rows summing to ``total_weight``.

    Keys are ordered ascending, nulls first. Each pass samples about ``sample_size`` rows to pick
    two pivots around the position, then sums the weight per key range to narrow the search by
    roughly 20x. Sampling affects only the number of passes, never the result.
    """
    df, offset = df.toDF("key", "places"), 0
    for seed in count():
        sample = Counter()
        for key, weight in df.filter(
            rand(seed) * total_weight < sample_size * df.places
        ).collect():
            sample[key] += max(weight, total_weight // sample_size)
        keys = sorted(sample, key=lambda key: (key is not None, key))
        cumulative_weights = list(accumulate(sample[key] for key in keys))
        if total_weight <= sample_size:
            index = bisect_left(cumulative_weights, position - offset)
            return KeyPosition(
                keys[index],
                offset + cumulative_weights[index] - sample[keys[index]],
                sample[keys[index]],
            )
        if not keys:
            continue

        quantile = (position - offset) / total_weight
        margin = 2 / sample_size**0.5
        quantile_bounds = quantile - margin, min(quantile + margin, 1)
        low, high = (
            keys[bisect_left(cumulative_weights, bound * cumulative_weights[-1])]
            for bound in quantile_bounds
        )
        range_expr = _compare_key(df.key, low) + _compare_key(df.key, high)
        range_weights = df.groupBy(range_expr).agg(F.sum("places"))
        for range_id, total_weight in sorted(range_weights.collect()):
            if position <= offset + total_weight:
                break
            offset += total_weight
        if range_id % 2 or (range_id == 2 and low == high):
            return KeyPosition(low if range_id < 3 else high, offset, total_weight)
        df = materialize(df.filter(range_expr == range_id))


def is_after(key: Column, value: Any) -> Column:
    """Return whether ``key`` sorts after ``value``, with nulls first."""
    return key.isNotNull() if value is None else coalesce(key > lit(value), lit(False))


def _compare_key(key: Column, value: Any) -> Column:
    """Return 0 if ``key`` sorts before ``value``, 1 if equal and 2 if after."""
    return (
        when(is_after(key, value), 2).when(key.eqNullSafe(lit(value)), 1).otherwise(0)
    )
