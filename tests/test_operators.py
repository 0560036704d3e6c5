"""Tests comparing distributed operators with single-task Spark or brute-force Python versions."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from almoner.operators.asof import as_of_join
from almoner.operators.components import with_component
from almoner.operators.ranking import rank_rows, tile_of
from almoner.operators.rollup import Rollup
from almoner.operators.selection import find_key_at_position
from almoner.operators.sequences import build_state_periods
from almoner.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    with_group_aggregates,
)
from almoner.operators.tiling import tiled_join
from tests.tables import row_multiset, make_df, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, size: int, column: str, seed: int = 0):
    """Build a (key, column) DataFrame with key 0 in about half the rows and some null keys."""
    rng = Random(seed)
    keys = (
        rng.choice([0] * 10 + [None] + [rng.randrange(200)] * 9) for _ in range(size)
    )
    return make_df(
        spark, f"key int, {column} int", [(key, rng.randrange(50)) for key in keys]
    )


def max_partition_share(df) -> float:
    partition_sizes = row_multiset(df.select(spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_rank_rows_matches_row_number(spark, size):
    df = make_skewed_df(spark, size, "value")
    order = [desc("key"), "value"]
    ranking = rank_rows(df, order)
    assert ranking.total == size
    assert row_multiset(ranking.rows) == row_multiset(
        df.withColumn("n", row_number().over(Window.orderBy(*order)))
    )


def test_rank_rows_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 4_000, 1, 16).select((col("id") * 0).alias("value"))
    assert max_partition_share(rank_rows(duplicates_df, ["value"]).rows) < 0.3


@pytest.mark.parametrize("tiles", [1, 4, 10])
def test_tile_of_matches_ntile(spark, tiles):
    totals = range(1, 32)
    positions_df = make_df(
        spark, "total int, n long", [(t, n + 1) for t in totals for n in range(t)]
    )
    tile = array(*(tile_of(col("n"), total, tiles) for total in totals))[
        col("total") - 1
    ]
    ntile = F.ntile(tiles).over(Window.partitionBy("total").orderBy("n"))
    assert all(
        actual == expected
        for actual, expected in rows(positions_df.select(tile, ntile))
    )


def test_rollup_id_counts_match_count_distinct(spark):
    df = (
        make_skewed_df(spark, 900, "n")
        .dropna()
        .withColumn("id", nullif(col("n") % 7, lit(0)))
    )
    conditions = {"every": lit(True), "some": col("n") > 40}
    rollup = Rollup(
        "key", "id", measures={}, id_counts=conditions, value_counts={}, derived={}
    )
    distinct_counts = (
        count_distinct(when(condition, col("id"))) for condition in conditions.values()
    )
    assert row_multiset(rollup.over(df)) == row_multiset(
        df.groupBy("key").agg(*distinct_counts)
    )


@pytest.mark.parametrize(
    "sample_rows", [40, 10_000], ids=["several passes", "one pass"]
)
def test_find_key_at_position_matches_full_sort(spark, sample_rows):
    weighted_df = make_skewed_df(spark, 600, "places").withColumn(
        "places", col("places") % 3 + 1
    )
    keys = [
        key for key, weight in rows(weighted_df.orderBy("key")) for _ in range(weight)
    ]
    for position in (1, keys.index(0) + 1, len(keys) * 4 // 5, len(keys)):
        key = keys[position - 1]
        result = find_key_at_position(weighted_df, position, len(keys), sample_rows)
        assert result == (key, keys.index(key), keys.count(key))


def test_find_hot_keys_returns_only_skewed_keys(spark):
    keys_df = spark.range(9_000).select(
        when(col("id") % 3 > 0, col("id") % 1000).alias("key")
    )
    [(null_hash,)] = rows(
        keys_df.filter("key IS NULL").select(xxhash64("key")).limit(1)
    )
    assert find_hot_keys(keys_df, ["key"]) == {null_hash: 32}
    assert find_hot_keys(keys_df.dropna(), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    fact_df = make_skewed_df(spark, 400, "a")
    lookup_df = make_skewed_df(spark, 60, "b", seed=1)
    assert row_multiset(lookup_join(fact_df, lookup_df, ["key"], how)) == row_multiset(
        fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_hot_key_on_both_sides(spark, how):
    left = make_skewed_df(spark, 100, "a")
    right = make_skewed_df(spark, 30, "b", seed=1)
    hot_keys = {
        "hot_left": find_hot_keys(left, ["key"]),
        "hot_right": find_hot_keys(right, ["key"]),
    }
    assert row_multiset(
        salted_join(left, right, ["key"], how, **hot_keys)
    ) == row_multiset(left.join(right, "key", how))


def test_anti_join_rejects_salting_right_side(spark):
    with pytest.raises(ValueError, match="cannot scatter"):
        salted_join(
            spark.range(1), spark.range(1), ["id"], "left_anti", hot_right={1: 2}
        )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    fact_df = make_skewed_df(spark, 4_000, "a")
    key_counts_df = fact_df.groupBy("key").count()
    assert max_partition_share(fact_df.join(key_counts_df, "key")) > 0.5
    assert (
        max_partition_share(lookup_join(fact_df, key_counts_df, ["key"], "inner")) < 0.3
    )


@pytest.mark.parametrize("least_key", [0, 1], ids=["hot", "even"])
def test_group_aggregates_match_window_aggregates(spark, least_key):
    df = make_skewed_df(spark, 900, "value").filter(col("key") >= least_key)
    expected_df = df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert row_multiset(
        with_group_aggregates(df, ["key"], {"total": F.sum("value")})
    ) == row_multiset(expected_df)


def test_tiled_join_matches_plain_join_and_balances_partitions(spark):
    left = make_skewed_df(spark, 300, "a")
    right = make_skewed_df(spark, 200, "b", 1)
    condition = expr("a < b")
    joined_df = tiled_join(left, right, "key", condition, tile_rows=10)
    assert row_multiset(joined_df) == row_multiset(
        left.join(right, "key").filter(condition)
    )
    assert max_partition_share(joined_df) < 0.3


@pytest.mark.parametrize(
    "bounds",
    [
        {"max_age_days": 365},
        {"max_age_days": 0},
        {"usual_dates": (date(2003, 1, 1), date(2006, 1, 1))},
    ],
)
def test_as_of_join_matches_brute_force_search(spark, bounds):
    rng = Random(0)

    def generate_date() -> date | None:
        offset = timedelta(days=365 * rng.randrange(10) + rng.randrange(3))
        return rng.choices(
            [date(2000, 1, 1) + offset, date(1900, 1, 1), None], [20, 1, 1]
        )[0]

    gifts = [
        (n, rng.choice([0, rng.randrange(12)]), generate_date()) for n in range(400)
    ]
    events = [
        (rng.randrange(10), generate_date(), rng.choice([None, 1, 2]))
        for _ in range(80)
    ]

    def find_latest_event(key: int, gift_date: date | None) -> tuple:
        candidates = [
            (event_date, tag)
            for event_key, event_date, tag in events
            if event_key == key and gift_date and event_date
            if 0 <= (gift_date - event_date).days <= bounds.get("max_age_days", 10**6)
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] or 0),
            default=(None, None),
        )

    joined_df = as_of_join(
        make_df(spark, "n int, key int, day date", gifts),
        make_df(spark, "key int, since date, tag int", events),
        "key",
        "day",
        "since",
        **bounds,
    )
    assert sorted(rows(joined_df)) == [
        (n, key, gift_date, *find_latest_event(key, gift_date))
        for n, key, gift_date in gifts
    ]


@pytest.mark.parametrize(
    "edges_per_task", [60, 10_000], ids=["many passes", "one pass"]
)
def test_connected_components_of_chain_star_and_disjoint_pairs(spark, edges_per_task):
    rng = Random(0)
    names = [f"n{number}" for number in rng.sample(range(10**6), 500)]
    chain = names[:300]
    star = names[300:400]
    paired = names[400:480]
    isolated = names[480:]
    pairs = list(zip(paired[::2], paired[1::2]))
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:]), *pairs]
    rng.shuffle(edges)

    nodes_df = make_df(spark, "node string", [(name,) for name in names])
    components_df = with_component(
        nodes_df, "node", make_df(spark, "a string, b string", edges), edges_per_task
    )
    groups = rows(components_df.groupBy("component").agg(collect_list("node")))
    assert all(component in members for component, members in groups)
    expected = [chain, star, *pairs, *([name] for name in isolated)]
    assert sorted(sorted(members) for _, members in groups) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("stickiness", [0.3, 0.99], ids=["restless", "steady"])
def test_state_periods_match_sequential_replay(spark, stickiness):
    rng, state, events = Random(0), "a", []
    for step in range(1_200):
        state = state if rng.random() < stickiness else rng.choice(["a", "b", None])
        key = rng.choice([0, 0, rng.randrange(100)])
        events.append((key, step**5, state, rng.choice([None, step, step])))

    expected = []
    for key, key_events in groupby(sorted(events), key=lambda event: event[0]):
        transitions = [
            next(run) for _, run in groupby(key_events, key=lambda event: event[2])
        ]
        ends = [(transition[3],) for transition in transitions[1:]] + [None]
        periods = [
            (transition, end)
            for transition, end in zip(transitions, ends)
            if transition[2] is not None
        ]
        expected += [
            (*transition, number, end)
            for number, (transition, end) in enumerate(periods, 1)
        ]

    df = make_df(spark, "key int, step long, state string, time int", events)
    assert (
        sorted(rows(build_state_periods(df, "key", "step", "state", "time")))
        == expected
    )
