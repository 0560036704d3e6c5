"""Tests for source mixing against iterative quota redistribution, and for dependent rounding guarantees."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from almoner.llm.mixing import plan_mix, resample_by_plan
from almoner.llm.queries import plan_default_mix
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, with_colliding_columns, split_words
from tests.tables import row_multiset, rows

SCHEMA = "doc_id long, text string, source string"


def make_corpus_df(spark, records):
    return with_colliding_columns(spark.createDataFrame(records, SCHEMA))


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def redistribute_quotas(sizes: Counter, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        unit_quota = (total - sum(capped.values())) / sum(uncapped_weights.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped_weights.items()
            if unit_quota * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: unit_quota * weight
                for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_sources_reach_targets_within_half_their_largest_document(spark, as_if_large):
    rng = random.Random(5)
    sources = ["big"] * 12 + [
        "Zeta",
        "ärm",
        "ärm",
        "mid",
        "mid",
        "mid",
        "mid",
        "",
        None,
        None,
    ]
    docs = [(n, "w " * rng.randint(1, 200), rng.choice(sources)) for n in range(3_000)]
    docs += [(*doc, "mid") for doc in EDGE_CASE_DOCUMENTS] + [(5_000, None, "hollow")]
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_quotas(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5 * sizes.total()
    )

    plan = plan_default_mix(make_corpus_df(spark, docs)).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in plan) == Counter(docs)
    for row in plan:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6 for s in sizes
    )


def test_redistributes_quotas_across_skewed_sources_until_none_exceeds_cap(spark):
    sizes = Counter({f"site{n:04d}": 1 + 20_000 // (n + 1) for n in range(2_000)})
    docs_df = make_corpus_df(
        spark, [(n, "w " * size, site) for n, (site, size) in enumerate(sizes.items())]
    )
    targets = redistribute_quotas(
        sizes, dict(zip(sizes, cycle([3, 1, 2]))), 1.5 * sizes.total()
    )
    assert dict(rows(plan_default_mix(docs_df), "source", "target")) == pytest.approx(
        targets, rel=1e-12
    )


def test_sampling_is_unbiased_by_length_and_independent_of_partitioning(spark):
    docs_df = make_corpus_df(
        spark, [(n, "w " * (1, 30)[n % 2], "only") for n in range(6_000)]
    )
    options = {"weights": make_weights_df(spark, only=1), "scale": 0.3, "fan_in": 10}
    plan_df = plan_mix(docs_df, **options)
    size_counts = row_multiset(resample_by_plan(plan_df), "size")
    assert size_counts[1,] == pytest.approx(900, abs=90) and size_counts[
        30,
    ] == pytest.approx(900, abs=90)
    assert abs(size_counts[1,] + 30 * size_counts[30,] - 0.3 * 93_000) <= 15

    copies = row_multiset(plan_df, "doc_id", "copies")
    assert (
        row_multiset(plan_mix(docs_df.repartition(5), **options), "doc_id", "copies")
        == copies
    )
    assert (
        row_multiset(plan_mix(docs_df, **options, seed=1), "doc_id", "copies") != copies
    )


def test_skips_sources_without_weight_and_caps_others_at_max_epochs(spark):
    docs_df = make_corpus_df(
        spark, [(1, "a b", "in"), (2, "c " * 50, "out"), (3, "d", "zero")]
    )
    plan_df = plan_mix(
        docs_df,
        make_weights_df(spark, **{"in": 1, "zero": 0, "absent": 9}),
        max_epochs=3,
    )
    assert sorted(rows(plan_df, "doc_id", "target", "copies")) == [
        (1, 6, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert plan_default_mix(make_corpus_df(spark, [])).isEmpty()
