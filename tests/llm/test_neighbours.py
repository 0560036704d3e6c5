"""Tests for nearest-neighbour search against brute force, and for Hilbert curve ordering."""

from __future__ import annotations

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm.cosines import Points, find_top_k_matches
from almoner.llm.curves import hilbert_keys
from almoner.llm.neighbours import find_nearest_neighbours
from almoner.llm.queries import nearest_vectors, read_table
from tests.llm.corpus import with_colliding_columns
from tests.tables import rows


def embeddings(spark, records):
    schema = "vec_id long, embedding array<double>"
    return with_colliding_columns(spark.createDataFrame(list(records), schema))


def validate_and_compute_recall(
    neighbours_df, vectors: np.ndarray, query_stride: int
) -> float:
    """Assert that ranks and cosine scores are correct, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(unit_vectors), query_stride)
    results = np.array(sorted(rows(neighbours_df))).reshape(len(query_ids), 5, 4)
    hits = 0
    for query_id, result in zip(query_ids, results):
        cosines = unit_vectors @ unit_vectors[query_id]
        ids = result[:, 2].astype(int)
        cosines[query_id] = -2
        assert result[:, :2].tolist() == [[query_id, rank] for rank in range(1, 6)]
        np.testing.assert_allclose(
            result[:, 3], np.sort(cosines[ids])[::-1], atol=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-cosines)[:5]))
    return hits / (5 * len(query_ids))


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def make_vector_batch(vectors: np.ndarray) -> pa.RecordBatch:
    index_columns = dict.fromkeys(
        ["point", "first_id", "place"], np.arange(len(vectors))
    )
    return pa.record_batch({**index_columns, "vector": vectors.tolist()})


@pytest.mark.parametrize("window", [0, 2, 700, 5_000])
def test_finds_exact_top_k_within_each_window(window):
    vectors = np.random.default_rng(11).normal(size=(3_500, 8))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points = make_vector_batch(vectors)
    corpus_ids = np.arange(300, 3_000)
    matches = find_top_k_matches(points, Points(points.take(corpus_ids), 8), 4, window)
    actual = [
        (row["query"], row["point"]) for batch in matches for row in batch.to_pylist()
    ]
    expected = []
    for query_id, vector in enumerate(unit_vectors):
        candidates = corpus_ids[np.abs(corpus_ids - query_id) <= window]
        expected += [
            (query_id, point)
            for point in candidates[np.argsort(-unit_vectors[candidates] @ vector)[:4]]
        ]
    assert actual == expected


def test_scores_tied_near_duplicates_in_bounded_memory():
    rng = np.random.default_rng(12)
    points = make_vector_batch(
        rng.normal(size=256) + 1e-9 * rng.normal(size=(500, 256))
    )
    tracemalloc.start()
    try:
        n_matches = sum(
            map(len, find_top_k_matches(points, Points(points, 256), 6, 500))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_matches == 6 * 500 and peak_bytes < 64 * 2**20


def test_narrow_window_meets_recall_on_clustered_vectors_including_unsampled_queries(
    spark,
):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 32)).repeat(20, axis=0) + 0.2 * rng.normal(
        size=(6_000, 32)
    )
    corpus_df = embeddings(spark, enumerate(vectors.tolist()))
    search = find_nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 7 = 0"), probe_queries=100
    )
    assert search.window < 60 and search.recall >= 0.96
    assert validate_and_compute_recall(search.neighbours, vectors, 7) >= 0.9


def test_adds_curves_to_reduce_comparisons_on_unclustered_vectors(spark):
    vectors = np.random.default_rng(10).normal(size=(4_000, 32))
    corpus_df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = corpus_df.filter("vec_id % 10 = 0")
    baseline, tuned = (
        find_nearest_neighbours(
            corpus_df, queries_df, curves=4, comparisons_per_row=limit
        )
        for limit in (1e9, 25)
    )
    assert baseline.curves == 4 < tuned.curves
    assert tuned.curves * tuned.window < 0.8 * baseline.curves * baseline.window
    assert validate_and_compute_recall(tuned.neighbours, vectors, 10) >= 0.9


def test_meets_target_recall_on_sample_embeddings(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    embedding_rows = rows(
        read_table(spark, data_dir, "embeddings").orderBy("vec_id"), "embedding"
    )
    assert (
        validate_and_compute_recall(
            nearest_vectors(spark, data_dir), np.array(embedding_rows)[:, 0], 50
        )
        >= 0.9
    )


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark, as_if_large):
    random_vectors = np.random.default_rng(9).normal(size=(3_000, 4)).tolist()
    corpus_df = embeddings(
        spark, ((n, random_vectors[n] if n % 3 else [1.0] * 4) for n in range(3_000))
    )
    neighbours_df = find_nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id in (3, 2700)"), k=3
    ).neighbours
    assert sorted(rows(neighbours_df, "query_id", "rank", "vec_id")) == [
        *[(3, 1, 0), (3, 2, 6), (3, 3, 9)],
        *[(2_700, 1, 0), (2_700, 2, 3), (2_700, 3, 6)],
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_records = [
        (1, [1e-200, 0.0]),
        (2, [0.0, 1e200]),
        (3, [-2.0]),
        (4, [3.0, 4.0]),
        (4, [3.0, 4.0]),
    ]
    corpus_df = embeddings(
        spark,
        [
            *valid_records,
            (4, [0.0, 1.0]),
            (None, [1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    queries_df = corpus_df.filter("vec_id = 1 or vec_id >= 10").union(
        embeddings(spark, [(7, [0.0, -5.0])])
    )
    assert sorted(rows(find_nearest_neighbours(corpus_df, queries_df).neighbours)) == [
        *[(1, 1, 4, 0.6), (1, 2, 2, 0.0), (1, 3, 3, -1.0)],
        *[(7, 1, 1, 0.0), (7, 2, 3, 0.0), (7, 3, 4, -0.8), (7, 4, 2, -1.0)],
    ]


@pytest.mark.parametrize("records", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, records):
    corpus_df = embeddings(spark, records)
    assert find_nearest_neighbours(corpus_df, corpus_df).neighbours.isEmpty()
