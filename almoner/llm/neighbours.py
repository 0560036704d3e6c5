"""Approximate nearest neighbour search by cosine similarity using shifted Hilbert curves.

Spark range-sorts the distinct vectors along each curve. Each query is compared with the vectors in
a window around its position, then candidates from all curves are merged and ranked by exact cosine
similarity.

The window size is calibrated against brute-force results for a sample of queries: it is the
smallest that reaches the target recall. Clustered vectors need only a small window. Unstructured
vectors need a fraction of the whole table, but that fraction shrinks faster than the number of
curves grows. The number of curves is therefore doubled while comparisons cost more than sorting.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from almoner.llm.batches import build_list_array, runs
from almoner.llm.cosines import TILE_ROWS, Points, find_top_k_matches, normalize_vectors
from almoner.llm.curves import HilbertCurves
from almoner.llm.documents import staged
from almoner.operators.ranking import rank_rows
from almoner.operators.skew import lookup_join
from almoner.operators.stacking import union_by_name
from almoner.session import shuffle_partitions, apply_checkpointed_steps

# Each curve shuffles its own copy of the vectors, so only this many are searched at a time.
CURVES_PER_BATCH = 4
# Maximum number of vector components a task holds in memory.
BLOCK_VALUES = 2**23
# Above this many comparisons per row and curve, adding curves saves more than their shuffle cost.
COMPARISONS_PER_ROW = 1_000

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MATCH_SCHEMA = "query long, point long, first_id long, score double"


class SearchResult(NamedTuple):
    """Nearest neighbours, with the window radius, estimated recall and number of curves used."""

    neighbours: DataFrame
    window: int
    recall: float
    curves: int


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    curves: int = 16,
    target_recall: float = 0.96,
    fit_rows: int = 2_000,
    probe_queries: int = 256,
    comparisons_per_row: float = COMPARISONS_PER_ROW,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need vec_id and embedding columns. Neighbours are returned as query_id, rank
    (1-based), vec_id and score. The score is double-precision cosine similarity, with ties broken
    by the smaller id. A query never matches its own id. The curves are fitted on at most
    ``fit_rows`` vectors and the window is calibrated on at most ``probe_queries`` queries, but all
    rows are indexed. The number of ``curves`` doubles while the cost per curve exceeds
    ``comparisons_per_row``, trading comparisons for sorting at the same recall.

    Rows with a null id are skipped, as are vectors that are null, all zero or contain a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate ids count once, with their highest
    score. Other columns are ignored, and an empty input produces an empty result.
    """
    spark = corpus.sparkSession
    valid_queries = _filter_valid_vectors(queries)
    points = staged(
        _deduplicate_vectors(_filter_valid_vectors(corpus), valid_queries, k)
    )
    num_points, width, num_queries = points.agg(
        count("*"), F.max(size("vector")), count_if("is_query")
    ).first()
    if not num_queries:
        return SearchResult(spark.createDataFrame([], _RESULT_SCHEMA), 0, 1.0, 0)

    sample = normalize_vectors(_sample_points(points, fit_rows)["vector"], width)
    ordering_iter = (
        staged(
            _compute_curve_positions(
                points, HilbertCurves.fit(sample, curves, curve_seed), num_points, width
            )
        )
        for curve_seed in range(seed, sys.maxsize)
    )
    # Keep one extra match, since the nearest point may contain only the query's own id.
    keep = k + 1
    ground_truth = staged(_find_exact_neighbours(points, probe_queries, keep, width))
    orderings, gaps, cost = [], np.inf, np.inf
    while True:
        for positions in islice(ordering_iter, max(len(orderings), 1)):
            orderings.append(positions)
            gaps = np.minimum(gaps, _compute_position_gaps(ground_truth, positions))
        window = max(keep, int(np.quantile(gaps, target_recall, method="higher")))
        previous_cost = cost
        cost = len(orderings) * window
        if (
            2 * window * num_queries <= comparisons_per_row * num_points
            or cost >= previous_cost
        ):
            break

    def search_curves(indexed_points: DataFrame) -> DataFrame:
        batch_matches = []
        for offset in range(0, curves, CURVES_PER_BATCH):
            curve_batch = indexed_points.withColumn(
                "places", F.slice("places", offset + 1, CURVES_PER_BATCH)
            )
            batch_matches.append(
                staged(
                    _select_top_k(
                        _search_windows(curve_batch, num_points, window, keep, width),
                        keep,
                    )
                )
            )
        return _select_top_k(union_by_name(batch_matches), keep)

    steps = partial(points.join, on="point"), search_curves
    matches = staged(
        _select_top_k(
            union_by_name(
                apply_checkpointed_steps(positions, steps, staged)
                for positions in orderings
            ),
            keep,
        )
    )
    recall = float(np.mean(gaps <= window))
    return SearchResult(
        _resolve_neighbour_ids(matches, points, valid_queries, k),
        window,
        recall,
        curves * len(orderings),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_vectors(corpus: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct vector, with a point id and the vec_ids eligible for the top k.

    Spark prunes duplicate vectors within each task before the shuffle.
    """
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    pruned_corpus = corpus.withColumn("copy", duplicate_rank).filter(
        col("copy") <= k + 1
    )
    return (
        union_by_name(
            [pruned_corpus, queries.select("vector", lit(True).alias("is_query"))]
        )
        .groupBy("vector")
        .agg(
            collect_set("vec_id").alias("ids"),
            F.min("vec_id").alias("first_id"),
            (count("is_query") > 0).alias("is_query"),
        )
        .withColumns(
            {"point": monotonically_increasing_id(), "draw": xxhash64("vector")}
        )
    )


def _sample_points(points: DataFrame, max_rows: int) -> pa.RecordBatch:
    """Sample at most ``max_rows`` points deterministically, regardless of partitioning."""
    hash_cutoff = (
        points.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = points.filter(col("draw") <= hash_cutoff).toArrow()
    return sample.sort_by("draw").combine_chunks().to_batches()[0]


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, num_points: int, width: int
) -> DataFrame:
    """Return (point, places) with each point's zero-based position on every curve."""

    @arrow_udf("array<long>")
    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(normalize_vectors(vectors, width))
        return build_list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    curve_keys = points.select(
        "point", "draw", posexplode(compute_curve_keys("vector")).alias("curve", "key")
    )
    ranked = rank_rows(curve_keys, ["curve", "key", "draw"], keep=["point"]).rows
    global_positions = sort_array(collect_list("position"))
    curve_positions = transform(
        global_positions, lambda position: (position - 1) % num_points
    )
    return ranked.groupBy("point").agg(curve_positions.alias("places"))


def _find_exact_neighbours(
    points: DataFrame, probe_queries: int, keep: int, width: int
) -> DataFrame:
    """Return (query, point) for up to ``keep`` exact neighbours of each sampled query."""
    # Give all points the same position so that any window covers all of them.
    points = points.withColumn("place", lit(0))
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        _sample_points(points.filter("is_query"), probe_queries)
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k_matches(
                broadcast_queries.value, Points(batch, width), keep, window=0
            )

    corpus_points = points.filter("first_id IS NOT NULL").select(
        "point", "first_id", "place", "vector"
    )
    exact_neighbours = _select_top_k(
        corpus_points.mapInArrow(search_brute_force, _MATCH_SCHEMA), keep
    )
    return exact_neighbours.filter(col("query") != col("point")).select(
        "query", "point"
    )


def _compute_position_gaps(ground_truth: DataFrame, positions: DataFrame) -> np.ndarray:
    """Return the minimum position gap across curves for each (query, true neighbour) pair."""
    gap = array_min(zip_with("places", "own_places", lambda a, b: F.abs(a - b)))
    pairs = ground_truth.join(positions, "point").join(
        positions.toDF("query", "own_places"), "query"
    )
    gaps = sorted(pairs.select("query", "point", gap.alias("gap")).collect())
    return np.array([row.gap for row in gaps] or [0])


def _search_windows(
    points: DataFrame, num_points: int, window: int, keep: int, width: int
) -> DataFrame:
    """Partition each curve into blocks and search those that overlap each query's window.

    The block size matches the window, up to the per-task limit, so each query is replicated to
    about three blocks.
    """
    block_rows = max(TILE_ROWS, min(window, BLOCK_VALUES // width))
    position = col("place")
    blocks_per_curve = -(-num_points // block_rows)

    def get_block_id(curve_position: Column) -> Column:
        return col("curve").cast("long") * blocks_per_curve + floor(
            curve_position / block_rows
        )

    def explode_positions(df: DataFrame, is_query: bool) -> DataFrame:
        positions = posexplode("places").alias("curve", "place")
        return df.select(
            "point", "first_id", "vector", lit(is_query).alias("visits"), positions
        )

    start = greatest(position - window, lit(0))
    end = least(position + window, lit(num_points - 1))
    corpus_points = explode_positions(
        points.filter(col("first_id").isNotNull()), is_query=False
    )
    query_points = explode_positions(points.filter("is_query"), is_query=True)
    num_partitions = shuffle_partitions(points.sparkSession)
    return (
        corpus_points.withColumn("block", get_block_id(position))
        .union(
            query_points.withColumn(
                "block", explode(sequence(get_block_id(start), get_block_id(end)))
            )
        )
        .repartitionById(num_partitions, (col("block") % num_partitions).cast("int"))
        .sortWithinPartitions("block", "visits", "place")
        .mapInArrow(partial(_search_blocks, window, keep, width), _MATCH_SCHEMA)
    )


def _search_blocks(
    window: int, keep: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one block's corpus points at a time and stream its query batches against them."""
    chunks = (
        chunk
        for batch in batches
        for chunk in runs(
            batch, 2 * batch["block"].to_numpy() + np.asarray(batch["visits"])
        )
    )
    for _, block_chunks in groupby(chunks, lambda chunk: chunk["block"][0].as_py()):
        corpus_points = None
        for is_query, group in groupby(
            block_chunks, lambda chunk: chunk["visits"][0].as_py()
        ):
            if not is_query:
                corpus_points = Points(pa.concat_batches(list(group)), width)
            elif corpus_points:
                for query_batch in group:
                    yield from find_top_k_matches(
                        query_batch, corpus_points, keep, window
                    )


def _select_top_k(
    matches: DataFrame,
    keep: int,
    query_col: str = "query",
    tiebreak_col: str = "first_id",
) -> DataFrame:
    """Return the top ``keep`` distinct matches per query. Spark also prunes before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy(query_col).orderBy(desc("score"), tiebreak_col)
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= keep).distinct()


def _resolve_neighbour_ids(
    matches: DataFrame, points: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Map matches between deduplicated vectors back to the ``k`` nearest ids for each query."""
    candidates = lookup_join(matches, points.select("point", "ids"), ["point"], "inner")
    candidates = candidates.select("query", explode("ids").alias("vec_id"), "score")
    query_points = points.filter("is_query").select(
        "vector", col("point").alias("query")
    )
    query_id_mapping = lookup_join(
        queries.toDF("query_id", "vector"), query_points, ["vector"], "inner"
    )
    best_scores = (
        lookup_join(
            staged(query_id_mapping.drop("vector")), candidates, ["query"], "inner"
        )
        .filter(col("query_id") != col("vec_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _select_top_k(best_scores, k, "query_id", "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )
