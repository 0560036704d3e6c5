"""Top-k cosine similarity search between a task's in-memory vectors and streamed queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows per side of each matrix multiplication tile.
TILE_ROWS = 1024
# Near-duplicates can tie across a whole tile, so score pairs in batches of this many components.
_VALUES_PER_BATCH = 2**16
# Rounding error in matrix products varies between tiles, but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-12


def to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to avoid overflow when squared."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = to_scaled_matrix(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Points:
    """A batch of (point, first_id, place, vector) rows, in ascending ``place`` order."""

    def __init__(self, rows: pa.RecordBatch, dim: int) -> None:
        self.numbers = rows["point"]
        self.first_ids = rows["first_id"]
        self.places = rows["place"].to_numpy()
        self.matrix = to_scaled_matrix(rows["vector"], dim)
        self.lengths = np.linalg.norm(self.matrix, axis=1)

    def units(self, rows: slice) -> np.ndarray:
        return self.matrix[rows] / self.lengths[rows, None]


def find_top_k_matches(
    queries: pa.RecordBatch, corpus: Points, k: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield (query, point, first_id, score) for each query's top ``k`` within ``window`` positions.

    ``queries`` has the schema and ordering that ``Points`` requires. Ties are broken by the smaller
    first_id, and a pair's score is the same regardless of which task computes it.
    """
    for start in range(0, len(queries), TILE_ROWS):
        query_tile = Points(queries.slice(start, TILE_ROWS), corpus.matrix.shape[1])
        (query_idx, corpus_idx), scores = _find_top_k_pairs(
            query_tile, corpus, k, window
        )
        yield pa.record_batch(
            {
                "query": query_tile.numbers.take(query_idx),
                "point": corpus.numbers.take(corpus_idx),
                "first_id": corpus.first_ids.take(corpus_idx),
                "score": scores,
            }
        )


def _find_top_k_pairs(
    queries: Points, corpus: Points, k: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan the corpus tiles, using each query's k-th best score so far as its pruning threshold."""
    pairs = np.empty((2, 0), np.int64)
    scores = np.empty(0)
    thresholds = np.full(len(queries.places), -np.inf)
    ids = corpus.first_ids.to_numpy()
    for start in range(0, len(ids), TILE_ROWS):
        candidates = _find_candidate_pairs(
            queries, corpus, slice(start, start + TILE_ROWS), thresholds, k, window
        )
        query_idx, corpus_idx = pairs = np.hstack([pairs, candidates])
        scores = np.concatenate(
            [scores, *_compute_exact_scores(queries, corpus, candidates)]
        )
        order = np.lexsort([ids[corpus_idx], -scores, query_idx])
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_best = order[rank == k - 1]
        top_k = order[rank < k]
        thresholds[query_idx[kth_best]] = scores[kth_best]
        pairs, scores = pairs[:, top_k], scores[top_k]
    return pairs, scores


def _find_candidate_pairs(
    queries: Points,
    corpus: Points,
    tile: slice,
    thresholds: np.ndarray,
    k: int,
    window: int,
) -> np.ndarray:
    """Return the (query, corpus) row index pairs in ``tile`` that may rank in the top ``k``."""
    positions = corpus.places[tile]
    query_slice = slice(
        *np.searchsorted(
            queries.places, [positions[0] - window, positions[-1] + window + 1]
        )
    )
    approx_scores = queries.units(query_slice) @ corpus.units(tile).T
    starts = np.searchsorted(positions, queries.places[query_slice] - window)
    ends = np.searchsorted(
        positions, queries.places[query_slice] + window, side="right"
    )

    # For queries with no threshold yet, derive one from the tile rows within their window.
    cutoffs = thresholds[query_slice].copy()
    columns = np.arange(len(positions))
    unset = np.isinf(cutoffs)
    kth = max(len(positions) - k, 0)
    in_window = (starts[unset, None] <= columns) & (columns < ends[unset, None])
    cutoffs[unset] = np.partition(
        np.where(in_window, approx_scores[unset], -1.0), kth, axis=1
    )[:, kth]

    i, j = np.divmod(
        np.flatnonzero(approx_scores >= cutoffs[:, None] - _ROUNDING_TOLERANCE),
        len(positions),
    )
    return np.stack([query_slice.start + i, tile.start + j])[
        :, (starts[i] <= j) & (j < ends[i])
    ]


def _compute_exact_scores(
    queries: Points, corpus: Points, pairs: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = max(_VALUES_PER_BATCH // corpus.matrix.shape[1], 1)
    for start in range(0, pairs.shape[1], batch_size):
        query_idx, corpus_idx = pairs[:, start : start + batch_size]
        dot_products = (queries.matrix[query_idx] * corpus.matrix[corpus_idx]).sum(
            axis=1
        )
        yield dot_products / (queries.lengths[query_idx] * corpus.lengths[corpus_idx])
