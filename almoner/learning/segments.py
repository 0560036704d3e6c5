"""K-means clustering of prospects by affinity and propensity score.

Scores are small integers, so any population has only a few dozen distinct points (at most 135
under the default rules). Spark counts the people at each point. Weighted k-means on those points
is equivalent to k-means on the full population and avoids a full scan per iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, lit, struct

from almoner.codes import GRADES, CONSTITUENT_ID
from almoner.model.scoring import AFFINITY, PROPENSITY
from almoner.model.unified import GRADE

SEGMENT_INPUT_COLUMNS = (CONSTITUENT_ID, AFFINITY, PROPENSITY, GRADE)
RANDOM_STARTS = 50


def prospect_segments(people: DataFrame) -> DataFrame:
    """Assign each person in the person model to one of four segments, with 'A' scoring highest.

    The segments' inertia (within-cluster sum of squares) is no higher than that of the grades,
    because the grade centroids are one of the initializations.
    """
    score_counts = sorted(people.groupBy(AFFINITY, PROPENSITY, GRADE).count().collect())
    centroids = _fit_kmeans(
        np.array([row[:2] for row in score_counts], dtype=float),
        np.array([row["count"] for row in score_counts], dtype=float),
        np.array([row[GRADE] for row in score_counts]),
    )
    candidates = []
    for label, (affinity, propensity) in zip(GRADES, centroids.tolist()):
        dx = col(AFFINITY) - affinity
        dy = col(PROPENSITY) - propensity
        candidates.append(
            struct(
                (dx * dx + dy * dy).alias("distance"),
                lit(label).alias("segment"),
                lit(affinity).alias("centre_affinity"),
                lit(propensity).alias("centre_propensity"),
            )
        )
    assigned = people.select(
        *SEGMENT_INPUT_COLUMNS, array_min(array(*candidates)).alias("nearest")
    )
    return assigned.select(*SEGMENT_INPUT_COLUMNS, "nearest.*").drop("distance")


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, grades: np.ndarray
) -> np.ndarray:
    """Return the lowest-inertia centroids over several initializations, highest score first."""
    if not len(points):
        return np.zeros((1, 2))
    unique_points = np.unique(points, axis=0)
    if len(unique_points) <= len(GRADES):
        return _sort_centroids_by_score(unique_points)
    rng = np.random.default_rng(0)
    initializations = [
        _compute_centroids(points, weights, grades),
        *(
            rng.choice(unique_points, len(GRADES), replace=False)
            for _ in range(RANDOM_STARTS)
        ),
    ]
    return min(
        (_run_lloyd_iterations(points, weights, init) for init in initializations),
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters at the farthest point."""
    while True:
        updated = _compute_centroids(
            points, weights, _squared_distances(points, centroids).argmin(axis=1)
        )
        while len(updated) < len(GRADES):
            updated = np.vstack(
                [
                    updated,
                    points[_squared_distances(points, updated).min(axis=1).argmax()],
                ]
            )
        updated = _sort_centroids_by_score(updated)
        if np.array_equal(updated, centroids):
            return centroids
        centroids = updated


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    masks = (labels == label for label in np.unique(labels))
    return np.array(
        [np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _sort_centroids_by_score(centroids: np.ndarray) -> np.ndarray:
    return centroids[np.lexsort((-centroids[:, 0], -centroids.sum(axis=1)))]
