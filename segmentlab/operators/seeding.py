"""K-means centroid initialisation from a bounded number of weighted points."""

import math

import numpy as np

RESTARTS = 24
MAX_ITERATIONS = 300

# Tolerances on the relative decrease in inertia per iteration. All restarts run to the coarse
# tolerance; only the best few are then refined to the fine tolerance.
COARSE_TOLERANCE = 2e-3
FINE_TOLERANCE = 1e-6
RUNS_TO_REFINE = 3


def choose_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Return the inertia and centroids of the best of several k-means++ runs on distinct points."""
    if len(points) <= k:
        return 0.0, points
    rng = np.random.default_rng(seed)
    coords = np.ascontiguousarray(points.T)
    inits = (_greedy_kmeans_plus_plus(coords, weights, k, rng) for _ in range(RESTARTS))
    coarse_runs = [
        _run_lloyd(coords, weights, init, COARSE_TOLERANCE) for init in inits
    ]
    best_runs = sorted(coarse_runs, key=lambda run: run[0])[:RUNS_TO_REFINE]
    refined = [
        _run_lloyd(coords, weights, centroids, FINE_TOLERANCE)
        for _, centroids in best_runs
    ]
    return min(refined, key=lambda run: run[0])


def _squared_distances(coords: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_centroids, n_points)."""
    return sum(np.square(coord - centroids[:, [i]]) for i, coord in enumerate(coords))


def _greedy_kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates and keeps the one that gives the lowest inertia.
    """

    def sample_points(sampling_weights: np.ndarray, count: int) -> np.ndarray:
        cumulative = sampling_weights.cumsum()
        return coords.T[cumulative.searchsorted(rng.random(count) * cumulative[-1])]

    centroids = sample_points(weights, 1)
    min_distances = _squared_distances(coords, centroids)[0]
    while len(centroids) < k:
        candidates = sample_points(weights * min_distances, 2 + int(math.log(k)))
        new_distances = np.minimum(
            min_distances, _squared_distances(coords, candidates)
        )
        best = (new_distances * weights).sum(axis=1).argmin()
        centroids = np.vstack([centroids, candidates[best]])
        min_distances = new_distances[best]
    return centroids


def _run_lloyd(
    coords: np.ndarray, weights: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until the inertia converges or MAX_ITERATIONS is reached."""
    inertia, weighted = math.inf, coords * weights
    for _ in range(MAX_ITERATIONS):
        distances = _squared_distances(coords, centroids)
        prev_inertia = inertia
        inertia = (distances.min(axis=0) * weights).sum()
        if prev_inertia - inertia <= tolerance * inertia:
            break
        labels = distances.argmin(axis=0)
        total_weights = np.bincount(labels, weights, len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coord, len(centroids)) for coord in weighted], axis=1
        )
        centroids = np.divide(
            sums, total_weights, out=centroids.copy(), where=total_weights > 0
        )
    return inertia, centroids
