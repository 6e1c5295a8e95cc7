"""In-memory reference implementations of the statistics, and invariant checks for fitted models."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from tests.support.truth import close


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Compute the regularised incomplete beta function I(x; a, b) by its hypergeometric series."""
    if x > (a + 1) / (a + b + 2):
        return 1 - incomplete_beta(1 - x, b, a)
    if x <= 0:
        return 0.0
    total, term, n = 0.0, 1.0, 0
    while term > 1e-17 * total:
        total = total + term
        term = term * x * (a + b + n) / (a + 1 + n)
        n = n + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a


def pearson(df: pd.DataFrame, x: str, y: str) -> tuple:
    """Return the expected ``(n, r, p_value, reject)`` for a Pearson correlation test."""
    complete = df[[x, y]].dropna()
    if len(complete) < 3 or complete.nunique().min() < 2:
        return len(complete), None, None, None
    r = np.corrcoef(complete[x], complete[y])[0, 1]
    return (
        len(complete),
        close(r),
        *_expected_significance(
            incomplete_beta(1 - r * r, (len(complete) - 2) / 2, 0.5)
        ),
    )


def anova(values, groups) -> tuple:
    """Return the expected ``(n, f_stat, p_value, reject)`` for a one-way ANOVA."""
    complete = pd.DataFrame(
        {"value": np.asarray(values), "group": np.asarray(groups)}
    ).dropna()
    n, k = len(complete), complete.group.nunique()
    if k < 2 or complete.groupby("group").value.nunique().max() < 2:
        return n, None, None, None
    fitted = complete.groupby("group").value.transform("mean")
    ss_between = ((fitted - complete.value.mean()) ** 2).sum()
    ss_within = ((complete.value - fitted) ** 2).sum()
    p = incomplete_beta(ss_within / (ss_within + ss_between), (n - k) / 2, (k - 1) / 2)
    return (
        n,
        close(ss_between / (k - 1) / (ss_within / (n - k))),
        *_expected_significance(p),
    )


def _expected_significance(p: float) -> tuple:
    return pytest.approx(p, rel=1e-6, abs=1e-300), p < 0.05


def density(values, bandwidth: float, x: float) -> float:
    z = (x - np.asarray(values)) / bandwidth
    return np.exp(-z * z / 2).mean() / bandwidth / math.sqrt(2 * math.pi)


def min_max_scale(df: pd.DataFrame, train: pd.DataFrame, columns) -> pd.DataFrame:
    columns = list(columns)
    low = train[columns].min()
    high = train[columns].max()
    return (df[columns] - low) / (high - low).replace(0, 1)


def squared_distances(points, centres) -> np.ndarray:
    return ((np.asarray(points, float)[:, None] - np.asarray(list(centres))) ** 2).sum(
        axis=2
    )


def nearest(points, centres) -> np.ndarray:
    """Return the index of each point's nearest centre, or NaN if a coordinate is missing."""
    distances = squared_distances(points, centres)
    return np.where(np.isnan(distances[:, 0]), np.nan, distances.argmin(axis=1))


def best_inertia(
    points: np.ndarray, k: int, weights: np.ndarray | None = None
) -> float:
    """Return the lowest inertia of ten k-means++ runs, each iterated until labels stop changing."""
    rng, inertias = np.random.default_rng(0), []
    weights = np.ones(len(points)) if weights is None else weights
    for _ in range(10):
        centres = [
            points[weights.cumsum().searchsorted(rng.integers(weights.sum()), "right")]
        ]
        while len(centres) < k:
            sampling_weights = weights * squared_distances(points, centres).min(axis=1)
            if not sampling_weights.any():
                return 0.0
            centres.append(
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ]
            )
        previous_labels, labels = None, nearest(points, centres)
        while not np.array_equal(previous_labels, labels):
            masks = [labels == cluster for cluster in np.unique(labels)]
            centres = [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in masks
            ]
            previous_labels, labels = labels, nearest(points, centres)
        inertias.append(weights @ squared_distances(points, centres).min(axis=1))
    return min(inertias)


def check_clustering(points, centres, k: int) -> tuple[list[int], list[float]]:
    """Validate a k-means result and return the size and inertia of each cluster.

    Centres must be sorted and converged, clusters must be non-empty, and the total inertia must
    be at most 5% above the reference.
    """
    points, centres = pd.DataFrame(points).dropna().to_numpy(float), list(
        map(list, centres)
    )
    assert centres == sorted(centres)
    assert len(centres) == min(k, len(np.unique(points, axis=0)))
    labels = nearest(points, centres)
    clusters = [points[labels == cluster] for cluster in range(len(centres))]
    assert all(len(members) for members in clusters)
    inertias = [
        float(((members - centre) ** 2).sum())
        for members, centre in zip(clusters, centres)
    ]
    assert sum(
        ((members - members.mean(axis=0)) ** 2).sum() for members in clusters
    ) >= 0.999 * sum(inertias)
    assert sum(inertias) <= 1.05 * best_inertia(points, k)
    return [len(members) for members in clusters], inertias


def check_cluster_rows(points, rows: list, k: int) -> None:
    """Validate result rows (cluster, centre, n, inertia) using ``check_clustering``."""
    rows = sorted(rows, key=lambda row: row.cluster)
    sizes, inertias = check_clustering(points, [row.centre for row in rows], k)
    assert [(row.cluster, row.n) for row in rows] == list(enumerate(sizes))
    assert [row.inertia for row in rows] == close(inertias)


def check_quantile_rank(values, estimate: float, probability: float) -> None:
    """Assert that the quantile estimate has a rank error of at most 0.1%, plus one row."""
    values = np.asarray(values)
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def build_design_matrix(features, degree: int = 1) -> np.ndarray:
    """Return all polynomial features up to ``degree``, with the intercept column first."""
    features = np.asarray(features, float)
    columns = range(features.shape[1])
    terms = [
        t
        for size in range(degree + 1)
        for t in combinations_with_replacement(columns, size)
    ]
    return np.column_stack([features[:, list(term)].prod(axis=1) for term in terms])


def least_squares(features, target, degree: int = 1) -> np.ndarray:
    return np.linalg.lstsq(
        build_design_matrix(features, degree), np.asarray(target), rcond=1e-13
    )[0]


def lasso(features, target, alpha: float) -> np.ndarray:
    """Fit a lasso model by coordinate descent and return the intercept followed by the weights."""
    features = np.asarray(features, float)
    target = np.asarray(target)
    cov = np.cov(features.T, target, ddof=0)
    gram = cov[:-1, :-1]
    target_cov = cov[-1, :-1]
    weights = np.zeros(features.shape[1])
    for _ in range(3_000):
        for i in np.flatnonzero(gram.diagonal()):
            partial_residual_cov = (
                target_cov[i] - gram[i] @ weights + gram[i, i] * weights[i]
            )
            weights[i] = (
                math.copysign(
                    max(abs(partial_residual_cov) - alpha, 0), partial_residual_cov
                )
                / gram[i, i]
            )
    return np.append(target.mean() - features.mean(axis=0) @ weights, weights)


def rmse(target, prediction) -> float:
    return float(np.sqrt(np.mean((np.asarray(target) - np.asarray(prediction)) ** 2)))


def check_lasso(features, target, weights, alpha: float) -> None:
    """Assert that the weights satisfy the KKT optimality conditions of the lasso objective."""
    design_matrix = build_design_matrix(features)
    weights = np.asarray(weights)
    neg_gradients = (
        design_matrix.T
        @ (np.asarray(target) - design_matrix @ weights)
        / len(design_matrix)
    )
    assert neg_gradients[0] == close(0, abs=1e-10)
    for neg_gradient, weight in zip(neg_gradients[1:], weights[1:]):
        if weight:
            assert neg_gradient == close(math.copysign(alpha, weight), abs=1e-10)
        else:
            assert abs(neg_gradient) <= alpha + 1e-10
