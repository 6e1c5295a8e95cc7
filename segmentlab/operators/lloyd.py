"""k-means from fixed initial centres, reproducible step by step in other engines."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from segmentlab.functions.sql import number
from segmentlab.operators.columns import as_number
from segmentlab.operators.kmeans import MAX_ITERATIONS, Clustering
from segmentlab.operators.points import Features, group_by_centre


def first_distinct_points(
    df: DataFrame, features: Sequence[str], order_by: Column, limit: int
) -> list[tuple[float, ...]]:
    """Return the first ``limit`` distinct complete points by ``order_by``, without a shuffle."""
    remaining_df = df.dropna(subset=list(features))
    points = []
    while len(points) < limit:
        batch = remaining_df.orderBy(order_by).select(*features).take(limit)
        if not batch:
            break
        for point in dict.fromkeys(map(tuple, batch)):
            points.append(point)
            predicates = (
                f"{as_number(name)} != {number(x)}" for name, x in zip(features, point)
            )
            remaining_df = remaining_df.filter(" OR ".join(predicates))
    return points[:limit]


def fit_from_centres(
    df: DataFrame,
    features: Features,
    initial_centres: Sequence[Sequence[float]],
    max_shift: float,
    decimals: int = 9,
) -> Clustering:
    """Run Lloyd's algorithm from the given centres until none moves farther than ``max_shift``.

    Centres keep their indices and are rounded after every update, and an empty cluster keeps its
    centre, so any engine that follows these rules produces the same centres.
    """
    if not initial_centres:
        return Clustering(features)
    centres = np.array(initial_centres, float)
    iterations = 0
    shift = math.inf
    while True:
        [clusters] = group_by_centre(df, [(features, centres)])
        nonempty_ids = clusters.keys[:, 0]
        if shift <= max_shift or iterations == MAX_ITERATIONS:
            break
        new_centres = clusters.means.round(decimals)
        shift = np.linalg.norm(new_centres - centres[nonempty_ids], axis=1).max()
        centres[nonempty_ids] = new_centres
        iterations += 1
    sizes = np.zeros(len(centres), int)
    inertias = np.zeros(len(centres))
    sizes[nonempty_ids], inertias[nonempty_ids] = clusters.sizes, clusters.inertias
    return Clustering(
        features, centres.tolist(), sizes.tolist(), inertias.tolist(), iterations
    )
