"""Silhouette scores computed without pairwise distances.

A point's mean squared distance to the members of a cluster is its squared distance to their mean
plus their variance. Two scans therefore suffice: one for these statistics and one for the scores.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from segmentlab.functions.sql import aggregate, array, add_columns, number, text
from segmentlab.operators.kmeans import Clustering
from segmentlab.operators.points import PointGroups, group_by_centre


def compute_silhouette_scores(
    df: DataFrame, models: Mapping[str, Clustering], key_col: str
) -> DataFrame:
    """Return ``n`` and the mean ``silhouette`` per model and ``cluster``.

    ``key_col`` names the output column for the model's key. Distances are squared. Singleton
    clusters score 0, and the score is null if there is only one cluster.
    """
    centroids = [
        (tuple(model.features), np.array(model.centres)) for model in models.values()
    ]
    cluster_stats = group_by_centre(df, centroids)
    structs_sql = array(
        f"struct({text(key)}, {model.nearest()}, {_cluster_distances_sql(model, groups)})"
        for (key, model), groups in zip(models.items(), cluster_stats)
    )
    points_df = df.selectExpr(f"inline({structs_sql}) AS (fit, cluster, distances)")
    distances_df = add_columns(
        points_df.filter("cluster IS NOT NULL"),
        own="filter(distances, it -> it.cluster = cluster)[0]",
        next="array_min(filter(distances, it -> it.cluster != cluster).mean)",
    )
    intra_df = add_columns(
        distances_df, within="try_divide(own.mean * own.n, own.n - 1)"
    )
    score = "if(own.n = 1 AND next IS NOT NULL, 0, (next - within) / greatest(next, within))"
    scores_df = aggregate(
        intra_df, ["fit", "cluster"], n="count(*)", silhouette=f"avg({score})"
    )
    return scores_df.withColumnRenamed("fit", key_col)


def _cluster_distances_sql(model: Clustering, groups: PointGroups) -> str:
    """Build SQL for each non-empty ``cluster``, its size ``n`` and a row's ``mean`` distance."""
    structs = []
    stats = (groups.keys, groups.sizes, groups.means, groups.inertias)
    for [cluster], n, mean, inertia in zip(*stats):
        variance = max(inertia / n - np.square(mean - model.centres[cluster]).sum(), 0)
        structs.append(
            f"struct({cluster}, {n}L, {model.distance_to(mean)} + {number(variance)})"
        )
    return f"CAST({array(structs)} AS array<struct<cluster: int, n: bigint, mean: double>>)"
