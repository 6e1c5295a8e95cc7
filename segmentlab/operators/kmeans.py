"""Deterministic Euclidean k-means that fits multiple models in shared scans.

MLlib's k-means depends on the partitioning, does not accept initial centres, and needs a scan per
iteration of every restart of every fit. Here Spark aggregates all rows into a bounded mesh of
weighted cells, and the restarts run on that mesh to choose initial centres. The mesh is used only
once its within-cell inertia is negligible. If no bounded mesh is fine enough, as with many
features, the restarts run on the full dataset. Lloyd iterations then run on the full dataset until
convergence, which usually takes one scan when initialised from the mesh.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, array, number, quoted
from segmentlab.operators.columns import as_number
from segmentlab.operators.mesh import NEW_CELLS, Mesh
from segmentlab.operators.points import (
    Features,
    Grid,
    PointGroups,
    Split,
    sample_weighted_points,
    group_by_centre,
    split_cells,
    with_nearest_centre,
)
from segmentlab.operators.scaling import compute_column_bounds
from segmentlab.operators.seeding import RESTARTS, choose_centres
from segmentlab.operators.splitting import SEED
from segmentlab.sources.storage import temporary_folder

Name = TypeVar("Name", bound=Hashable)

CLUSTER_SCHEMA = "cluster int, centre array<double>, n bigint, inertia double"

MAX_ITERATIONS = 300

# A fit has converged when updating its centres would reduce its inertia by at most this fraction.
TOLERANCE = 2e-4

# Refine a mesh while its within-cell inertia exceeds this fraction of the inertia fitted on it.
MAX_HIDDEN_FRACTION = 0.02
CELL_BITS = 16


class KMeansSpec(NamedTuple):
    """The feature columns and number of clusters for one fit."""

    features: Features
    k: int


@dataclass(frozen=True)
class Clustering:
    """Fitted centres, with each cluster's size and inertia (sum of squared distances)."""

    features: Sequence[str]
    centres: Sequence[Sequence[float]] = ()
    sizes: Sequence[int] = ()
    inertias: Sequence[float] = ()
    iterations: int = 0

    def clusters(self) -> list[tuple[int, Sequence[float], int, float]]:
        """Return one row per cluster, matching CLUSTER_SCHEMA."""
        return list(
            zip(range(len(self.centres)), self.centres, self.sizes, self.inertias)
        )

    def nearest(self, feature_exprs: Sequence[str] | None = None) -> str:
        """Return SQL for the nearest centre's index, or null if a feature is missing.

        Ties go to the lowest index. ``feature_exprs`` are used in place of the feature columns.
        """
        if not self.centres:
            return "int(NULL)"
        distances = array(
            self.distance_to(centre, feature_exprs) for centre in self.centres
        )
        return f"int(array_position({distances}, array_min({distances})) - 1)"

    def distance_to(
        self, point: Sequence[float], feature_exprs: Sequence[str] | None = None
    ) -> str:
        """Return SQL for a row's squared distance to a point."""
        feature_exprs = feature_exprs or [as_number(name) for name in self.features]
        return " + ".join(
            f"pow({x} - {number(c)}, 2)" for x, c in zip(feature_exprs, point)
        )


def fit_kmeans(
    df: DataFrame,
    specs: Mapping[Name, KMeansSpec],
    seed: int = SEED,
    scaled: bool = False,
) -> dict[Name, Clustering]:
    """Fit each spec on the rows that have all of its features. ``df`` is read several times.

    Clusters are numbered by ascending centre and none is empty, so fewer than k distinct points
    give one cluster each. The result depends only on the rows and the seed. Set ``scaled`` if all
    features lie in [0, 1] to skip the scan for their bounds. Raises ArithmeticError if a fit does
    not converge.
    """
    feature_columns = sorted(
        {name for spec in specs.values() for name in spec.features}
    )
    bounds = (
        dict.fromkeys(feature_columns, (0, 1))
        if scaled
        else compute_column_bounds(df, feature_columns)
    )
    starts = _initialise_centres(df, list(dict.fromkeys(specs.values())), bounds, seed)
    best_fits = {}
    # Compare in float32 so that summation-order noise does not affect which restart is chosen.
    for spec, fit in sorted(
        _run_lloyd(df, starts), key=lambda run: np.float32(sum(run[1].inertias))
    ):
        best_fits.setdefault(spec, fit)
    return {
        name: best_fits.get(spec, Clustering(spec.features))
        for name, spec in specs.items()
    }


def with_cluster_columns(df: DataFrame, fits: Mapping[str, Clustering]) -> DataFrame:
    """Add a cluster assignment column for each fit, named after its key."""
    return df.withColumns({name: F.expr(fit.nearest()) for name, fit in fits.items()})


def explode_cluster_assignments(
    df: DataFrame, fits: Mapping[Name, Clustering], name: str
) -> DataFrame:
    """Repeat each row per fit whose features it has, adding the key as ``name`` and ``cluster``."""
    centres = [(tuple(fit.features), np.array(fit.centres)) for fit in fits.values()]
    fit_key = F.get(F.lit(list(fits)), "_fit").alias(name)
    return with_nearest_centre(df, centres).select(
        *df.columns, fit_key, F.col("_cluster").alias("cluster")
    )


def _initialise_centres(
    df: DataFrame,
    specs: list[KMeansSpec],
    bounds: Mapping[str, Sequence[float | None]],
    seed: int,
) -> list[tuple[KMeansSpec, np.ndarray]]:
    """Return one or more sets of initial centres for each spec that has complete rows."""
    plans, starts = {}, []
    for features, _ in specs:
        lows, highs = np.array([bounds[name] for name in features], float).T
        root_grid = Grid(features, lows, highs - lows, np.ones(len(lows)))
        root_split = Split(
            root_grid, np.zeros((1, len(lows)), int), root_grid.refined(NEW_CELLS)
        )
        plans[features] = Mesh([]), [root_split]

    while specs:
        meshes = _refine_meshes(
            df, {features: plans[features] for features, _ in specs}
        )
        specs_to_refine = []
        for spec in specs:
            mesh = meshes[spec.features]
            cells = mesh.cells()
            if not len(cells.sizes):
                continue
            points = cells.stable_means(CELL_BITS)
            inertia, centres = choose_centres(points, cells.sizes, spec.k, seed)
            if mesh.hidden().sum() <= MAX_HIDDEN_FRACTION * inertia:
                starts.append((spec, centres))
                continue
            _, splits = plans[spec.features] = mesh.plan_splits()
            if splits:
                specs_to_refine.append(spec)
            else:
                starts += [
                    (spec, centres)
                    for centres in _sample_initial_centres(df, spec, seed)
                ]
        specs = specs_to_refine
    return starts


def _refine_meshes(
    df: DataFrame, plans: Mapping[Features, tuple[Mesh, list[Split]]]
) -> dict[Features, Mesh]:
    """Apply the planned splits to all meshes in one scan."""
    child_cells = iter(
        split_cells(df, [split for _, splits in plans.values() for split in splits])
    )
    return {
        features: Mesh(
            [
                *unsplit_mesh.layers,
                *((split.finer, next(child_cells)) for split in splits),
            ]
        )
        for features, (unsplit_mesh, splits) in plans.items()
    }


def _sample_initial_centres(
    df: DataFrame, spec: KMeansSpec, seed: int
) -> list[np.ndarray]:
    """Run RESTARTS k-means++ initialisations on the full dataset, sharing one scan per centre."""
    centres_by_run = [np.empty((0, len(spec.features)))] * RESTARTS
    with temporary_folder(df.sparkSession) as scratch:
        counts_df = scratch.hold(
            aggregate(df, list(map(quoted, spec.features)), _copies="count(*)")
        )
        for _ in range(spec.k):
            for run_id, point in sample_weighted_points(
                counts_df, spec.features, centres_by_run, seed
            ).items():
                centres_by_run[run_id] = np.vstack([centres_by_run[run_id], point])
    return centres_by_run


def _run_lloyd(
    df: DataFrame, starts: list[tuple[KMeansSpec, np.ndarray]]
) -> list[tuple[KMeansSpec, Clustering]]:
    """Run Lloyd's algorithm from each set of initial centres, sharing one scan per iteration."""
    pending_runs, fits = dict(enumerate(starts)), {}
    for iteration in count(1):
        if not pending_runs:
            return list(fits.values())
        if iteration > MAX_ITERATIONS:
            unconverged = {spec for spec, _ in pending_runs.values()}
            raise ArithmeticError(
                f"not settled after {MAX_ITERATIONS} iterations: {unconverged}"
            )
        active_runs = [
            (run_id, spec, np.unique(centres, axis=0))
            for run_id, (spec, centres) in pending_runs.items()
        ]
        clusters_by_run = group_by_centre(
            df, [(spec.features, centres) for _, spec, centres in active_runs]
        )
        pending_runs = {}
        for (run_id, spec, centres), clusters in zip(active_runs, clusters_by_run):
            nonempty_centres = centres[clusters.keys[:, 0]]
            cluster_stats = (
                nonempty_centres.tolist(),
                clusters.sizes.tolist(),
                clusters.inertias.tolist(),
            )
            fits[run_id] = spec, Clustering(spec.features, *cluster_stats, iteration)
            if (
                new_centres := _next_centres(nonempty_centres, clusters, spec.k)
            ) is not None:
                pending_runs[run_id] = spec, new_centres


def _next_centres(
    centres: np.ndarray, clusters: PointGroups, k: int
) -> np.ndarray | None:
    """Return the updated centres, or None if they have converged and no cluster needs splitting."""
    means = clusters.stable_means()
    if len(means) < k and clusters.inertias.any():
        return np.vstack([means, _split_cluster(clusters)])
    inertia_reduction = clusters.sizes @ np.square(means - centres).sum(axis=1)
    return means if inertia_reduction > TOLERANCE * clusters.inertias.sum() else None


def _split_cluster(clusters: PointGroups) -> np.ndarray:
    """Return a new centre that splits the highest-inertia cluster along its widest axis."""
    cluster_index = (clusters.inertias * clusters.spans.any(axis=1)).argmax()
    centre = clusters.stable_means()[cluster_index]
    axis = clusters.spans[cluster_index].argmax()
    centre[axis] = clusters.highs[cluster_index, axis]
    return centre
