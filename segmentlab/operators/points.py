"""Spark aggregations for k-means that group points by grid cell or by nearest centre.

Multiple fits share a scan. Each row is exploded once per fit, and per-fit parameters are looked up
in array literals. Spark does not inline those in its generated code, so that code stays small
regardless of the number of fits, and every iteration reuses the code compiled for the first.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, all_not_null, array, add_columns, number
from segmentlab.operators.columns import as_number
from segmentlab.operators.groups import create_local_table

Features = tuple[str, ...]

# Close to 0.5 but irrational, so the mean of a few integers cannot fall on a rounding boundary.
_ROUNDING_OFFSET = math.pi / 6


class Grid(NamedTuple):
    """The bounding box of all points, divided into ``cuts`` equal-width bins along each feature."""

    features: Features
    lows: np.ndarray
    spans: np.ndarray
    cuts: np.ndarray

    def refined(self, max_subcells: int) -> "Grid":
        """Return the grid with every cell split into at most ``max_subcells`` near-cubic cells."""
        cuts = self.cuts.copy()
        for _ in range(max_subcells.bit_length() - 1):
            cuts[(self.spans / cuts).argmax()] *= 2
        return self._replace(cuts=cuts)


class PointGroups(NamedTuple):
    """Statistics for each non-empty cell of a grid or cluster of a fit, in rows ordered by key."""

    keys: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    inertias: np.ndarray

    @property
    def spans(self) -> np.ndarray:
        return self.highs - self.lows

    def take(self, rows: np.ndarray) -> "PointGroups":
        return PointGroups(*(field[rows] for field in self))

    def stable_means(self, bits: int = 30) -> np.ndarray:
        """Quantise the means to ``bits`` of each group's range to remove summation-order noise."""
        scaled_means = (self.means - self.lows) / np.where(
            self.spans > 0, self.spans, 1
        )
        return (
            self.lows
            + np.floor(scaled_means * 2**bits + _ROUNDING_OFFSET) / 2**bits * self.spans
        )


class Split(NamedTuple):
    """The ``keys`` of the grid cells to split, and the finer grid that subdivides them."""

    grid: Grid
    keys: np.ndarray
    finer: Grid


def split_cells(df: DataFrame, splits: Sequence[Split]) -> list[PointGroups]:
    """Return the non-empty child cells of each split, using one scan."""
    grids, parent_keys, finer_grids = zip(*splits)
    feature_sets = [grid.features for grid in grids]
    points_df = _explode_points(df, feature_sets)
    if any(grid.cuts.max() > 1 for grid in grids):
        n_dims = max(map(len, feature_sets))
        padded_keys = (
            np.pad(keys, [(0, 0), (0, n_dims - keys.shape[1])]).tolist()
            for keys in parent_keys
        )
        rows = [
            (fit_id, *key) for fit_id, keys in enumerate(padded_keys) for key in keys
        ]
        join_keys = ["_fit", *(f"_parent{i}" for i in range(n_dims))]
        parents_df = create_local_table(
            df.sparkSession, rows, ", ".join(f"{name} bigint" for name in join_keys)
        )
        keyed_df = add_columns(points_df, **dict(zip(join_keys[1:], _cell_keys(grids))))
        points_df = keyed_df.join(F.broadcast(parents_df), join_keys, "left_semi")
    return _aggregate_points(points_df, feature_sets, _cell_keys(finer_grids))


def sample_weighted_points(
    counts_df: DataFrame,
    features: Features,
    centres_by_run: Sequence[np.ndarray],
    seed: int,
) -> dict[int, list[float]]:
    """Sample one point per run, weighted by squared distance to the run's nearest centre.

    ``counts_df`` has one row per distinct point, with its ``_copies``. Each gets a seeded exponential
    key with its weight as the rate, and the smallest is chosen. With no centres, only counts matter.
    """
    coordinates = ", ".join(f"_x{i}" for i in range(len(features)))
    hash_bits = f"shiftrightunsigned(xxhash64({seed}, {max(map(len, centres_by_run))}, _fit, {coordinates}), 11)"
    weight = f"_copies * if(_distance < {number(math.inf)}, _distance, 1)"
    sample_key = f"-ln(({hash_bits} + 1) / {1 << 53}D) / ({weight})"
    candidates_df = with_nearest_centre(
        counts_df, [(features, centres) for centres in centres_by_run]
    ).where("_distance > 0")
    return dict(
        aggregate(
            candidates_df, ["_fit"], point=f"min_by(array({coordinates}), {sample_key})"
        ).collect()
    )


def group_by_centre(
    df: DataFrame, fits: Sequence[tuple[Features, np.ndarray]]
) -> list[PointGroups]:
    """Return statistics for each fit's non-empty clusters, using one scan."""
    feature_sets = [features for features, _ in fits]
    return _aggregate_points(
        with_nearest_centre(df, fits), feature_sets, ["_cluster"], "_distance"
    )


def with_nearest_centre(
    df: DataFrame, fits: Sequence[tuple[Features, np.ndarray]]
) -> DataFrame:
    """Repeat each row per ``_fit`` whose features it has, adding ``_cluster`` and ``_distance``."""
    feature_sets = [features for features, _ in fits]
    n_dims = max(map(len, feature_sets))
    k = max(2, *(len(centres) for _, centres in fits))
    padded_centres = np.full((len(fits), k, n_dims), math.inf)
    for row, (features, centres) in zip(padded_centres, fits):
        row[: len(centres)] = 0
        row[: len(centres), : len(features)] = centres.reshape(-1, len(features))

    distances = []
    for j in range(k):
        deltas = (
            f"(_x{i} - {c})"
            for i, c in enumerate(_select_fit_vector_sql(padded_centres[:, j], n_dims))
        )
        distances.append(
            " + ".join(f"{delta} * {delta}" for delta in deltas) + f" AS _d{j}"
        )
    min_distance = f"least({', '.join(f'_d{j}' for j in range(k))})"
    cases = " ".join(f"WHEN _d{j} THEN {j}" for j in range(k - 1))
    return (
        _explode_points(df, feature_sets)
        .selectExpr("*", *distances)
        .selectExpr("*", f"{min_distance} AS _distance")
        .selectExpr("*", f"CASE _distance {cases} ELSE {k - 1} END AS _cluster")
    )


def _cell_keys(grids: Sequence[Grid]) -> list[str]:
    """Return SQL for a point's cell index along each axis of the grid for its ``_fit``."""
    feature_sets, *grid_params = zip(*grids)
    axes = zip(
        *(
            _select_fit_vector_sql(vectors, max(map(len, feature_sets)))
            for vectors in grid_params
        )
    )
    return [
        f"bigint(least(floor(try_divide(_x{i} - {low}, {span}) * {cuts}), greatest({cuts} - 1, 0)))"
        for i, (low, span, cuts) in enumerate(axes)
    ]


def _explode_points(df: DataFrame, feature_sets: Sequence[Features]) -> DataFrame:
    """Return one row per complete point and ``_fit``, with zero-padded coordinates _x0, _x1, ..."""
    coordinates = []
    for i in range(max(map(len, feature_sets))):
        fit_ids_by_expr = defaultdict(list)
        for fit_id, features in enumerate(feature_sets):
            fit_ids_by_expr[
                as_number(features[i]) if i < len(features) else "0D"
            ].append(str(fit_id))
        cases = (
            f"WHEN _fit IN ({', '.join(fit_ids)}) THEN {expr}"
            for expr, fit_ids in fit_ids_by_expr.items()
        )
        coordinates.append(f"CASE {' '.join(cases)} END AS _x{i}")
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(feature_sets) - 1})) AS _fit"
    )
    is_complete = all_not_null(f"_x{i}" for i in range(len(coordinates)))
    return exploded_df.selectExpr("*", *coordinates).where(is_complete)


def _select_fit_vector_sql(
    vectors: Sequence[Sequence[float]], n_dims: int
) -> list[str]:
    """Return SQL to look up each coordinate of the zero-padded vector for the row's ``_fit``."""
    return [
        f"get({array(number(vector[i] if i < len(vector) else 0) for vector in vectors)}, _fit)"
        for i in range(n_dims)
    ]


def _aggregate_points(
    points_df: DataFrame,
    feature_sets: Sequence[Features],
    key_exprs: list[str],
    distance_expr: str = "0D",
) -> list[PointGroups]:
    """Aggregate the points by fit and key expressions, which must have bounded cardinality."""
    coordinates = [f"_x{i}" for i in range(max(map(len, feature_sets)))]
    key_columns = [f"_key{i}" for i in range(len(key_exprs))]
    keyed_df = points_df.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in zip(key_exprs, key_columns))
    )
    agg_exprs = {
        f"{func}{x}": f"{func}({x})"
        for func in ("avg", "min", "max")
        for x in coordinates
    }
    summary_df = aggregate(
        keyed_df,
        ["_fit", *key_columns],
        n="count(*)",
        inertia=f"sum({distance_expr})",
        **agg_exprs,
    )
    summary_pdf = summary_df.toArrow().to_pandas().sort_values(key_columns)

    groups = []
    for fit_id, features in enumerate(feature_sets):
        fit_pdf, fit_coordinates = (
            summary_pdf[summary_pdf["_fit"] == fit_id],
            coordinates[: len(features)],
        )
        selectors = (
            key_columns,
            "n",
            *(
                [f"{func}{x}" for x in fit_coordinates]
                for func in ("avg", "min", "max")
            ),
            "inertia",
        )
        groups.append(
            PointGroups(*(fit_pdf[selector].to_numpy() for selector in selectors))
        )
    return groups
