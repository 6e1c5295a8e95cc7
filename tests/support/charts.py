"""Assertions that validate the chart tables against the underlying home records."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support import brute, study
from tests.support.truth import sort_by_home, close

NUMERIC_COLUMNS = [*study.MEASURES, "logerror"]


def assign_bins(values: pd.Series, n_bins: int) -> pd.Series:
    positions = n_bins * (values - values.min()) / (values.max() - values.min() or 1)
    return np.floor(positions).clip(upper=n_bins - 1)


def freedman_diaconis(values: pd.Series) -> float:
    iqr = values.quantile(0.75) - values.quantile(0.25)
    return (values.max() - values.min()) / (2 * iqr / len(values) ** (1 / 3))


def check_error_histogram(chart_df: DataFrame, train: pd.DataFrame) -> None:
    errors = train.logerror
    counts, edges = np.histogram(errors, min(math.ceil(freedman_diaconis(errors)), 50))
    densities = counts / len(train) / np.diff(edges)
    expected = zip(range(len(counts)), edges, edges[1:], counts, densities)
    assert list(map(tuple, sorted(chart_df.collect()))) == list(map(close, expected))


def check_error_density(chart_df: DataFrame, train: pd.DataFrame) -> None:
    errors = train.logerror
    curve = chart_df.toPandas().sort_values("point")
    bandwidth = errors.std() * len(errors) ** -0.2
    grid = np.linspace(errors.min() - 3 * bandwidth, errors.max() + 3 * bandwidth, 200)
    assert list(curve.x) == close(list(grid))
    assert list(curve.density) == close(
        [brute.density(errors, bandwidth, x) for x in grid]
    )


def check_ranked_correlations(chart_df: DataFrame, train: pd.DataFrame) -> None:
    abs_correlations = train[NUMERIC_COLUMNS].corr().logerror.abs().sort_index()
    ranked = abs_correlations.round(9).sort_values(ascending=False, kind="stable").index
    rows = chart_df.toPandas().sort_values("position")
    assert list(rows.position) == list(range(1, 15)) and list(rows.feature) == list(
        ranked
    )
    assert list(rows.n) == list(train[ranked].count())
    assert list(rows.abs_r) == close(list(abs_correlations[ranked]), abs=1e-9)


def check_correlation_matrix(chart_df: DataFrame, train: pd.DataFrame) -> None:
    matrix = chart_df.toPandas().pivot(index="column_a", columns="column_b", values="r")
    np.testing.assert_allclose(
        matrix.loc[NUMERIC_COLUMNS, NUMERIC_COLUMNS],
        train[NUMERIC_COLUMNS].corr(),
        atol=1e-9,
    )


def check_room_intervals(chart_df: DataFrame, train: pd.DataFrame) -> None:
    rows = chart_df.collect()
    rng = np.random.default_rng(0)
    assert len(rows) == train[["bedroomcnt", "bathroomcnt"]].nunique().sum()
    for row in rows:
        errors = train.logerror[train[row.feature] == row.rooms].to_numpy()
        assert (row.n, row.mean_logerror) == (len(errors), close(errors.mean()))
        assert errors.min() <= row.ci_low <= row.ci_high <= errors.max()
        if row.n >= 30:
            bootstrap_means = np.array(
                [rng.choice(errors, row.n).mean() for _ in range(10_000)]
            )
            assert 0.005 <= (bootstrap_means < row.ci_low).mean() <= 0.055
            assert 0.945 <= (bootstrap_means < row.ci_high).mean() <= 0.995


def check_cluster_scatter(chart_df: DataFrame, train: pd.DataFrame) -> None:
    expected = []
    for name, x, y in study.CLUSTER_PANELS:
        cells = train.groupby(
            [assign_bins(train[x], 50), assign_bins(train[y], 50), f"cluster_{name}"]
        )
        expected += [(name, x, y, *cell, n) for cell, n in cells.size().items()]
    assert sorted(chart_df.collect()) == sorted(expected)


def check_pairwise_bins(chart_df: DataFrame, train: pd.DataFrame) -> None:
    expected = [
        (x, y, *cell, n)
        for x in NUMERIC_COLUMNS
        for y in NUMERIC_COLUMNS
        if x <= y
        for cell, n in train.groupby(
            [assign_bins(train[x], 20), assign_bins(train[y], 20)]
        )
        .size()
        .items()
    ]
    assert sorted(chart_df.collect()) == sorted(expected)


def check_cluster_histograms(chart_df: DataFrame, train: pd.DataFrame) -> None:
    expected = []
    for label, errors in train.groupby("cluster_bedbath").logerror:
        n_bins = math.ceil(max(math.log2(len(errors)) + 1, freedman_diaconis(errors)))
        edges = np.linspace(errors.min(), errors.max(), n_bins + 1)
        expected += [
            (label, i, n_bins, close(edges[int(i)]), close(edges[int(i) + 1]), n)
            for i, n in assign_bins(errors, n_bins).value_counts().sort_index().items()
        ]
    assert sorted(chart_df.collect()) == expected


def check_cluster_boxes(
    chart_df: DataFrame, train: pd.DataFrame
) -> dict[str, list[float]]:
    """Validate the box plot statistics and return each cluster's log error outliers."""
    rows = {row.cluster_bedbath: row[-8:] for row in chart_df.collect()}
    outliers = {}
    assert len(rows) == 3
    for label, errors in train.groupby("cluster_bedbath").logerror:
        q1, median, q3 = errors.quantile([0.25, 0.5, 0.75])
        below = errors < q1 - 1.5 * (q3 - q1)
        above = errors > q3 + 1.5 * (q3 - q1)
        whiskers = errors[~below].min(), errors[~above].max()
        expected = len(errors), q1, median, q3, *whiskers, sum(below), sum(above)
        assert rows[label] == close(expected)
        outliers[label] = sorted(errors[below | above])
    return outliers


def check_location_clusters(
    chart_df: DataFrame, train: pd.DataFrame
) -> dict[int, list]:
    """Validate the location clusters and return the centres for each k."""
    points = brute.min_max_scale(train, train, study.LOCATION)
    centres_by_k = {}
    for k, assignments in sort_by_home(chart_df).groupby("k"):
        assigned_centres = assignments[["centre_latitude", "centre_longitude"]]
        centres = np.unique(assigned_centres, axis=0)
        brute.check_clustering(points, centres, k)
        assert list(assignments.parcelid) == list(train.parcelid)
        assert list(assignments.cluster) == list(brute.nearest(points, centres))
        np.testing.assert_allclose(assignments[study.LOCATION], points)
        np.testing.assert_array_equal(assigned_centres, centres[assignments.cluster])
        centres_by_k[k] = centres.tolist()
    assert list(centres_by_k) == [3, 4, 5, 6, 7, 8]
    return centres_by_k


def check_elbow_curves(chart_df: DataFrame, train: pd.DataFrame) -> None:
    rows = chart_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) == 18
    for row in rows:
        points = train[study.UNSCALED_SEGMENTATIONS[row.segmentation][0]]
        _, inertias = brute.check_clustering(points, row.centres, row.k)
        total_ss = points.var(ddof=0).sum() * len(points)
        assert (row.n, row.total_ss, row.inertia) == close(
            (len(points), total_ss, sum(inertias))
        )
