"""Test that the clustering jobs satisfy k-means invariants and are consistent with each other."""

import numpy as np
import pandas as pd
import pytest

from segmentlab.operators.kmeans import Clustering
from segmentlab.plans import segments, sweeps
from segmentlab.plans.segmenter import get_cluster_labels
from tests.support import brute, charts
from tests.support.study import LOCATION, SEGMENTATIONS, UNSCALED_SEGMENTATIONS
from tests.support.truth import sort_by_home, close


def scaled_train(truth, features):
    return brute.min_max_scale(truth.train, truth.train, features)


def test_cluster_centres(truth, centre_rows):
    assert {row.segmentation for row in centre_rows} == set(SEGMENTATIONS)
    for name, (features, k) in SEGMENTATIONS.items():
        cluster_rows = [row for row in centre_rows if row.segmentation == name]
        brute.check_cluster_rows(scaled_train(truth, features), cluster_rows, k)


@pytest.mark.parametrize(
    ("centres", "labels"),
    [
        ([[0, 9], [1, 2], [2, 5], [3, 0]], ["east", "west", "central", "north"]),
        ([[0, 5], [1, 5], [2, 5]], ["west", "central", "north"]),
        ([[0, 0]], ["north"]),
        ([], []),
    ],
)
def test_location_clusters_are_labelled_by_direction(centres, labels):
    assert get_cluster_labels("latlong", Clustering(LOCATION, centres)) == labels


@pytest.mark.parametrize(
    ("job", "width"), [(segments.cluster_features, 7), (segments.model_inputs, 16)]
)
def test_labels_and_indicators(spark, data_dir, labelled, job, width):
    result = sort_by_home(job(spark, data_dir))
    assert result.shape[1] == width
    pd.testing.assert_frame_equal(result, labelled[result.columns], check_dtype=False)


def test_cluster_anova(spark, data_dir, truth, centres):
    rows = segments.cluster_anova(spark, data_dir).collect()
    assert len(rows) == 13
    for row in rows:
        points = scaled_train(truth, SEGMENTATIONS[row.segmentation][0])
        assignments = brute.nearest(points, centres[row.segmentation])
        errors = truth.train.logerror[assignments == row.cluster]
        assert (row.centre, row.n) == (
            centres[row.segmentation][row.cluster],
            len(errors),
        )
        assert [row.mean, row.variance] == close([errors.mean(), errors.var(ddof=0)])
        assert row[-3:] == brute.anova(truth.train.logerror, assignments)[1:]


def test_cluster_scatter_bins(spark, data_dir, labelled_train):
    charts.check_cluster_scatter(
        segments.cluster_scatter_bins(spark, data_dir), labelled_train
    )


def test_cluster_histograms(spark, data_dir, labelled_train):
    charts.check_cluster_histograms(
        segments.cluster_histograms(spark, data_dir), labelled_train
    )


def test_cluster_box_summary(spark, data_dir, labelled_train, centres, tmp_path, saved):
    summary_df = segments.cluster_box_summary(spark, data_dir, tmp_path)
    centres_by_label = dict(zip(["low", "mid", "high"], centres["bedbath"]))
    assert {
        row.cluster_bedbath: row.centre for row in summary_df.collect()
    } == centres_by_label
    outliers = saved("beyond_whiskers").toPandas().groupby("cluster_bedbath").logerror
    assert dict(outliers.apply(sorted)) == charts.check_cluster_boxes(
        summary_df, labelled_train
    )


def test_location_sweeps(spark, data_dir, truth):
    clustered_df = sweeps.location_cluster_sweep(spark, data_dir)
    centres_by_k = charts.check_location_clusters(clustered_df, truth.train)
    anova_rows = sweeps.location_anova_sweep(spark, data_dir).collect()
    assert {row.k: row.centres for row in anova_rows} == centres_by_k
    for row in anova_rows:
        assignments = brute.nearest(scaled_train(truth, LOCATION), row.centres)
        assert (row.n, *row[3:]) == brute.anova(truth.train.logerror, assignments)


def test_unscaled_clusters(spark, data_dir, truth, tmp_path, saved):
    rows = sorted(sweeps.unscaled_clusters(spark, data_dir, tmp_path).collect())
    output = sort_by_home(saved("clustered_homes"))
    train = truth.trimmed_train
    for name, (features, k) in UNSCALED_SEGMENTATIONS.items():
        cluster_rows, points = [row for row in rows if row.segmentation == name], train[
            list(features)
        ]
        brute.check_cluster_rows(points, cluster_rows, k)
        assignments = brute.nearest(points, [row.centre for row in cluster_rows])
        assert list(output[f"cluster_{name}"]) == list(assignments)
        means = train.logerror.groupby(assignments).mean()
        assert [row.mean_logerror for row in cluster_rows] == close(list(means))


def test_target_cluster_sweep(spark, data_dir, truth, tmp_path, saved):
    rows = sorted(sweeps.target_cluster_sweep(spark, data_dir, tmp_path).collect())
    output = sort_by_home(saved("clustered_homes"))
    train = truth.trimmed_train
    inputs = brute.min_max_scale(train, train, ["age", "sq_ft"]).assign(
        logerror=train.logerror
    )
    for name, features in sweeps.TARGET_SEGMENTATIONS.items():
        for k in range(3, 9):
            cluster_rows, points = [
                row for row in rows if row[:2] == (name, k)
            ], inputs[list(features)]
            brute.check_cluster_rows(points, cluster_rows, k)
            assignments = brute.nearest(points, [row.centre for row in cluster_rows])
            assert list(output[f"cluster_{name}_{k}"]) == list(assignments)


def test_elbow_curve(spark, data_dir, truth):
    charts.check_elbow_curves(sweeps.elbow_curve(spark, data_dir), truth.trimmed_train)


def test_repeatable_location_centres(spark, data_dir, truth):
    digests = truth.frame(
        "SELECT parcelid, md5('77:' || parcelid) AS digest FROM properties_2017"
    )
    coords = (
        truth.roll.merge(digests).sort_values("digest")[list(LOCATION)].dropna() / 1e6
    )
    centres, iterations, shift = coords.drop_duplicates().to_numpy()[:4], 0, 1
    while shift > 0.00001:
        new_centres = (
            coords.groupby(brute.nearest(coords, centres)).mean().round(9).to_numpy()
        )
        centres, iterations, shift = (
            new_centres,
            iterations + 1,
            np.hypot(*(new_centres - centres).T).max(),
        )
    squared_distances = pd.Series(brute.squared_distances(coords, centres).min(axis=1))
    by_cluster = squared_distances.groupby(brute.nearest(coords, centres))
    expected = [
        (i, *centres[int(i)], len(group), group.sum(), iterations)
        for i, group in by_cluster
    ]
    rows = sorted(sweeps.repeatable_location_centres(spark, data_dir).collect())
    assert list(map(tuple, rows)) == list(map(close, expected))


def test_cluster_silhouettes(spark, data_dir, truth, centres):
    rows = sorted(segments.cluster_silhouettes(spark, data_dir).collect())
    expected = []
    for name, (features, _) in SEGMENTATIONS.items():
        points = scaled_train(truth, features).dropna().to_numpy()
        assignments, scores = brute.nearest(points, centres[name]).astype(int), []
        for point, cluster in zip(points, assignments):
            peer_counts = np.bincount(assignments) - (
                np.arange(assignments.max() + 1) == cluster
            )
            mean_dists = np.bincount(
                assignments, np.square(points - point).sum(axis=1)
            ) / peer_counts.clip(1)
            intra_dist = mean_dists[cluster]
            inter_dist = np.delete(mean_dists, cluster).min()
            scores.append(
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if peer_counts[cluster]
                else 0
            )
        expected += [
            (
                name,
                i,
                centres[name][i],
                len(group),
                close(group.mean()),
                close(np.mean(scores)),
            )
            for i, group in pd.Series(scores).groupby(assignments)
        ]
    assert rows == expected


def test_trimmed_cluster_scatter(spark, data_dir, truth):
    rows = sweeps.trimmed_cluster_scatter(spark, data_dir).collect()
    train = truth.trimmed_train
    inputs = {
        "bathsqft": (train[["bathroomcnt", "sq_ft"]], 4),
        "bedbath": (
            brute.min_max_scale(train, train, ["bedroomcnt", "bathroomcnt"]),
            3,
        ),
    }
    expected = []
    for name, (points, k) in inputs.items():
        centres = np.unique(
            [row.centre for row in rows if row.segmentation == name], axis=0
        ).tolist()
        brute.check_clustering(points, centres, k)
        keys = [
            *(charts.assign_bins(train[axis], 50) for axis in points),
            brute.nearest(points, centres),
        ]
        expected += [
            (
                name,
                *points,
                *cell,
                centres[int(cell[2])],
                len(errors),
                close(errors.mean()),
            )
            for cell, errors in train.logerror.groupby(keys)
        ]
    assert sorted(rows) == expected
