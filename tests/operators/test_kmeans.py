"""Tests for k-means on data that is hard for grid approximation or a single initialisation."""

from math import nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from segmentlab.operators import kmeans, mesh
from segmentlab.operators.kmeans import (
    Clustering,
    KMeansSpec,
    with_cluster_columns,
    fit_kmeans,
)
from segmentlab.operators.lloyd import first_distinct_points, fit_from_centres
from segmentlab.operators.silhouette import compute_silhouette_scores
from tests.support.brute import best_inertia, check_clustering
from tests.support.truth import close

RANDOM = np.random.default_rng(6)
BLOBS = RANDOM.normal(size=(4_000, 2)) + 9 * RANDOM.integers(2, size=(4_000, 2))

SHAPES = {
    "blobs": BLOBS,
    "no structure": RANDOM.random((6_000, 2)),
    "heavy tails": RANDOM.standard_t(1.5, size=(6_000, 2)),
    "one far outlier": np.vstack([BLOBS, [1e9, -1e9]]),
    "a third are one point": np.vstack([BLOBS, np.full((2_000, 2), 0.1)]),
    "few distinct points": RANDOM.choice([0.1, 0.3], size=(500, 2)),
    "nearly equal points": np.array([[0, 0], [1e-13, 0], [2e-13, 0], [1e6, 0]] * 3),
    "one point": np.full((3, 1), 0.1),
    "many inputs": RANDOM.normal(size=(2_000, 12))
    + 3 * RANDOM.integers(4, size=(2_000, 1)),
}


def frame(spark, points):
    return spark.createDataFrame(
        pa.table({f"c{i}": column for i, column in enumerate(points.T)})
    )


def check_fits(spark, points, k_values):
    df = frame(spark, points)
    for k, model in fit_kmeans(
        df, {k: KMeansSpec(tuple(df.columns), k) for k in k_values}
    ).items():
        cluster_sizes, inertias = check_clustering(points, model.centres, k)
        assert (model.sizes, model.inertias) == (cluster_sizes, close(inertias, abs=0))


@pytest.mark.parametrize("shape", SHAPES)
def test_models_satisfy_clustering_invariants(spark, shape):
    check_fits(spark, SHAPES[shape], (1, 3, 5, 8))


def test_clusters_missed_by_coarse_grid_are_recovered_from_rows(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "NEW_CELLS", 2)
    monkeypatch.setattr(mesh, "MAX_CELLS", 2)
    check_fits(spark, BLOBS, (4,))


def test_dense_clusters_are_resolved_when_noise_fills_the_grid(spark):
    dense_df = spark.range(30_000_000).selectExpr(
        "64.5D / 128 + if(id % 2 = 0, 0.0035D, -0.0035D) AS c0",
        "32.5D / 64 + if(id % 4 < 2, 0.007D, -0.007D) AS c1",
    )
    noise_points = np.random.default_rng(1).random((6_500, 2))
    df = dense_df.union(frame(spark, noise_points))
    [model] = fit_kmeans(df, {"fit": KMeansSpec(("c0", "c1"), 4)}, scaled=True).values()

    point_counts = np.array(dense_df.groupBy("c0", "c1").count().collect())
    points = np.vstack([point_counts[:, :2], noise_points])
    weights = np.append(point_counts[:, 2], [1] * 6_500)
    assert sum(model.inertias) <= 1.1 * best_inertia(points, 4, weights)


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(kmeans, "TOLERANCE", -1)
    with pytest.raises(ArithmeticError, match="not settled"):
        check_fits(spark, BLOBS, (4,))


def test_each_model_skips_rows_missing_its_own_features(table):
    rows = [(0, 5, None), (1, nan, None), (10, 5, None), (11, None, None)]
    df = table("x int, y double, void double", *rows)
    specs = {
        "x": KMeansSpec(("x",), 2),
        "xy": KMeansSpec(("x", "y"), 3),
        "void": KMeansSpec(("void",), 2),
    }
    models = fit_kmeans(df, specs)
    assert models["x"].clusters() == [(0, [0.5], 2, 0.5), (1, [10.5], 2, 0.5)]
    assert models["xy"].clusters() == [(0, [0, 5], 1, 0), (1, [10, 5], 1, 0)]
    assert models["void"].clusters() == []


def test_fit_is_independent_of_partitioning_and_other_models(spark):
    df = frame(spark, SHAPES["no structure"])
    spec = KMeansSpec(("c0", "c1"), 7)
    standalone = fit_kmeans(df.coalesce(1), {"fit": spec})["fit"]
    batched = fit_kmeans(
        df.repartition(7), {"other": KMeansSpec(("c1",), 9), "fit": spec}
    )["fit"]
    assert (standalone.centres, standalone.sizes) == (batched.centres, batched.sizes)


def test_matches_mllib_on_separated_clusters(spark):
    df = frame(spark, BLOBS)
    features_df = VectorAssembler(inputCols=df.columns, outputCol="features").transform(
        df
    )
    mllib_centres = sorted(
        map(list, KMeans(k=4, seed=1).fit(features_df).clusterCenters())
    )
    [model] = fit_kmeans(df, {"fit": KMeansSpec(("c0", "c1"), 4)}).values()
    np.testing.assert_allclose(model.centres, mllib_centres, atol=0.01)


def test_assigns_lowest_cluster_id_on_ties_and_null_on_missing_values(table):
    model = Clustering(["x"], [[0.0], [2.0], [4.0]])
    df = with_cluster_columns(
        table("x double", (1,), (3,), (99,), (nan,), (None,)), {"cluster": model}
    )
    assert [row.cluster for row in df.collect()] == [0, 1, 2, None, None]


def test_first_distinct_points_skips_duplicates_and_missing_values(table):
    values = [5, 5, 5, 5, 5, None, nan, 2, 5, 2, 2, 2, 8, 1]
    df = table("place int, x double", *enumerate(values))
    assert first_distinct_points(df, ["x"], F.col("place"), 3) == [(5,), (2,), (8,)]
    assert len(first_distinct_points(df, ["x"], F.col("place"), 9)) == 4


def test_fit_from_centres_preserves_cluster_ids_and_empty_clusters(table):
    df = table("x int", (0,), (1,), (10,), (11,))
    model = fit_from_centres(df, ("x",), [[1], [99], [0]], max_shift=1e-5)
    assert model.clusters() == [
        (0, [10.5], 2, 0.5),
        (1, [99], 0, 0),
        (2, [0.5], 2, 0.5),
    ]
    assert model.iterations == 3


def test_silhouette_scores_for_singleton_cluster_and_single_cluster_model(table):
    df = table("x int", (0,), (2,), (10,), (None,))
    models = {
        "one": Clustering(["x"], [[4.0]]),
        "two": Clustering(["x"], [[0.5], [10.0]]),
    }
    expected_score = close(((100 - 4) / 100 + (64 - 4) / 64) / 2)
    rows = sorted(compute_silhouette_scores(df, models, "name").collect())
    assert rows == [
        ("one", 0, 3, None),
        ("two", 0, 2, expected_score),
        ("two", 1, 1, 0),
    ]
