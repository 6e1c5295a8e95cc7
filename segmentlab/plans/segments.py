"""Jobs that fit the four named segmentations and compare the log error across their clusters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from segmentlab.functions.sql import add_columns
from segmentlab.operators.distributions import (
    BoxPlot,
    ScatterPanel,
    count_histogram,
    grid_counts,
)
from segmentlab.operators.groups import GroupStats, create_local_table
from segmentlab.operators.kmeans import (
    CLUSTER_SCHEMA,
    Clustering,
    explode_cluster_assignments,
)
from segmentlab.operators.significance import anova_of_moments, group_moments
from segmentlab.operators.silhouette import compute_silhouette_scores
from segmentlab.operators.splitting import filter_splits
from segmentlab.plans.exploration import SCATTER_BINS
from segmentlab.plans.preparation import HOME_KEY, TARGET
from segmentlab.plans.samples import load_homes, load_train
from segmentlab.plans.segmenter import ENCODER, LABEL_COLUMNS, PREDICTORS, Segmenter
from segmentlab.sources.saved import save_fitted_state, save_table
from segmentlab.sources.storage import resolve_output_folder, small_result

CLUSTER_PANELS = (
    ScatterPanel("bedroomcnt", "bathroomcnt", "cluster_bedbath"),
    ScatterPanel("bedroomcnt", "bathroomcnt", "cluster_bedbathsqft"),
    ScatterPanel("bedroomcnt", "sq_ft", "cluster_bedbathsqft"),
    ScatterPanel("bathroomcnt", "sq_ft", "cluster_bedbathsqft"),
    ScatterPanel("longitude", "latitude", "cluster_latlong"),
)


def label_homes(homes: DataFrame) -> DataFrame:
    """Add the four cluster labels to all homes, using centroids fitted on the train split."""
    return Segmenter.fit(filter_splits(homes, "train")).transform(homes)


def build_centroid_table(
    spark: SparkSession, clusterings: Mapping[str, Clustering]
) -> DataFrame:
    """Return one row per segmentation and cluster, with its centroid, size and inertia."""
    rows = [
        (name, *cluster)
        for name, clustering in clusterings.items()
        for cluster in clustering.clusters()
    ]
    return create_local_table(spark, rows, f"segmentation string, {CLUSTER_SCHEMA}")


def aggregate_error_by_cluster(train: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Materialize the count, mean and variance of the log error per segmentation and cluster."""
    assignments = explode_cluster_assignments(
        segmenter.scaler.transform(train), segmenter.clusterings, "segmentation"
    )
    keys = ["segmentation", "cluster"]
    return GroupStats(group_moments(assignments, TARGET, keys), keys).table


def build_cluster_grids(labelled: DataFrame) -> DataFrame:
    """Count labelled homes per scatter plot grid cell and cluster label."""
    return grid_counts(labelled, CLUSTER_PANELS, SCATTER_BINS).selectExpr(
        "replace(hue, 'cluster_', '') AS segmentation",
        "x",
        "y",
        "x_bin",
        "y_bin",
        "label",
        "n",
    )


@small_result
def cluster_centres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the segmentations on the scaled train split, save them, and return their centroids."""
    segmenter = Segmenter.fit(load_train(spark, data_dir, PREDICTORS))
    save_fitted_state(resolve_output_folder(spark, out_dir), "segmenter", segmenter)
    return build_centroid_table(spark, segmenter.clusterings)


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes from all splits with their cluster label in each segmentation."""
    homes = load_homes(spark, data_dir, PREDICTORS)
    return label_homes(homes).select(*HOME_KEY, "split", *LABEL_COLUMNS)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's cluster labels and the nine one-hot indicators used by the models."""
    return ENCODER.transform(cluster_features(spark, data_dir))


@small_result
def cluster_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log error statistics per cluster, with a one-way ANOVA for each segmentation."""
    train = load_train(spark, data_dir, PREDICTORS)
    segmenter = Segmenter.fit(train)
    error_stats = aggregate_error_by_cluster(train, segmenter)
    anova = anova_of_moments(error_stats, ["segmentation"]).drop("n", "k")
    centroids = build_centroid_table(spark, segmenter.clusterings).drop("n", "inertia")
    return centroids.join(error_stats, ["segmentation", "cluster"]).join(
        anova, "segmentation"
    )


@small_result
def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores (-1 to 1) per cluster and per segmentation on the train split."""
    train = load_train(spark, data_dir, PREDICTORS)
    segmenter = Segmenter.fit(train)
    scores = compute_silhouette_scores(
        segmenter.scaler.transform(train), segmenter.clusterings, "segmentation"
    )
    centroids = build_centroid_table(spark, segmenter.clusterings).drop("n", "inertia")
    window = "OVER (PARTITION BY segmentation)"
    return add_columns(
        centroids.join(scores, ["segmentation", "cluster"]),
        overall_silhouette=f"sum(n * silhouette) {window} / sum(n) {window}",
    )


@small_result
def cluster_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned scatter plots of the train clusters over pairs of their features."""
    return build_cluster_grids(label_homes(load_train(spark, data_dir, PREDICTORS)))


def cluster_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a separately binned histogram of the train log error per ``bedbath`` cluster."""
    train = load_train(spark, data_dir, PREDICTORS)
    labelled = Segmenter.fit(train, ["bedbath"]).transform(train)
    return count_histogram(labelled, TARGET, ["cluster_bedbath"])


@small_result
def cluster_box_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics of the train log error per ``bedbath`` cluster.

    Also writes the homes that fall outside the whiskers.
    """
    train = load_train(spark, data_dir)
    segmenter = Segmenter.fit(train, ["bedbath"])
    box_plot = BoxPlot(segmenter.transform(train), TARGET, ["cluster_bedbath"])
    save_table(
        resolve_output_folder(spark, out_dir) / "beyond_whiskers",
        box_plot.beyond_whiskers(),
    )
    centroid_rows = zip(
        segmenter.labels["bedbath"], segmenter.clusterings["bedbath"].centres
    )
    centroids = create_local_table(
        spark, centroid_rows, "cluster_bedbath string, centre array<double>"
    )
    return centroids.join(box_plot.summary(), "cluster_bedbath")
