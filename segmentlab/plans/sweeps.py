"""Exploratory k-means sweeps for choosing features and the number of clusters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.operators.distributions import ScatterPanel, grid_counts
from segmentlab.operators.groups import create_local_table
from segmentlab.operators.kmeans import (
    CLUSTER_SCHEMA,
    Clustering,
    KMeansSpec,
    with_cluster_columns,
    explode_cluster_assignments,
    fit_kmeans,
)
from segmentlab.operators.lloyd import first_distinct_points, fit_from_centres
from segmentlab.operators.scaling import MinMaxScaler
from segmentlab.operators.significance import one_way_anova
from segmentlab.operators.splitting import SEED
from segmentlab.plans.exploration import SCATTER_BINS
from segmentlab.plans.preparation import HOME_KEY, TARGET, derive_size_and_location
from segmentlab.plans.samples import OUTLIER_MEASURES, load_train, scale_measures, trim
from segmentlab.plans.segmenter import LOCATION, ROOMS, SEGMENTATIONS
from segmentlab.plans.segments import build_centroid_table
from segmentlab.sources.saved import save_table
from segmentlab.sources.storage import resolve_output_folder, small_result
from segmentlab.sources.tables import PARCELS, read_table

SWEEP_K_VALUES = range(3, 9)
ELBOW_K_VALUES = range(2, 11)

UNSCALED_SEGMENTATIONS = {
    "bathsqft": KMeansSpec(("bathroomcnt", "sq_ft"), 4),
    "bathbed": KMeansSpec(("bathroomcnt", "bedroomcnt"), 3),
}

# These cluster on the target itself. To avoid target leakage, never use them as model features.
TARGET_SEGMENTATIONS = {
    "age_logerror": ("age", TARGET),
    "logerror_sq_ft": (TARGET, "sq_ft"),
}

# About a metre on the ground.
CONVERGENCE_TOLERANCE_DEGREES = 0.00001


class LocationSweep:
    """Clusterings of train homes by their scaled coordinates, one per k in SWEEP_K_VALUES."""

    def __init__(self, train: DataFrame):
        scaled = scale_measures(train, LOCATION)
        self._spark = train.sparkSession
        self.fits = fit_kmeans(
            scaled, {k: KMeansSpec(LOCATION, k) for k in SWEEP_K_VALUES}, scaled=True
        )
        self._members = explode_cluster_assignments(scaled, self.fits, "k")

    def assignments(self) -> DataFrame:
        """Return one row per home and k, with the assigned cluster and its centroid."""
        rows = [
            (k, cluster, *centroid)
            for k, clustering in self.fits.items()
            for cluster, centroid in enumerate(clustering.centres)
        ]
        schema = "k int, cluster int, centre_latitude double, centre_longitude double"
        centroids = create_local_table(self._spark, rows, schema)
        return self._members.join(F.broadcast(centroids), ["k", "cluster"]).select(
            *HOME_KEY, "k", *LOCATION, "cluster", "centre_latitude", "centre_longitude"
        )

    def tests(self) -> DataFrame:
        """Return the centroids and a one-way ANOVA of the log error across clusters for each k."""
        rows = [
            (k, sum(clustering.sizes), clustering.centres)
            for k, clustering in self.fits.items()
        ]
        centroids = create_local_table(
            self._spark, rows, "k int, n bigint, centres array<array<double>>"
        )
        assignments = self._members.withColumnRenamed("k", "wanted")
        anova = one_way_anova(assignments, TARGET, "cluster", by=["wanted"])
        anova_by_k = anova.selectExpr("wanted AS k", "f_stat", "p_value", "reject")
        return centroids.join(anova_by_k, "k", "left")


def build_elbow_table(train: DataFrame) -> DataFrame:
    """Compute inertia per unscaled segmentation and k in ELBOW_K_VALUES, with a k = 1 baseline."""
    specs = {
        (name, k): KMeansSpec(spec.features, k)
        for name, spec in UNSCALED_SEGMENTATIONS.items()
        for k in (1, *ELBOW_K_VALUES)
    }
    clusterings = fit_kmeans(train, specs)
    rows = [
        (
            name,
            k,
            sum(model.sizes),
            sum(clusterings[name, 1].inertias),
            sum(model.inertias),
            model.centres,
        )
        for (name, k), model in clusterings.items()
        if k in ELBOW_K_VALUES
    ]
    schema = """segmentation string, k int, n bigint, total_ss double, inertia double,
                centres array<array<double>>"""
    return create_local_table(train.sparkSession, rows, schema)


def location_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train home's location cluster for k from 3 to 8."""
    return LocationSweep(load_train(spark, data_dir, LOCATION)).assignments()


@small_result
def location_anova_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of the log error across location clusters for k from 3 to 8."""
    return LocationSweep(load_train(spark, data_dir, LOCATION)).tests()


@small_result
def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for k from 2 to 10, excluding outliers."""
    return build_elbow_table(trim(load_train(spark, data_dir, OUTLIER_MEASURES)))


@small_result
def unscaled_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the trimmed, unscaled train homes and return the clusters with their mean log error.

    Also writes the homes with their two cluster IDs.
    """
    train = trim(load_train(spark, data_dir))
    clusterings = fit_kmeans(train, UNSCALED_SEGMENTATIONS)
    _write_cluster_assignments(train, clusterings, out_dir)
    assignments = explode_cluster_assignments(train, clusterings, "segmentation")
    keys = ["segmentation", "cluster"]
    mean_errors = aggregate(assignments, keys, mean_logerror=f"avg({TARGET})")
    return build_centroid_table(spark, clusterings).join(mean_errors, keys)


@small_result
def trimmed_cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the size and room clusters of the trimmed train homes, with the mean log error per cell.

    Size clusters use unscaled features and room clusters use scaled ones. Each centroid is
    reported in the units it was fitted in.
    """
    train = trim(load_train(spark, data_dir, OUTLIER_MEASURES))
    scaler = MinMaxScaler.fit(train, ROOMS)
    size_spec = UNSCALED_SEGMENTATIONS["bathsqft"]
    scaled_columns = {f"scaled_{name}": scaler.expression(name) for name in ROOMS}
    inputs = add_columns(train, **scaled_columns)
    room_spec = SEGMENTATIONS["bedbath"]._replace(features=tuple(scaled_columns))
    clusterings = fit_kmeans(inputs, {"bathsqft": size_spec, "bedbath": room_spec})

    panels = ScatterPanel(*size_spec.features, "bathsqft"), ScatterPanel(
        *ROOMS, "bedbath"
    )
    cells = grid_counts(
        with_cluster_columns(inputs, clusterings), panels, SCATTER_BINS, shade=TARGET
    )
    keyed_cells = add_columns(cells, segmentation="hue", cluster="int(label)")
    return keyed_cells.join(
        build_centroid_table(spark, clusterings).drop("n"), ["segmentation", "cluster"]
    ).select(
        "segmentation",
        "x",
        "y",
        "x_bin",
        "y_bin",
        "cluster",
        "centre",
        "n",
        "mean_logerror",
    )


@small_result
def target_cluster_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the trimmed train homes on log error with age and with size, for k from 3 to 8.

    Also writes the homes with their cluster ID in each of the twelve clusterings.
    """
    train = scale_measures(
        trim(load_train(spark, data_dir, OUTLIER_MEASURES)), ("age", "sq_ft")
    )
    specs = {
        (name, k): KMeansSpec(features, k)
        for name, features in TARGET_SEGMENTATIONS.items()
        for k in SWEEP_K_VALUES
    }
    clusterings = fit_kmeans(train, specs)
    inputs = train.select(*HOME_KEY, "age", "sq_ft")
    _write_cluster_assignments(
        inputs,
        {f"{name}_{k}": model for (name, k), model in clusterings.items()},
        out_dir,
    )
    rows = [
        (*key, *cluster)
        for key, model in clusterings.items()
        for cluster in model.clusters()
    ]
    return create_local_table(
        spark, rows, f"segmentation string, k int, {CLUSTER_SCHEMA}"
    )


def repeatable_location_centres(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Cluster all parcels by location deterministically, so any engine can reproduce the result.

    The initial centroids are the first k distinct locations, ordered by the seeded MD5 digest of
    the parcel ID.
    """
    parcels = derive_size_and_location(read_table(spark, data_dir, PARCELS))
    digest = F.expr(f"md5(concat('{SEED}:', parcelid))")
    initial_centroids = first_distinct_points(parcels, LOCATION, digest, k)
    # Cache the coordinates, as every iteration reads them. If an executor is lost, only its
    # partitions have to be reread from the parcels table.
    coordinates = parcels.select(*LOCATION).dropna().persist()
    try:
        clustering = fit_from_centres(
            coordinates, LOCATION, initial_centroids, CONVERGENCE_TOLERANCE_DEGREES
        )
    finally:
        coordinates.unpersist()
    rows = [
        (i, *centroid, n, inertia, clustering.iterations)
        for i, centroid, n, inertia in clustering.clusters()
    ]
    schema = "cluster int, latitude double, longitude double, n bigint, inertia double, rounds int"
    return create_local_table(spark, rows, schema)


def _write_cluster_assignments(
    homes: DataFrame, clusterings: Mapping[str, Clustering], out_dir: str | None
) -> None:
    assignments = with_cluster_columns(
        homes, {f"cluster_{name}": model for name, model in clusterings.items()}
    )
    save_table(
        resolve_output_folder(homes.sparkSession, out_dir) / "clustered_homes",
        assignments,
    )
