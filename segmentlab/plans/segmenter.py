"""The four named k-means segmentations of homes and their one-hot encoding for the models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmentlab.functions.sql import array, add_columns, text
from segmentlab.operators.encoding import OneHotEncoder
from segmentlab.operators.kmeans import Clustering, KMeansSpec, fit_kmeans
from segmentlab.operators.scaling import MinMaxScaler

ROOMS = ("bedroomcnt", "bathroomcnt")
LOCATION = ("latitude", "longitude")

# Input features for the segmentations and for the models fitted directly on the measures.
PREDICTORS = (*ROOMS, "sq_ft", *LOCATION, "taxval_sqft")

SEGMENTATIONS = {
    "bedbath": KMeansSpec(ROOMS, 3),
    "bedbathsqft": KMeansSpec((*ROOMS, "sq_ft"), 3),
    "bedbathtaxvaluepersqft": KMeansSpec((*ROOMS, "taxval_sqft"), 3),
    "latlong": KMeansSpec(LOCATION, 4),
}

# Cluster labels for each segmentation.
LABELS = {
    "bedbath": ("low", "mid", "high"),
    "bedbathsqft": ("low", "mid", "high"),
    "bedbathtaxvaluepersqft": ("0", "1", "2"),
    "latlong": ("west", "central", "east", "north"),
}

ENCODER = OneHotEncoder({f"cluster_{name}": labels for name, labels in LABELS.items()})
LABEL_COLUMNS = tuple(ENCODER.levels)
INDICATORS = tuple(ENCODER.names)


@dataclass(frozen=True)
class Segmenter:
    """A scaler and centroids fitted on the train split, with a label for each cluster."""

    scaler: MinMaxScaler
    clusterings: Mapping[str, Clustering]
    labels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, train: DataFrame, names: Sequence[str] = tuple(SEGMENTATIONS)
    ) -> "Segmenter":
        """Fit each named segmentation independently from the unscaled train split."""
        scaler = MinMaxScaler.fit(train, PREDICTORS)
        specs = {name: SEGMENTATIONS[name] for name in names}
        clusterings = fit_kmeans(scaler.transform(train), specs, scaled=True)
        return cls(
            scaler,
            clusterings,
            {name: get_cluster_labels(name, clusterings[name]) for name in names},
        )

    @classmethod
    def from_dict(cls, state: Mapping) -> "Segmenter":
        """Deserialize a segmenter from the output of ``dataclasses.asdict``."""
        clusterings = {
            name: Clustering(**fields) for name, fields in state["clusterings"].items()
        }
        return cls(MinMaxScaler(**state["scaler"]), clusterings, state["labels"])

    def transform(self, homes: DataFrame) -> DataFrame:
        """Add ``cluster_<segmentation>`` labels to unscaled homes, null if a feature is missing."""
        columns = {}
        for name, clustering in self.clusterings.items():
            cluster_id = clustering.nearest(
                [self.scaler.expression(feature) for feature in clustering.features]
            )
            labels = array(map(text, self.labels[name]))
            columns[f"cluster_{name}"] = f"string(get({labels}, {cluster_id}))"
        return add_columns(homes, **columns)


def get_cluster_labels(segmentation: str, clustering: Clustering) -> list[str]:
    """Return the cluster labels, indexed by cluster ID.

    IDs are ordered by the centroid's first coordinate. For rooms that gives low, mid and high. For
    location the last cluster is the northernmost, and the others are labelled by longitude.
    """
    labels = LABELS[segmentation]
    if segmentation != "latlong" or not clustering.centres:
        return list(labels[: len(clustering.centres)])
    southern_ids = range(len(clustering.centres) - 1)
    west_to_east = sorted(
        southern_ids, key=lambda cluster: clustering.centres[cluster][1]
    )
    return [
        *(labels[west_to_east.index(cluster)] for cluster in southern_ids),
        labels[-1],
    ]
