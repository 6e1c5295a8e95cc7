"""Fixtures for each dataset's fitted cluster centres and brute-force reference labels."""

import pandas as pd
import pytest

from segmentlab.plans.segmenter import INDICATORS
from segmentlab.plans.segments import cluster_centres
from tests.support import brute
from tests.support.study import SEGMENTATIONS


@pytest.fixture(scope="session")
def centre_rows(spark, data_dir):
    return sorted(cluster_centres(spark, data_dir).collect())


@pytest.fixture(scope="session")
def centres(centre_rows):
    return {
        name: [row.centre for row in centre_rows if row.segmentation == name]
        for name in SEGMENTATIONS
    }


@pytest.fixture(scope="session")
def add_labels(truth, centres):
    by_longitude = sorted(range(3), key=lambda cluster: centres["latlong"][cluster][1])
    cluster_labels = {
        "bedbath": {0: "low", 1: "mid", 2: "high"},
        "bedbathsqft": {0: "low", 1: "mid", 2: "high"},
        "bedbathtaxvaluepersqft": {0: "0", 1: "1", 2: "2"},
        "latlong": {**dict(zip(by_longitude, ["west", "central", "east"])), 3: "north"},
    }

    def label_homes(homes: pd.DataFrame) -> pd.DataFrame:
        homes = homes.copy()
        for name, (features, _) in SEGMENTATIONS.items():
            assignments = brute.nearest(
                brute.min_max_scale(homes, truth.train, features), centres[name]
            )
            homes[f"cluster_{name}"] = [
                cluster_labels[name].get(cluster) for cluster in assignments
            ]
        for indicator in INDICATORS:
            column, level = indicator.rsplit("_", 1)
            homes[indicator] = (homes[column] == level).astype(int)
        return homes

    return label_homes


@pytest.fixture(scope="session")
def labelled(truth, add_labels):
    return add_labels(truth.homes)


@pytest.fixture(scope="session")
def labelled_train(labelled):
    return labelled.query("split == 'train'")
