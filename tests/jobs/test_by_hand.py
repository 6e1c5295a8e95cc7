"""Test jobs against hand-calculated results for a synthetic dataset of six parcels."""

import math
from datetime import date

import pytest

from segmentlab.plans import cluster_models, extract, preparation, samples
from segmentlab.sources.tables import PARCELS, SALES, SCHEMAS
from segmentlab.streaming import sales as streams
from tests.support.town import write_tables
from tests.support.truth import close

MARCH = date(2017, 3, 1)
APRIL = date(2017, 4, 1)
NEXT_YEAR = date(2018, 1, 1)

# The first two parcel IDs hash to the training split and the third to the validation split.
TIED = 1
TWICE = 3
ALONE = 2
UNPLACED = 50
RESOLD = 51
UNSOLD = 52
UNKNOWN_PARCEL = 99

SALE_ROWS = [
    (TIED, 0.9, MARCH),
    (TIED, 0.1, APRIL),
    (TIED, 0.3, APRIL),
    (TIED, math.nan, APRIL),
    (TWICE, 0.5, MARCH),
    (TWICE, 0.5, MARCH),
    (ALONE, 0.7, APRIL),
    (ALONE, 0.7, None),
    (UNPLACED, 0.2, MARCH),
    (RESOLD, 0.4, NEXT_YEAR),
    (UNKNOWN_PARCEL, 0.6, MARCH),
    (None, 0.8, MARCH),
]


@pytest.fixture(scope="module")
def street(tmp_path_factory):
    def make_parcel(parcel_id, bedrooms, **overrides):
        constant_cols = (
            "id propertylandusetypeid bathroomcnt latitude longitude yearbuilt".split()
        )
        defaults = {
            "calculatedfinishedsquarefeet": 900,
            "taxvaluedollarcnt": 9e4,
            "fips": 6037,
        }
        return (
            dict.fromkeys(constant_cols, 1)
            | defaults
            | {"parcelid": parcel_id, "bedroomcnt": bedrooms}
            | overrides
        )

    tables = {name: [] for name in SCHEMAS}
    tables["propertylandusetype"] = [
        {"propertylandusetypeid": 1, "propertylandusedesc": "Single Family Residential"}
    ]
    tables[PARCELS] = [
        make_parcel(TIED, 1),
        make_parcel(TWICE, 2),
        make_parcel(ALONE, 3, fips=6059),
        make_parcel(UNPLACED, None, latitude=math.nan, fips=None),
        make_parcel(RESOLD, None),
        make_parcel(UNSOLD, 1, storytypeid=7),
    ]
    tables[SALES] = [
        dict(zip(SCHEMAS[SALES], (i, *sale))) for i, sale in enumerate(SALE_ROWS)
    ]
    return write_tables(tmp_path_factory.mktemp("street"), tables)


def test_source_checks(spark, street):
    rows = extract.source_checks(spark, street).collect()
    assert len(rows) == 13 and {row for row in rows if row.n_failed} == {
        ("sale_without_parcelid", 12, 1),
        ("sale_without_date", 12, 1),
        ("sale_without_logerror", 12, 1),
        ("sale_of_unknown_parcel", 12, 1),
        ("sale_repeated", 12, 1),
        ("parcel_without_coordinates", 6, 1),
        ("unknown_storytypeid", 6, 1),
    }


def test_cleaning_funnel(spark, street):
    counts = [
        row.n_rows for row in preparation.cleaning_funnel(spark, street).collect()
    ]
    assert counts == [12, 9, 8, 7, 6, 6, 5, 4, 3, 1, 0]


def test_sample_shapes_includes_empty_split(spark, street):
    shapes = sorted(samples.sample_shapes(spark, street).collect())
    assert shapes == [("test", 0, 18), ("train", 3, 18), ("validate", 1, 18)]


def test_parcel_sale_alignment(spark, street):
    assert set(extract.parcel_sale_alignment(spark, street).collect()) == {
        (TIED, True, 900, 9e4, 4, APRIL),
        (TWICE, True, 900, 9e4, 2, MARCH),
        (ALONE, True, 900, 9e4, 2, APRIL),
        (UNPLACED, True, 900, 9e4, 1, MARCH),
        (RESOLD, True, 900, 9e4, 1, NEXT_YEAR),
        (UNSOLD, True, 900, 9e4, 0, None),
        (UNKNOWN_PARCEL, False, None, None, 1, MARCH),
    }


def test_mean_baseline(spark, street):
    stddev = math.sqrt(0.08 / 3)
    assert {
        row[0]: row[1:] for row in cluster_models.mean_baseline(spark, street).collect()
    } == {
        "train": close((3, 0.3, 0.3, stddev, stddev)),
        "validate": close((1, 0.7, 0.3, 0, 0.4)),
    }


def test_latest_sale(spark, street):
    assert {
        row[0]: row[1:] for row in streams.stream_latest_sale(spark, street).collect()
    } == {
        TIED: (APRIL, 4, 3, close(0.2)),
        TWICE: (MARCH, 2, 2, 0.5),
        ALONE: (APRIL, 1, 1, 0.7),
        UNPLACED: (MARCH, 1, 1, 0.2),
        RESOLD: (NEXT_YEAR, 1, 1, 0.4),
        UNKNOWN_PARCEL: (MARCH, 1, 1, 0.6),
    }


def test_distinct_sales(spark, street):
    errors = [
        row.logerror for row in streams.stream_distinct_sales(spark, street).collect()
    ]
    assert sorted(errors) == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.9]


def test_monthly_error(spark, street):
    assert {
        row[:2]: row[2:]
        for row in streams.stream_monthly_error(spark, street).collect()
    } == {
        (6037, MARCH): close((3, 1.9 / 3, math.sqrt(1.31 / 3))),
        (6037, APRIL): close((2, 0.2, math.sqrt(0.05))),
        (6037, NEXT_YEAR): close((1, 0.4, 0.4)),
        (6059, APRIL): close((1, 0.7, 0.7)),
    }


def test_target_correlations(spark, street):
    rows = streams.stream_target_correlations(spark, street).collect()
    # Seven sales have both values: bedrooms sum to 13, errors to 3.7 and their products to 7.5.
    expected_r = (7 * 7.5 - 13 * 3.7) / math.sqrt(
        (7 * 29 - 13**2) * (7 * 2.39 - 3.7**2)
    )
    assert [row for row in rows if row.r is not None] == [
        ("bedroomcnt", 7, close(expected_r))
    ]
    assert {row.feature: row.n for row in rows}.items() >= {
        "latitude": 8,
        "yearbuilt": 9,
    }.items()
