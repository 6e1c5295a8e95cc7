"""Tests for dataset splitting, feature scaling, outlier fences and feature encoding."""

from math import nan

import pytest

from segmentlab.operators import splitting
from segmentlab.operators.encoding import (
    OneHotEncoder,
    polynomial_terms,
    polynomial_vector,
)
from segmentlab.operators.outliers import Fences, count_outliers
from segmentlab.operators.scaling import MinMaxScaler
from segmentlab.operators.splitting import sample_sizes, split_by_key, split_exactly


def test_split_by_key_matches_proportions_and_is_independent_of_other_rows(spark):
    split_df = split_by_key(spark.range(50_000), "id")
    expected = {"train": 28_000, "validate": 12_000, "test": 10_000}
    assert sample_sizes(split_df) == pytest.approx(expected, rel=0.03)
    subset_df = split_by_key(spark.range(100).repartition(3), "id")
    assert sorted(subset_df.collect()) == split_df.filter("id < 100").collect()
    assert split_by_key(spark.range(100), "id", seed=1).collect() != sorted(
        subset_df.collect()
    )


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (51_728, [28_967, 12_415, 10_346]),
        (15, [8, 4, 3]),
        (2, [0, 1, 1]),
        (1, [0, 0, 1]),
        (0, [0, 0, 0]),
    ],
)
def test_exact_split_sizes(spark, n, sizes):
    assert list(sample_sizes(split_exactly(spark.range(n), ["id"])).values()) == sizes


def test_exact_split_is_independent_of_bucketing_and_partitioning(spark, monkeypatch):
    baseline_rows = split_exactly(spark.range(5_000), ["id"]).collect()
    monkeypatch.setattr(splitting, "BUCKET_BITS", 3)
    monkeypatch.setattr(splitting, "MAX_SORTED_ROWS", 20)
    assert (
        sorted(split_exactly(spark.range(5_000).repartition(5), ["id"]).collect())
        == baseline_rows
    )
    test_ids = [row.id for row in baseline_rows if row.split == "test"]
    assert sum(test_ids) / len(test_ids) == pytest.approx(2_500, rel=0.06)


def test_scaling_is_unclipped_and_handles_constant_and_empty_columns(table):
    schema = "x int, constant double, void double"
    train_df = table(schema, (2, 1, None), (4, 1, nan), (None, nan, None))
    scaler = MinMaxScaler.fit(train_df, train_df.columns)
    assert scaler.transform(train_df).collect() == [
        (0, 0, None),
        (1, 0, None),
        (None, None, None),
    ]
    assert scaler.transform(table(schema, (6, 3, 1))).collect() == [(2, 2, None)]


def test_fences_with_two_iqr_multipliers(table):
    df = table("x int", (1,), (2,), (3,), (10,), (None,))
    fences = Fences.fit(df, ["x"], k=1.5)
    assert count_outliers(df, fences, fences.with_factor(15)).collect() == [
        ("x", 1.5, 4, 1.75, 4.75, 3, -2.75, 9.25, 1),
        ("x", 15, 4, 1.75, 4.75, 3, -43.25, 49.75, 0),
    ]
    holdout_df = table("x double", (9.25,), (9.26,), (-2.76,), (None,))
    assert fences.remove(holdout_df).collect() == [(9.25,), (None,)]


def test_zero_iqr_flags_differing_values_and_null_quartiles_flag_nothing(table):
    schema = "pools double, void double"
    fences = Fences.fit(table(schema, *[(0, None)] * 4, (1, None)), ["void", "pools"])
    flagged_df = fences.flag(table(schema, (1, 9), (0, 9), (nan, 9))).drop(
        "pools", "void"
    )
    assert flagged_df.collect() == [(True, ["pools"]), (False, []), (False, [])]


def test_one_hot_levels_come_from_training_data(table):
    train_df = table("size string", ("mid's",), ("high",), ("low",), (None,))
    encoder = OneHotEncoder.fit(train_df, ["size"])
    holdout_df = table(
        "size string", ("low",), ("mid's",), ("high",), ("new",), (None,)
    )
    expected = [[1, 0], [0, 1], [0, 0], [0, 0], [0, 0]]
    assert encoder.names == ["size_low", "size_mid's"]
    assert [
        list(row[1:]) for row in encoder.transform(holdout_df).collect()
    ] == expected
    assert [row[0] for row in holdout_df.select(encoder.vector()).collect()] == expected


def test_one_hot_levels_support_special_characters(table):
    levels = ["", "${spark.app.name}", "a\\", "b\nc", "d`e.f"]
    df = table("name string", *[(level,) for level in levels])
    encoded_df = OneHotEncoder.fit(df, ["name"]).transform(df)
    assert [sum(row[1:]) for row in encoded_df.collect()] == [0, 1, 1, 1, 1]


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 10 levels"):
        OneHotEncoder.fit(
            spark.range(11).selectExpr("string(id) AS name"), ["name"], max_levels=10
        )


def test_polynomial_terms(table):
    df = table("a double, b int", (2, 3), (0, 0), (nan, 1), (1, None))
    vectors = [row[0] for row in df.select(polynomial_vector(["a", "b"], 2)).collect()]
    assert vectors == [[1, 2, 3, 4, 6, 9], [1, 0, 0, 0, 0, 0], None, None]
    assert len(polynomial_terms("abcdefghi", 3)) == 220
    assert len(polynomial_terms("abcdefghi", 3, powers=False)) == 130
