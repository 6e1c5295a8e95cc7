"""Test regression on condensed samples against hand-computed values, NumPy and MLlib."""

from math import nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from segmentlab.operators import condensing, lasso
from segmentlab.operators.condensing import condense_indicators, condense_measures
from segmentlab.operators.regression import (
    Design,
    error_reduction_percent,
    rmse_by_group,
)
from tests.support import brute
from tests.support.truth import close


def frame(spark, features, target):
    return spark.createDataFrame(
        pa.table({**dict(zip("abcdef", features.T)), "y": target})
    )


def build_design(df, degree=1, condense_fn=condense_measures):
    return condense_fn(df, df.columns[:-1], "y", {"all": F.lit(True)}, degree)["all"]


def test_regression_matches_hand_computed_values(table):
    df = table("x double, y int", (1, 1), (2, 3), (3, 2), (4, 4), (nan, 9), (9, None))
    design = build_design(df)
    model = design.least_squares()
    baseline = design.least_squares(degree=0)
    assert model.named_weights() == [("intercept", close(0.5)), ("x", close(0.8))]
    assert [design.rmse(model), design.rmse(baseline)] == close([0.45**0.5, 1.25**0.5])
    assert error_reduction_percent(design.rmse(baseline), design.rmse(model)) == 40
    assert design.lasso(0.5).weights == close([1.5, 0.4])
    assert design.lasso(1).weights == [close(2.5), 0]
    scored_df = df.dropna().withColumn("line", model.prediction())
    assert rmse_by_group(scored_df, "y", ["line"]).first() == (4, close(0.45**0.5))


def test_results_are_null_without_complete_rows(table):
    df = table("x double, y double", (1, None))
    design = build_design(df)
    for model in (design.least_squares(), design.lasso(1)):
        assert (model.weights, design.rmse(model)) == ([None, None], None)
        assert df.select(model.prediction(), model.indicator_prediction()).first() == (
            None,
            None,
        )
    assert (
        error_reduction_percent(0.0, 0.0) is error_reduction_percent(1.0, None) is None
    )


def test_fit_is_optimal_with_collinear_and_constant_features(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 2_000))
    target = a - b**2 + rng.normal(size=2_000)
    features = np.column_stack([a, b, a + b, np.full(2_000, 0.1), np.zeros(2_000)])
    design = build_design(frame(spark, features, target).repartition(40), degree=2)
    model = design.least_squares()
    expected = brute.build_design_matrix(features[:, :2], 2) @ brute.least_squares(
        features[:, :2], target, 2
    )
    np.testing.assert_allclose(
        brute.build_design_matrix(features, 2) @ model.weights, expected, atol=1e-9
    )
    assert (design.n, design.rmse(model)) == (
        2_000,
        close(brute.rmse(target, expected)),
    )
    for alpha in (0.3, 1e-3, 1e-6):
        brute.check_lasso(
            features, target, design.lasso(alpha, degree=1).weights, alpha
        )


def test_polynomial_fit_is_accurate_with_large_feature_offset(spark):
    offsets = np.linspace(-0.5, 0.5, 500)
    design = build_design(frame(spark, 118 + offsets[:, None], offsets**3), degree=3)
    assert design.rmse(design.least_squares()) < 1e-7


def test_fits_underdetermined_system_exactly(spark):
    rng = np.random.default_rng(8)
    design = build_design(frame(spark, rng.random((5, 3)), rng.random(5)), degree=3)
    assert design.rmse(design.least_squares()) == close(0)


@pytest.mark.parametrize("limit", [100, 1], ids=["by combination", "by row"])
def test_indicator_fit_matches_full_data_fit(spark, monkeypatch, limit):
    monkeypatch.setattr(condensing, "MAX_COMBINATIONS", limit)
    rng = np.random.default_rng(9)
    level = rng.integers(3, size=900)
    features = np.column_stack(
        [level == 1, level == 2, rng.random((900, 2)) < 0.4]
    ).astype(int)
    target = level * features[:, 2] + rng.normal(size=900)
    df = frame(spark, features, target)
    design = build_design(df, 2, condense_indicators)
    model = design.least_squares()
    expected = brute.build_design_matrix(features, 2) @ brute.least_squares(
        features, target, 2
    )
    predictions_df = df.select(model.prediction(), model.indicator_prediction())
    for predicted in np.array(predictions_df.collect()).T:
        np.testing.assert_allclose(predicted, expected, atol=1e-10)
    assert design.rmse(model) == close(brute.rmse(target, expected))


def test_indicator_condensing_strategies_produce_same_model(spark, monkeypatch):
    rng = np.random.default_rng(11)
    features = rng.integers(2, size=(500, 3))
    df = frame(spark, features, features[:, 0] + rng.normal(size=500))
    by_combination = build_design(df, 3, condense_indicators).least_squares()
    monkeypatch.setattr(condensing, "MAX_COMBINATIONS", 1)
    by_row = build_design(df, 3, condense_indicators).least_squares()
    assert len(by_row.terms) == 8
    assert (by_row.terms, by_row.weights) == (
        by_combination.terms,
        close(by_combination.weights),
    )


def build_weighted_design(features, target, row_counts):
    """Build a design using ``row_counts`` as frequency weights."""
    rows = (
        np.column_stack([brute.build_design_matrix(features), target])
        * np.sqrt(row_counts)[:, None]
    )
    r_factor = np.linalg.qr(np.vstack([rows, np.zeros((rows.shape[1],) * 2)]), "r")
    return Design(
        [(), *zip("abcdefghij"[: len(features[0])])], int(sum(row_counts)), r_factor
    )


def test_lasso_distinguishes_nearly_collinear_features():
    row_counts = np.array([10_000_000, 9_999_995, 5])
    design = build_weighted_design(
        [[0, 0], [1, 1], [0, 1]], [0, 0.02, 0.02], row_counts
    )
    assert design.lasso(1e-4).weights[1:] == [0, close(0.02 - 1e-4 / 0.25)]


def test_lasso_is_optimal_on_random_singular_designs():
    rng = np.random.default_rng(12)
    for n_rows in [*range(1, 15)] * 20:
        features = rng.integers(2, size=(n_rows, 9))
        target = rng.normal(size=n_rows).round(1)
        design = build_weighted_design(features, target, np.ones(n_rows))
        for alpha in (0.1, 1e-3, 1e-7, 0):
            brute.check_lasso(features, target, design.lasso(alpha).weights, alpha)


def test_lasso_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(lasso, "STEPS_PER_INPUT", 0)
    with pytest.raises(ArithmeticError, match="minimum"):
        build_weighted_design([[0], [1]], [0, 1], np.ones(2)).lasso(0.01)


def test_duplicating_all_rows_leaves_normalised_weights_unchanged():
    rng = np.random.default_rng(13)
    features = rng.random((200, 4)) < [0.5, 0.1, 0.02, 0.3]
    target = features @ [0.02, 0.03, 0.1, 0] + rng.normal(0, 0.01, 200)
    original, duplicated = (
        build_weighted_design(features, target, np.full(200, copies))
        for copies in (1, 10_000)
    )
    weights = original.lasso(0.001, normalize=True).weights
    assert all(weights[1:4]) and duplicated.lasso(
        0.001, normalize=True
    ).weights == close(weights)


@pytest.mark.parametrize("normalize", [False, True])
def test_lasso_matches_mllib(spark, normalize):
    rng = np.random.default_rng(10)
    n = 400
    alpha = 0.01
    features = rng.normal(size=(n, 3)) * [1, 5, 0.05]
    df = frame(spark, features, features @ [1, 0.1, 0] + rng.normal(size=n))
    mllib_model = LinearRegression(
        labelCol="y",
        elasticNetParam=1,
        regParam=alpha,
        standardization=normalize,
        tol=1e-12,
    ).fit(VectorAssembler(inputCols=list("abc"), outputCol="features").transform(df))
    model = build_design(df).lasso(alpha, normalize=normalize)
    np.testing.assert_allclose(
        model.weights, [mllib_model.intercept, *mllib_model.coefficients], atol=1e-6
    )
