"""Test the regression jobs against NumPy reference fits on the full dataset."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from segmentlab.plans import (
    cluster_models,
    measure_models,
    reports,
    samples_sql,
    scoring,
    validation,
)
from segmentlab.plans.segmenter import INDICATORS, LABEL_COLUMNS
from segmentlab.streaming.sales import stream_score_sales
from tests.support import brute
from tests.support.study import PREDICTORS
from tests.support.truth import sort_by_home, close

NINE, SIX = list(INDICATORS), list(PREDICTORS)


@pytest.fixture(scope="session")
def scored(spark, data_dir):
    return sort_by_home(cluster_models.score_homes(spark, data_dir))


@pytest.fixture(scope="session")
def errors(scored):
    """Return the RMSE for each (model, split) pair."""
    return {
        (model, split): brute.rmse(split_df.logerror, split_df[column])
        for model, column in cluster_models.PREDICTIONS.items()
        for split, split_df in scored.groupby("split")
    }


@pytest.fixture(scope="session")
def scorable(truth):
    parcels = truth.roll.query("propertylandusedesc == 'Single Family Residential'")
    area = parcels.calculatedfinishedsquarefeet
    features = parcels.assign(
        sq_ft=area,
        taxval_sqft=parcels.taxvaluedollarcnt / area.replace(0, np.nan),
        latitude=parcels.latitude / 1e6,
        longitude=parcels.longitude / 1e6,
    )
    return features.dropna(subset=[*SIX[:5], "taxvaluedollarcnt"]).sort_values(
        "parcelid"
    )


def predict(train, homes, degree=1):
    weights = brute.least_squares(train[NINE], train.logerror, degree)
    return brute.build_design_matrix(homes[NINE], degree) @ weights


def get_features_and_target(truth, split):
    homes = truth.homes[truth.homes.split == split].dropna(subset=SIX)
    return brute.min_max_scale(homes, truth.train, SIX), homes.logerror


def get_weights(rows, terms):
    weights = {row.term: row.weight for row in rows}
    assert len(rows) == len(terms) + 1
    return [weights[term] for term in ["intercept", *terms]]


def test_ols_cluster_model(spark, data_dir, labelled_train):
    rows = cluster_models.ols_cluster_model(spark, data_dir).collect()
    fitted = brute.build_design_matrix(labelled_train[NINE]) @ get_weights(rows, NINE)
    np.testing.assert_allclose(
        fitted, predict(labelled_train, labelled_train), atol=1e-10
    )
    active_counts = {"intercept": len(labelled_train), **labelled_train[NINE].sum()}
    assert {row.term: row.n_active for row in rows} == active_counts


def test_lasso_cluster_model(spark, data_dir, labelled_train):
    rows = cluster_models.lasso_cluster_model(spark, data_dir).collect()
    for alpha in (1, 0.001, 0.0001):
        weights = get_weights([row for row in rows if row.alpha == alpha], NINE)
        brute.check_lasso(labelled_train[NINE], labelled_train.logerror, weights, alpha)


def test_normalized_lasso_cluster_model(spark, data_dir, labelled_train):
    rows = cluster_models.normalized_lasso_cluster_model(spark, data_dir).collect()
    features = labelled_train[NINE]
    stddevs = features.std(ddof=0).to_numpy()
    for alpha in (1, 0.001, 0.0001):
        intercept, *slopes = get_weights(
            [row for row in rows if row.alpha == alpha], NINE
        )
        weights = [intercept, *(slopes * stddevs)]
        brute.check_lasso(features / stddevs, labelled_train.logerror, weights, alpha)


def test_polynomial_cluster_model(spark, data_dir, labelled, labelled_train):
    cells = (
        cluster_models.polynomial_cluster_model(spark, data_dir)
        .toPandas()
        .sort_values(NINE)
    )
    assert list(cells.n_homes) == list(labelled.groupby(NINE).size())
    assert np.isfinite(cells.prediction).all()
    assert cells.train_mean[cells.n_train == 0].isna().all()
    train_cells = cells[cells.n_train > 0]
    train_errors = labelled_train.groupby(NINE).logerror
    assert list(train_cells.n_train) == list(train_errors.size())
    np.testing.assert_allclose(train_cells.train_mean, train_errors.mean())
    np.testing.assert_allclose(
        train_cells.prediction, predict(labelled_train, train_cells, 3), atol=1e-9
    )


def test_score_homes(scored, labelled, labelled_train):
    shared_columns = ["parcelid", "logerror", "split", *LABEL_COLUMNS]
    pd.testing.assert_frame_equal(scored[shared_columns], labelled[shared_columns])
    assert np.isfinite(scored.filter(like="_pred")).all(axis=None)
    train = scored.query("split == 'train'")
    np.testing.assert_allclose(
        scored[["baseline_pred", "lasso_pred"]], train.logerror.mean()
    )
    for column, degree in (("ols_pred", 1), ("poly_pred", 3)):
        expected = predict(labelled_train, labelled_train, degree)
        np.testing.assert_allclose(train[column], expected, atol=1e-9)


def test_best_model_holdout(spark, data_dir, errors):
    regressions = ["ols_regression", "poly_regressor", "lasso"]
    best_model = min(
        regressions, key=lambda model: round(errors[model, "validate"], 12)
    )
    improvement_pct = round(
        100 * (1 - errors[best_model, "test"] / errors["baseline_mean", "test"]), 2
    )
    rows = cluster_models.best_model_holdout(spark, data_dir).collect()
    assert [row.model for row in rows] == ["baseline_mean", *regressions]
    for model, *metrics in rows:
        has_test_rmse = model in (best_model, "baseline_mean")
        assert metrics == [
            close(errors[model, "train"]),
            close(errors[model, "validate"]),
            model == best_model,
            close(errors[model, "test"]) if has_test_rmse else None,
            improvement_pct if model == best_model else None,
        ]


def test_model_report_is_reproducible_from_saved_extract(
    spark, data_dir, truth, errors, tmp_path
):
    def get_train_validate_rmse(model):
        return close(errors[model, "train"]), close(errors[model, "validate"])

    baseline_rmse = truth.homes.query("split == 'validate'").logerror.std(ddof=0)
    improvement_pct = round(
        100 * (baseline_rmse - errors["lasso", "test"]) / baseline_rmse, 2
    )
    rows = reports.model_report(spark, data_dir, tmp_path).collect()
    assert rows == [
        (
            0,
            "baseline_mean",
            close(errors["baseline_mean", "train"]),
            close(baseline_rmse),
            None,
            None,
        ),
        (1, "ols_regression", *get_train_validate_rmse("ols_regression"), None, None),
        (2, "poly_regressor", *get_train_validate_rmse("poly_regressor"), None, None),
        (3, "lasso", *get_train_validate_rmse("lasso"), None, None),
        (
            4,
            "lasso",
            close(errors["lasso", "train"]),
            None,
            close(errors["lasso", "test"]),
            improvement_pct,
        ),
    ]
    assert (
        rows[2].rmse_train
        <= rows[1].rmse_train
        <= rows[3].rmse_train
        <= rows[0].rmse_train
    )
    rerun_rows = reports.model_report(
        spark, f"{tmp_path}/no_tables", tmp_path
    ).collect()
    pd.testing.assert_frame_equal(
        pd.DataFrame(rerun_rows), pd.DataFrame(rows), rtol=1e-12
    )


def test_model_error_by_county(spark, data_dir, truth, scored):
    validate = scored.assign(county=truth.homes.county).query("split == 'validate'")
    rows = cluster_models.model_error_by_county(spark, data_dir).collect()
    assert {(row.county, row.model): (row.n, row.rmse_validate) for row in rows} == {
        (county, model): (
            len(county_df),
            close(brute.rmse(county_df.logerror, county_df[column])),
        )
        for county, county_df in validate.groupby("county")
        for model, column in cluster_models.PREDICTIONS.items()
    }


def test_score_unsold_homes(
    spark, data_dir, truth, scorable, add_labels, scored, tmp_path
):
    result = scoring.score_unsold_homes(spark, data_dir, tmp_path).toPandas()
    unsold = add_labels(
        scorable[~scorable.parcelid.isin(truth.sales.parcelid.dropna())]
    )
    label_columns = list(LABEL_COLUMNS)
    labels_by_parcel = (
        df.set_index("parcelid").sort_index()[label_columns] for df in (result, unsold)
    )
    pd.testing.assert_frame_equal(*labels_by_parcel)
    assert np.isfinite(result.prediction).all()
    matched_df = result.merge(scored.drop_duplicates(label_columns), on=label_columns)
    np.testing.assert_allclose(matched_df.prediction, matched_df.ols_pred, atol=1e-10)
    rerun_result = scoring.score_unsold_homes(spark, data_dir, tmp_path).toPandas()
    assert sorted(rerun_result.prediction) == sorted(result.prediction)
    assert len(list(tmp_path.glob("cluster_model/*.json"))) == 1


def test_ols_measure_model(spark, data_dir, truth):
    features, target = get_features_and_target(truth, "train")
    weights = brute.least_squares(features, target)
    rows = measure_models.ols_measure_model(spark, data_dir).collect()
    assert get_weights(rows, SIX) == close(list(weights))
    rmse = brute.rmse(target, brute.build_design_matrix(features) @ weights)
    assert all(row[2:] == (len(target), close(rmse)) for row in rows)


def test_lasso_measure_path(spark, data_dir, truth):
    features, target = get_features_and_target(truth, "train")
    rows = measure_models.lasso_measure_path(spark, data_dir).collect()
    for alpha in (1, 0.001, 0.0001, 0.00001):
        alpha_rows = [row for row in rows if row.alpha == alpha]
        weights = get_weights(alpha_rows, SIX)
        brute.check_lasso(features, target, weights, alpha)
        rmse = brute.rmse(target, brute.build_design_matrix(features) @ weights)
        assert alpha_rows[0].objective == close(
            rmse**2 / 2 + alpha * np.abs(weights[1:]).sum()
        )


def test_polynomial_degree_comparison(spark, data_dir, truth):
    splits = [
        get_features_and_target(truth, "train"),
        get_features_and_target(truth, "validate"),
    ]
    rows = measure_models.polynomial_degree_comparison(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [(0, 1), (1, 7), (2, 28), (3, 84)]
    for row in rows:
        weights = brute.least_squares(*splits[0], row.degree)
        expected = [
            brute.rmse(y, brute.build_design_matrix(x, row.degree) @ weights)
            for x, y in splits
        ]
        assert list(row[2:]) == pytest.approx(expected, rel=1e-7)


def test_outlier_effect_on_rmse(spark, data_dir, truth):
    outlier_flags = truth.frame(samples_sql.FLAGGED_OUTLIERS)
    variants = {
        "all": truth.train,
        "k15": truth.trimmed_train,
        "k1.5": truth.train.merge(outlier_flags).query("not is_outlier"),
    }
    validate = truth.homes.query("split == 'validate'").dropna(subset=SIX)
    rows = measure_models.outlier_effect_on_rmse(spark, data_dir).collect()
    assert [row.variant for row in rows] == list(variants)
    for row in rows:
        train = variants[row.variant].dropna(subset=SIX)
        weights = brute.least_squares(train[SIX], train.logerror)
        train_rmse = brute.rmse(
            train.logerror, brute.build_design_matrix(train[SIX]) @ weights
        )
        validate_rmse = brute.rmse(
            validate.logerror, brute.build_design_matrix(validate[SIX]) @ weights
        )
        assert row[1:] == close((len(train), train_rmse, len(validate), validate_rmse))


def test_stream_score_sales(spark, data_dir, truth, scorable):
    parcels = scorable[scorable.sq_ft != 0]
    weights = brute.least_squares(*get_features_and_target(truth, "train"))
    predictions = (
        brute.build_design_matrix(brute.min_max_scale(parcels, truth.train, SIX))
        @ weights
    )
    expected = truth.sales.merge(parcels[["parcelid"]].assign(prediction=predictions))
    expected = expected.assign(residual=expected.logerror - expected.prediction)
    result = (
        stream_score_sales(spark, data_dir).toArrow().to_pandas(date_as_object=False)
    )
    result = result.astype({"transactiondate": expected.transactiondate.dtype})
    sorted_dfs = (df.sort_values("id", ignore_index=True) for df in (result, expected))
    pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False, rtol=0, atol=1e-10)


def test_cross_validate_lasso(
    spark, data_dir, labelled, labelled_train, tmp_path, saved
):
    cv_df = validation.cross_validate_lasso(spark, data_dir, tmp_path).toPandas()
    assert (
        sorted(set(cv_df.alpha)) == [0.00001, 0.0001, 0.001, 0.01, 1]
        and len(cv_df) == 25
    )
    digests = (
        hashlib.md5(b"77:%d" % parcel_id).hexdigest()
        for parcel_id in labelled_train.parcelid
    )
    folds = np.array([int(digest[:8], 16) % 5 for digest in digests])
    for row in cv_df.itertuples():
        holdout = labelled_train[folds == row.fold]
        train = labelled_train[folds != row.fold]
        baseline_rmse = brute.rmse(holdout.logerror, train.logerror.mean())
        assert (row.n, row.rmse_baseline) == (len(holdout), close(baseline_rmse))
        weights = brute.lasso(train[NINE], train.logerror, row.alpha)
        assert row.rmse == close(
            brute.rmse(
                holdout.logerror, brute.build_design_matrix(holdout[NINE]) @ weights
            ),
            1e-8,
        )
    np.testing.assert_allclose(
        cv_df.cv_rmse, cv_df.groupby("alpha").rmse.transform("mean")
    )

    best_alpha = cv_df.alpha[
        cv_df.cv_rmse.round(9) == cv_df.cv_rmse.round(9).min()
    ].max()
    assert (
        list(cv_df.chosen)
        == list(cv_df.alpha == best_alpha)
        == list(cv_df.rmse_test.notna())
    )
    weights = get_weights(saved("lasso_weights").collect(), NINE)
    brute.check_lasso(
        labelled_train[NINE], labelled_train.logerror, weights, best_alpha
    )
    test = labelled.query("split == 'test'")
    test_rmse = brute.rmse(
        test.logerror, brute.build_design_matrix(test[NINE]) @ weights
    )
    np.testing.assert_allclose(cv_df.rmse_test.dropna(), test_rmse)


def test_monthly_backtest(spark, data_dir, truth, scorable):
    distinct_sales = truth.sales.drop(columns="id").dropna().drop_duplicates()
    sold = distinct_sales.merge(scorable[scorable.sq_ft != 0], on="parcelid")
    months = sold.transactiondate.dt.to_period("M")
    expected = []
    for month in sorted(set(months))[1:]:
        train, test = sold[months < month], sold[months == month]
        weights = brute.least_squares(train[SIX] - sold[SIX].mean(), train.logerror)
        train_rmse, test_rmse = (
            close(
                brute.rmse(
                    df.logerror,
                    brute.build_design_matrix(df[SIX] - sold[SIX].mean()) @ weights,
                )
            )
            for df in (train, test)
        )
        baseline_rmse = close(brute.rmse(test.logerror, train.logerror.mean()))
        month_start = month.start_time.date()
        expected.append(
            (month_start, len(train), train_rmse, len(test), test_rmse, baseline_rmse)
        )
    assert validation.monthly_backtest(spark, data_dir).collect() == expected
