"""Regression models of log error on room counts, area, location and value per square foot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentlab.operators.condensing import condense_measures
from segmentlab.operators.groups import create_local_table
from segmentlab.operators.outliers import STANDARD_FACTOR
from segmentlab.operators.regression import Design
from segmentlab.operators.splitting import get_split_conditions
from segmentlab.plans.preparation import MEASURES, TARGET
from segmentlab.plans.samples import load_homes, scale_measures, fit_outlier_fences
from segmentlab.plans.segmenter import PREDICTORS
from segmentlab.sources.storage import small_result

LASSO_PATH = (1.0, 0.001, 0.0001, 0.00001)


def _build_scaled_designs(
    spark: SparkSession, data_dir: str, splits: Sequence[str], degree: int = 1
) -> list[Design]:
    homes_df = load_homes(spark, data_dir, PREDICTORS, splits)
    scaled_df = scale_measures(homes_df, PREDICTORS)
    conditions = get_split_conditions(splits)
    return list(
        condense_measures(scaled_df, PREDICTORS, TARGET, conditions, degree).values()
    )


@small_result
def ols_measure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on the six scaled predictors and return its coefficients, train size and RMSE."""
    [train] = _build_scaled_designs(spark, data_dir, ["train"])
    model = train.least_squares()
    rows = [
        (*named_weight, train.n, train.rmse(model))
        for named_weight in model.named_weights()
    ]
    return create_local_table(
        spark, rows, "term string, weight double, n bigint, rmse_train double"
    )


@small_result
def lasso_measure_path(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = LASSO_PATH
) -> DataFrame:
    """Compute the lasso regularization path for the six scaled predictors."""
    [train] = _build_scaled_designs(spark, data_dir, ["train"])
    rows = []
    for alpha in alphas:
        model = train.lasso(alpha)
        objective = train.lasso_objective(model, alpha)
        rows += [
            (alpha, *named_weight, objective) for named_weight in model.named_weights()
        ]
    return create_local_table(
        spark, rows, "alpha double, term string, weight double, objective double"
    )


@small_result
def polynomial_degree_comparison(
    spark: SparkSession, data_dir: str, max_degree: int = 3
) -> DataFrame:
    """Compare train and validation RMSE by polynomial degree to guide degree selection."""
    train, validation = _build_scaled_designs(
        spark, data_dir, ["train", "validate"], max_degree
    )
    models = [train.least_squares(degree) for degree in range(max_degree + 1)]
    rows = [
        (degree, len(model.terms), train.rmse(model), validation.rmse(model))
        for degree, model in enumerate(models)
    ]
    schema = "degree int, n_terms int, rmse_train double, rmse_validate double"
    return create_local_table(spark, rows, schema)


@small_result
def outlier_effect_on_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with and without outliers by RMSE on the full validation split."""
    homes_df = load_homes(spark, data_dir, MEASURES)
    fences = fit_outlier_fences(homes_df)
    is_train, is_validation = get_split_conditions(["train", "validate"]).values()
    train_filters = {
        "all": is_train,
        "k15": is_train & ~fences.is_outlier(),
        "k1.5": is_train & ~fences.with_factor(STANDARD_FACTOR).is_outlier(),
    }
    designs = condense_measures(
        homes_df, PREDICTORS, TARGET, {**train_filters, "validate": is_validation}
    )
    validation, rows = designs.pop("validate"), []
    for variant, train in designs.items():
        model = train.least_squares()
        rows.append(
            (variant, train.n, train.rmse(model), validation.n, validation.rmse(model))
        )
    schema = """variant string, n_train bigint, rmse_train double, n_validate bigint,
                rmse_validate double"""
    return create_local_table(spark, rows, schema)
