"""Models that predict log error from a home's clusters, evaluated against a mean baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentlab.functions.sql import aggregate
from segmentlab.operators.condensing import condense_indicators
from segmentlab.operators.groups import GroupStats, create_local_table
from segmentlab.operators.regression import (
    Design,
    LinearModel,
    error_reduction_percent,
    rmse_by_group,
)
from segmentlab.operators.significance import group_moments
from segmentlab.operators.splitting import SPLITS, get_split_conditions, filter_splits
from segmentlab.plans.preparation import HOME_KEY, TARGET
from segmentlab.plans.samples import load_homes, read_homes
from segmentlab.plans.segmenter import ENCODER, INDICATORS, LABEL_COLUMNS, PREDICTORS
from segmentlab.plans.segments import label_homes, model_inputs
from segmentlab.sources.storage import small_result

POLYNOMIAL_DEGREE = 3
LASSO_ALPHA = 1.0
LASSO_ALPHAS = (LASSO_ALPHA, 0.001, 0.0001)

BASELINE = "baseline_mean"

# Maps each model name to its prediction column, with the baseline first.
PREDICTIONS = {
    BASELINE: "baseline_pred",
    "ols_regression": "ols_pred",
    "poly_regressor": "poly_pred",
    "lasso": "lasso_pred",
}


def build_cluster_designs(
    df: DataFrame, splits: Sequence[str], degree: int = 1
) -> list[Design]:
    """Build a design per split for regressing log error on the nine indicators, in one scan."""
    conditions = get_split_conditions(splits)
    return list(
        condense_indicators(df, INDICATORS, TARGET, conditions, degree).values()
    )


def fit_models(train: Design) -> dict[str, LinearModel]:
    """Fit the baseline and the three regression models on a design of POLYNOMIAL_DEGREE."""
    return {
        BASELINE: train.least_squares(degree=0),
        "ols_regression": train.least_squares(degree=1),
        "poly_regressor": train.least_squares(),
        "lasso": train.lasso(LASSO_ALPHA, degree=1),
    }


def build_leaderboard(df: DataFrame) -> DataFrame:
    """Return each model's training and validation RMSE, plus a row for the lasso's test RMSE.

    The baseline predicts each split's own mean. The last row's gain compares the lasso's test RMSE
    with the baseline's validation RMSE, so it also reflects differences between the two splits;
    ``best_model_holdout`` compares on the same split.
    """
    train, val, test = build_cluster_designs(df, SPLITS, POLYNOMIAL_DEGREE)
    models = fit_models(train)
    val_models = {**models, BASELINE: val.least_squares(degree=0)}
    val_rmse = {name: val.rmse(model) for name, model in val_models.items()}
    rows = [
        (name, train.rmse(model), val_rmse[name], None, None)
        for name, model in models.items()
    ]
    test_rmse = test.rmse(models["lasso"])
    gain = error_reduction_percent(val_rmse[BASELINE], test_rmse)
    rows.append(("lasso", train.rmse(models["lasso"]), None, test_rmse, gain))
    schema = """position int, model string, rmse_train double, rmse_validate double,
                rmse_test double, gain_percent double"""
    return create_local_table(
        df.sparkSession, [(i, *row) for i, row in enumerate(rows)], schema
    )


def add_predictions(df: DataFrame) -> DataFrame:
    """Fit all models on the training split and add their predictions for every home."""
    [train] = build_cluster_designs(df, ["train"], POLYNOMIAL_DEGREE)
    models = fit_models(train)
    return df.withColumns(
        {
            PREDICTIONS[name]: model.indicator_prediction()
            for name, model in models.items()
        }
    )


@small_result
def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's RMSE when predicting its own mean and the training mean."""
    homes = read_homes(spark, data_dir)
    split_stats = GroupStats(group_moments(homes, TARGET, ["split"]), ["split"]).table
    train_mean = split_stats.filter("split = 'train'").select("mean").scalar()
    return split_stats.withColumn("train_mean", train_mean).selectExpr(
        "split",
        "n",
        "mean AS own_mean",
        "train_mean",
        "sqrt(variance) AS rmse_own_mean",
        "sqrt(variance + pow(mean - train_mean, 2)) AS rmse_train_mean",
    )


@small_result
def ols_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS weight and training row count for the intercept and each cluster."""
    [train] = build_cluster_designs(model_inputs(spark, data_dir), ["train"])
    weights = train.least_squares().named_weights()
    rows = [(*weight, round(total)) for weight, total in zip(weights, train.totals())]
    return create_local_table(
        spark, rows, "term string, weight double, n_active bigint"
    )


@small_result
def lasso_cluster_model(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = LASSO_ALPHAS,
    normalize: bool = False,
) -> DataFrame:
    """Return the lasso weights for each alpha, showing which clusters are selected."""
    [train] = build_cluster_designs(model_inputs(spark, data_dir), ["train"])
    models = {alpha: train.lasso(alpha, normalize=normalize) for alpha in alphas}
    rows = [
        (alpha, *weight)
        for alpha, model in models.items()
        for weight in model.named_weights()
    ]
    return create_local_table(spark, rows, "alpha double, term string, weight double")


def normalized_lasso_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lasso on unit-variance indicators to avoid over-penalising small clusters."""
    return lasso_cluster_model(spark, data_dir, normalize=True)


@small_result
def polynomial_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree-3 model's prediction for each observed combination of clusters."""
    features_df = model_inputs(spark, data_dir)
    [train] = build_cluster_designs(features_df, ["train"], POLYNOMIAL_DEGREE)
    combinations = aggregate(
        features_df,
        INDICATORS,
        n_homes="count(*)",
        n_train="count_if(split = 'train')",
        train_mean=f"avg({TARGET}) FILTER (WHERE split = 'train')",
    )
    return combinations.withColumn(
        "prediction", train.least_squares().indicator_prediction()
    )


def score_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every home's log error with the baseline and each regression model."""
    scored_df = add_predictions(model_inputs(spark, data_dir))
    return scored_df.select(*HOME_KEY, "split", *LABEL_COLUMNS, *PREDICTIONS.values())


@small_result
def best_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best regression by validation RMSE and compare it to the baseline on test data."""
    features_df = model_inputs(spark, data_dir)
    train, val, test = build_cluster_designs(features_df, SPLITS, POLYNOMIAL_DEGREE)
    models = fit_models(train)
    candidates = [name for name in models if name != BASELINE]
    best_name = min(candidates, key=lambda name: val.rmse(models[name]) or 0)
    baseline_rmse = test.rmse(models[BASELINE])
    rows = []
    for name, model in models.items():
        test_rmse = test.rmse(model) if name in (BASELINE, best_name) else None
        gain = (
            error_reduction_percent(baseline_rmse, test_rmse)
            if name == best_name
            else None
        )
        rows.append(
            (
                name,
                train.rmse(model),
                val.rmse(model),
                name == best_name,
                test_rmse,
                gain,
            )
        )
    schema = """model string, rmse_train double, rmse_validate double, chosen boolean,
                rmse_test double, gain_percent double"""
    return create_local_table(spark, rows, schema)


def model_error_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's validation RMSE and row count ``n`` per county."""
    homes = load_homes(spark, data_dir, (*PREDICTORS, "county"))
    scored_df = add_predictions(ENCODER.transform(label_homes(homes)))
    renamed_df = scored_df.withColumnsRenamed(
        {col: name for name, col in PREDICTIONS.items()}
    )
    rmse_df = rmse_by_group(
        filter_splits(renamed_df, "validate"), TARGET, list(PREDICTIONS), by=["county"]
    )
    return rmse_df.unpivot(["county", "n"], list(PREDICTIONS), "model", "rmse_validate")
