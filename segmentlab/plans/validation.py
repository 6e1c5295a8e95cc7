"""Out-of-sample evaluation: k-fold cross-validation on the train split and a monthly backtest.

Each fold or month is aggregated into a design once. Designs are additive, so refitting needs no
further scans.
"""

import datetime
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.operators.condensing import build_group_designs, condense_indicators
from segmentlab.operators.groups import create_local_table
from segmentlab.operators.skew import skew_aware_join
from segmentlab.operators.splitting import key_hash_sql, get_split_conditions
from segmentlab.plans.preparation import TARGET
from segmentlab.plans.scoring import read_scorable_parcels
from segmentlab.plans.segmenter import INDICATORS, PREDICTORS
from segmentlab.plans.segments import model_inputs
from segmentlab.sources.saved import save_table
from segmentlab.sources.storage import (
    resolve_output_folder,
    small_result,
    temporary_folder,
)
from segmentlab.sources.tables import SALES, read_table

ALPHA_GRID = (1.0, 0.01, 0.001, 0.0001, 0.00001)

_FOLD_SCHEMA = """alpha double, fold int, n bigint, rmse double, rmse_baseline double,
                  cv_rmse double, chosen boolean, rmse_test double"""
_MONTH_SCHEMA = """month date, n_train bigint, rmse_train double, n_test bigint, rmse_test double,
                   rmse_baseline double"""


@small_result
def cross_validate_lasso(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alphas: Sequence[float] = ALPHA_GRID,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate the cluster lasso's alpha on the train split, refit, and score the test split.

    Ties go to the largest alpha. The refitted weights are saved.
    Returns an empty DataFrame if fewer than two folds are non-empty.
    """
    split_conditions = get_split_conditions(["train", "test"])
    fold_conditions = {
        str(i): split_conditions["train"] & (F.col("fold") == i) for i in range(n_folds)
    }
    homes = model_inputs(spark, data_dir).withColumn(
        "fold", F.expr(key_hash_sql("parcelid")) % n_folds
    )
    designs = condense_indicators(
        homes, INDICATORS, TARGET, split_conditions | fold_conditions
    )
    folds = {int(name): designs[name] for name in fold_conditions if designs[name].n}
    if len(folds) < 2:
        return create_local_table(spark, [], _FOLD_SCHEMA)

    fold_results = {alpha: [] for alpha in alphas}
    for fold, holdout in folds.items():
        train_design = reduce(
            operator.add, (folds[other] for other in folds if other != fold)
        )
        baseline_rmse = holdout.rmse(train_design.least_squares(degree=0))
        for alpha in alphas:
            fold_results[alpha].append(
                (
                    fold,
                    holdout.n,
                    holdout.rmse(train_design.lasso(alpha)),
                    baseline_rmse,
                )
            )
    cv_rmse = {
        alpha: fmean(rmse for _, _, rmse, _ in fold_results[alpha]) for alpha in alphas
    }
    best_alpha = min(alphas, key=lambda alpha: (round(cv_rmse[alpha], 9), -alpha))

    model = designs["train"].lasso(best_alpha)
    weights = create_local_table(
        spark, model.named_weights(), "term string, weight double"
    )
    save_table(resolve_output_folder(spark, out_dir) / "lasso_weights", weights)
    test_rmse = {best_alpha: designs["test"].rmse(model)}
    rows = [
        (alpha, *result, cv_rmse[alpha], alpha == best_alpha, test_rmse.get(alpha))
        for alpha in alphas
        for result in fold_results[alpha]
    ]
    return create_local_table(spark, rows, _FOLD_SCHEMA)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the six-measure model on all sales before each month, and evaluate it on that month.

    Includes every distinct sale of a single-family home, regardless of date.
    """
    sales = read_table(spark, data_dir, SALES).drop("id").dropna().distinct()
    parcels = read_scorable_parcels(spark, data_dir).filter("sq_ft != 0")
    month_index = F.expr("year(transactiondate) * 12 + month(transactiondate) - 1")
    with temporary_folder(spark) as scratch:
        joined = skew_aware_join(scratch.hold(sales), parcels, ["parcelid"])
        monthly_designs = build_group_designs(joined, PREDICTORS, TARGET, month_index)

    rows = []
    for train_design, (month, holdout) in zip(
        accumulate(monthly_designs.values()), list(monthly_designs.items())[1:]
    ):
        model = train_design.least_squares()
        baseline = train_design.least_squares(degree=0)
        month_start = datetime.date(month // 12, month % 12 + 1, 1)
        test_metrics = holdout.n, holdout.rmse(model), holdout.rmse(baseline)
        rows.append(
            (month_start, train_design.n, train_design.rmse(model), *test_metrics)
        )
    return create_local_table(spark, rows, _MONTH_SCHEMA)
