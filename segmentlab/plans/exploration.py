"""Exploratory analysis of how features relate to log error, using only the training split."""

from pyspark.sql import DataFrame, SparkSession

from segmentlab.operators.columns import unpivot_numeric_columns
from segmentlab.operators.correlation import (
    compute_correlation_matrix,
    rank_by_correlation,
)
from segmentlab.operators.distributions import ScatterPanel, grid_counts, pair_plot
from segmentlab.operators.intervals import bootstrap_intervals
from segmentlab.operators.significance import pearson_test
from segmentlab.operators.splitting import filter_splits
from segmentlab.plans.preparation import MEASURES, TARGET
from segmentlab.plans.samples import load_train, read_homes, trim
from segmentlab.plans.segmenter import PREDICTORS, ROOMS
from segmentlab.sources.storage import small_result

NUMERIC_COLUMNS = (*MEASURES, TARGET)

TESTED_PAIRS = (
    ("bathroomcnt", "bedroomcnt"),
    ("sq_ft", TARGET),
    ("taxval_sqft", TARGET),
)

SCATTER_BINS = 50
SCATTER_PANELS = (
    ScatterPanel("sq_ft", TARGET),
    ScatterPanel("taxval_sqft", TARGET),
    ScatterPanel("sq_ft", "latitude"),
    ScatterPanel("bathroomcnt", "sq_ft"),
    ScatterPanel("longitude", "latitude"),
)


def unpivot_room_errors(homes: DataFrame) -> DataFrame:
    """Unpivot non-null room counts into ``feature`` and ``rooms``, keeping the log error."""
    return unpivot_numeric_columns(homes, ROOMS, [TARGET], "feature").withColumnRenamed(
        "value", "rooms"
    )


def room_intervals(train_df: DataFrame) -> DataFrame:
    """Compute the mean log error and its bootstrap confidence interval per room count."""
    intervals = bootstrap_intervals(
        unpivot_room_errors(train_df), TARGET, ["feature", "rooms"]
    )
    return intervals.withColumnRenamed("mean", "mean_logerror")


@small_result
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric features and log error."""
    return compute_correlation_matrix(_read_train(spark, data_dir), NUMERIC_COLUMNS)


@small_result
def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by absolute correlation with log error."""
    return rank_by_correlation(_read_train(spark, data_dir), NUMERIC_COLUMNS, TARGET)


@small_result
def pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson tests: bathrooms vs bedrooms, and size and value per square foot vs log error."""
    return pearson_test(_read_train(spark, data_dir), TESTED_PAIRS).drop(
        "slope", "intercept"
    )


def room_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean log error by bedroom and by bathroom count, with 95% bootstrap intervals."""
    return room_intervals(load_train(spark, data_dir, ROOMS))


@small_result
def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin scatter plots of size, value, location and log error, with the mean log error per bin."""
    train_df = load_train(spark, data_dir, PREDICTORS)
    return grid_counts(train_df, SCATTER_PANELS, SCATTER_BINS, shade=TARGET)


@small_result
def pairwise_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric columns, excluding outliers."""
    return pair_plot(trim(load_train(spark, data_dir, MEASURES)), NUMERIC_COLUMNS)


def trimmed_error_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for ranked correlations and log error by room count, excluding outliers."""
    train_df = trim(load_train(spark, data_dir, MEASURES))
    room_errors_df = room_intervals(train_df).selectExpr(
        "replace(feature, 'cnt', 's') AS chart",
        "row_number() OVER (PARTITION BY feature ORDER BY rooms) AS position",
        "feature",
        "rooms",
        "n",
        "mean_logerror AS value",
        "ci_low",
        "ci_high",
    )
    ranking_df = rank_by_correlation(train_df, NUMERIC_COLUMNS, TARGET).selectExpr(
        "'correlation' AS chart", "position", "feature", "n", "abs_r AS value"
    )
    return room_errors_df.unionByName(ranking_df, allowMissingColumns=True)


def _read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_splits(read_homes(spark, data_dir), "train")
