"""Train/validate/test splitting, scaling and outlier handling for the homes dataset.

Scaling bounds and outlier fences are always fitted on the train split, then applied to all three.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segmentlab.operators.cleaning import MaterialiseFn
from segmentlab.operators.groups import fill_missing_keys
from segmentlab.operators.outliers import (
    EXTREME_FACTOR,
    STANDARD_FACTOR,
    Fences,
    count_outliers,
)
from segmentlab.operators.profiling import table_shape
from segmentlab.operators.scaling import MinMaxScaler
from segmentlab.operators.splitting import (
    SPLITS,
    filter_splits,
    sample_sizes,
    store_and_count_splits,
    split_by_key,
    split_exactly,
)
from segmentlab.plans.extract import home_extract
from segmentlab.plans.preparation import FEATURES, HOME_KEY, MEASURES, prepare
from segmentlab.plans.segmenter import LOCATION
from segmentlab.sources.saved import save_table
from segmentlab.sources.storage import (
    materialize,
    resolve_output_folder,
    small_result,
    temporary_folder,
)

log = logging.getLogger(__name__)

# A remote location is not a data error, so coordinates are excluded from outlier detection.
OUTLIER_MEASURES = tuple(name for name in MEASURES if name not in LOCATION)


def prepare_and_split(
    extract: DataFrame, hold: MaterialiseFn | None = materialize
) -> DataFrame:
    """Prepare the homes in an extract and add a ``split`` column."""
    homes = split_by_key(prepare(extract, hold), "parcelid")
    return homes.selectExpr(*HOME_KEY, "split", *FEATURES)


def read_homes(
    spark: SparkSession, data_dir: str, hold: MaterialiseFn = materialize
) -> DataFrame:
    """Read, prepare and split the homes from the source tables, for single-pass jobs."""
    return prepare_and_split(home_extract(spark, data_dir), hold)


def load_homes(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = FEATURES,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Materialize the key, ``split`` and given columns of the given splits, for multi-pass jobs."""
    with temporary_folder(spark) as scratch:
        homes = read_homes(spark, data_dir, scratch.hold).select(
            *HOME_KEY, "split", *columns
        )
        return materialize(homes if splits == SPLITS else filter_splits(homes, *splits))


def load_train(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Load only the train split with ``load_homes``."""
    return load_homes(spark, data_dir, columns, ["train"])


def report_split_sizes(homes: DataFrame, stage: str) -> dict[str, int]:
    """Log and return the row count of each split."""
    sizes = sample_sizes(homes)
    _log_sizes(sizes, stage)
    return sizes


def store_and_log_sizes(
    homes: DataFrame, stage: str, hold: MaterialiseFn = materialize
) -> DataFrame:
    """Materialize the homes and log the row count of each split without an extra pass."""
    sizes, materialized = store_and_count_splits(homes, hold)
    _log_sizes(sizes, stage)
    return materialized


def _log_sizes(sizes: dict[str, int], stage: str) -> None:
    log.info("%s: %d homes, %s", stage, sum(sizes.values()), sizes)


def scale_measures(homes: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Min-max scale the measures using bounds fitted on the train split."""
    return MinMaxScaler.fit(filter_splits(homes, "train"), measures).transform(homes)


def fit_outlier_fences(homes: DataFrame, iqr_factor: float = EXTREME_FACTOR) -> Fences:
    """Fit IQR fences from exact train quartiles for all measures except the coordinates."""
    return Fences.fit(filter_splits(homes, "train"), OUTLIER_MEASURES, iqr_factor)


def trim(homes: DataFrame) -> DataFrame:
    """Drop homes that have an extreme outlier value."""
    return fit_outlier_fences(homes).remove(homes)


def split_homes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the homes partitioned by split (about 56/24/20%) and return the split assignments."""
    save = partial(
        save_table,
        resolve_output_folder(spark, out_dir) / "samples",
        partition_by=["split"],
    )
    with temporary_folder(spark) as scratch:
        saved_homes = store_and_log_sizes(
            read_homes(spark, data_dir, scratch.hold), "split", save
        )
    return saved_homes.select(*HOME_KEY, "split")


def split_exact_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign homes to splits of exactly the target sizes."""
    with temporary_folder(spark) as scratch:
        keys = materialize(
            prepare(home_extract(spark, data_dir), scratch.hold).select(*HOME_KEY)
        )
    homes = split_exactly(keys, HOME_KEY)
    report_split_sizes(homes, "split exactly")
    return homes


@small_result
def sample_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of all three splits, including empty ones."""
    homes = read_homes(spark, data_dir)
    shapes = fill_missing_keys(
        table_shape(homes, by=["split"]), "split", SPLITS, zero=["n_rows"]
    )
    return shapes.fillna(len(homes.columns) - 1, "n_columns")


def scale_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all homes with their measures scaled so that train values range from 0 to 1."""
    return scale_measures(load_homes(spark, data_dir))


@small_result
def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's fences and outlier counts at the standard and extreme IQR factors."""
    homes = load_homes(spark, data_dir, OUTLIER_MEASURES)
    extreme_fences = fit_outlier_fences(homes)
    counts = count_outliers(
        homes, extreme_fences.with_factor(STANDARD_FACTOR), extreme_fences
    )
    return counts.withColumnRenamed("column_name", "measure").drop("n")


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag homes outside the standard fences and list their out-of-range measures."""
    homes = load_homes(spark, data_dir, OUTLIER_MEASURES)
    flagged = fit_outlier_fences(homes, STANDARD_FACTOR).flag(
        homes, blame="outlier_measures"
    )
    return flagged.select(*HOME_KEY, "split", "is_outlier", "outlier_measures")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes from all splits that are within the 15 * IQR fences on every checked measure."""
    homes = trim(load_homes(spark, data_dir))
    report_split_sizes(homes, "without outliers")
    return homes
