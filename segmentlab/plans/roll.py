"""Profiling and feature encoding of the full parcels table, before any cleaning."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from segmentlab.operators.cleaning import filter_by_completeness
from segmentlab.operators.columns import columns_of_type
from segmentlab.operators.correlation import compute_correlation_matrix
from segmentlab.operators.encoding import OneHotEncoder, polynomial_vector
from segmentlab.operators.groups import create_local_table
from segmentlab.operators.outliers import STANDARD_FACTOR, Fences, count_outliers
from segmentlab.operators.profiling import (
    WIDE_TABLE_BANDS,
    column_quartiles,
    describe_numeric,
    describe_text,
    estimate_distinct,
    missing_by_column,
    missing_by_row,
)
from segmentlab.operators.snapshot import join_lookups
from segmentlab.operators.splitting import filter_splits, split_by_key
from segmentlab.sources.saved import save_table
from segmentlab.sources.storage import resolve_output_folder
from segmentlab.sources.tables import PARCELS, read_lookup_tables, read_table

log = logging.getLogger(__name__)

ROOMS_AND_AREA = ("bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet")
OUTLIER_COLUMNS = (
    *ROOMS_AND_AREA,
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "yearbuilt",
)
HVAC_SUBJECTS = ("airconditioning", "heatingorsystem")


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each numeric column."""
    return describe_numeric(_read_raw_parcels(spark, data_dir), bands=WIDE_TABLE_BANDS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each double column in one pass."""
    parcels_df = _read_raw_parcels(spark, data_dir)
    double_columns = columns_of_type(parcels_df, DoubleType)
    return column_quartiles(
        parcels_df, double_columns, approximate=True, bands=WIDE_TABLE_BANDS
    )


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column and code description."""
    parcels_df = read_table(spark, data_dir, PARCELS)
    return describe_text(join_lookups(parcels_df, read_lookup_tables(spark, data_dir)))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys, categories and constants."""
    return estimate_distinct(_read_raw_parcels(spark, data_dir))


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the missing values in each column."""
    return missing_by_column(_read_raw_parcels(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels by their number of missing values."""
    return missing_by_row(_read_raw_parcels(spark, data_dir))


def drop_by_completeness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column_share: float = 0.5,
    row_share: float = 0.5,
) -> DataFrame:
    """Write the rows and columns meeting the completeness thresholds and return a column report."""
    parcels_df = _read_raw_parcels(spark, data_dir)
    filtered_df, report_df = filter_by_completeness(parcels_df, column_share, row_share)
    if filtered_df.columns:
        save_table(
            resolve_output_folder(spark, out_dir) / "complete_parcels", filtered_df
        )
    else:
        log.warning("no column is complete enough, so there is no table to write")
    return report_df


def raw_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the double columns to identify redundant ones."""
    parcels_df = _read_raw_parcels(spark, data_dir)
    return compute_correlation_matrix(
        parcels_df, columns_of_type(parcels_df, DoubleType)
    ).filter("column_a < column_b")


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return IQR fences from approximate train quartiles and write the parcels within them."""
    parcels_df = _read_raw_parcels(spark, data_dir)
    train_df = filter_splits(split_by_key(parcels_df, "parcelid"), "train")
    fences = Fences.fit(train_df, OUTLIER_COLUMNS, STANDARD_FACTOR, approximate=True)
    save_table(
        resolve_output_folder(spark, out_dir) / "parcels_within_fences",
        fences.remove(parcels_df),
    )
    return count_outliers(parcels_df, fences).drop("k", "iqr")


def one_hot_descriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode each parcel's cooling and heating types using the train split's categories.

    The indicator names are written to a table and also stored in the column metadata.
    """
    lookups = read_lookup_tables(spark, data_dir, HVAC_SUBJECTS)
    enriched_df = join_lookups(read_table(spark, data_dir, PARCELS), lookups)
    parcels_df = split_by_key(enriched_df, "parcelid")
    columns = [f"{subject}desc" for subject in HVAC_SUBJECTS]
    encoder = OneHotEncoder.fit(filter_splits(parcels_df, "train"), columns)
    names_df = create_local_table(
        spark, enumerate(encoder.names), "position int, name string"
    )
    save_table(resolve_output_folder(spark, out_dir) / "indicator_names", names_df)
    indicators = encoder.vector().alias("indicators", metadata={"names": encoder.names})
    return parcels_df.select("parcelid", "split", *columns, indicators)


def polynomial_features(
    spark: SparkSession, data_dir: str, degree: int = 3
) -> DataFrame:
    """Expand bedrooms, bathrooms and living area into polynomial features up to ``degree``."""
    terms = polynomial_vector(ROOMS_AND_AREA, degree).alias("terms")
    return read_table(spark, data_dir, PARCELS).select("parcelid", terms)


def _read_raw_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PARCELS, keep_nan=True)
