"""Extract of single-family homes with their latest sale, plus source data quality checks."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns, text
from segmentlab.operators.profiling import WIDE_TABLE_BANDS, column_info, describe_all
from segmentlab.operators.skew import skew_aware_join
from segmentlab.operators.snapshot import join_latest, join_lookups, get_latest_per_key
from segmentlab.sources.saved import load_or_build
from segmentlab.sources.storage import materialize, resolve_output_folder, small_result
from segmentlab.sources.tables import (
    CODE_SUBJECTS,
    PARCELS,
    SALES,
    SCHEMAS,
    Sources,
    read_sources,
    read_table,
    read_tables,
)

SINGLE_FAMILY = "Single Family Residential"
CUTOFF = datetime.date(2017, 12, 31)

LAND_USE = "propertylandusetypeid"

# Maximum number of codes to push down to the scan as an IN filter. Longer lists use a semi join.
MAX_PUSHDOWN_CODES = 1_000

IS_SINGLE_FAMILY = f"propertylandusedesc = {text(SINGLE_FAMILY)}"
IS_LOCATED = "latitude IS NOT NULL AND longitude IS NOT NULL"
IS_IN_PERIOD = f"transactiondate <= DATE '{CUTOFF}'"

EXTRACT_SCHEMA = {
    **SCHEMAS[PARCELS],
    "logerror": "double",
    "transactiondate": "date",
    **{f"{subject}desc": "string" for subject in CODE_SUBJECTS},
}


def filter_single_family_parcels(
    parcels_df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return parcels that have both coordinates and exactly match the single-family land use."""
    land_uses_df = lookups[LAND_USE].filter(IS_SINGLE_FAMILY).select(LAND_USE)
    geocoded_df = parcels_df.filter(IS_LOCATED)
    codes = [code for [code] in land_uses_df.take(MAX_PUSHDOWN_CODES + 1)]
    if len(codes) > MAX_PUSHDOWN_CODES:
        return skew_aware_join(geocoded_df, land_uses_df, [LAND_USE], "left_semi")
    return geocoded_df.filter(F.col(LAND_USE).isin(codes))


def build_extract(sources: Sources) -> DataFrame:
    """Join geocoded single-family homes to their latest sale and code descriptions.

    All sales tied on the latest date are kept. The cutoff is applied after selecting the latest
    sale, so a home resold after the cutoff is excluded instead of appearing with a stale sale.
    """
    parcels_df = filter_single_family_parcels(sources.parcels, sources.code_lists)
    sales_df = sources.sales.select("parcelid", "logerror", "transactiondate")
    return finalize_extract(
        join_latest(parcels_df, sales_df, "parcelid", "transactiondate"), sources
    )


def finalize_extract(parcel_sales_df: DataFrame, sources: Sources) -> DataFrame:
    """Build the extract from single-family parcels already joined to their latest sales."""
    return join_lookups(
        parcel_sales_df.filter(IS_IN_PERIOD), sources.code_lists
    ).selectExpr(*EXTRACT_SCHEMA)


def load_or_build_extract(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the extract from ``cache_dir``, reading the source tables only on a cache miss."""
    cache_folder = resolve_output_folder(spark, cache_dir)
    return load_or_build(
        cache_folder, lambda: home_extract(spark, data_dir), file_format
    )


def home_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-family homes last sold before 2018, with that sale and code descriptions."""
    return build_extract(read_sources(spark, data_dir))


def acquire_cached_extract(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Cache the extract as CSV if needed, then read it back as subsequent runs will."""
    cache_path = resolve_output_folder(spark, cache_dir).path
    load_or_build_extract(spark, data_dir, cache_path, "csv")
    return load_or_build_extract(spark, data_dir, cache_path, "csv")


def extract_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's shape and each column's data type and non-null count."""
    return column_info(home_extract(spark, data_dir))


@small_result
def describe_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the extract's numeric, string and date columns."""
    return describe_all(materialize(home_extract(spark, data_dir)), WIDE_TABLE_BANDS)


def latest_sale_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's latest sales, including ties and parcels not in the parcels table."""
    return get_latest_per_key(
        read_table(spark, data_dir, SALES), "parcelid", "transactiondate"
    )


def parcel_sale_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the parcels to each parcel's sale count and latest sale date."""
    parcels_df, sales_df = read_tables(spark, data_dir, PARCELS, SALES)
    sales_summary_df = aggregate(
        sales_df.filter("parcelid IS NOT NULL"),
        ["parcelid"],
        n_sales="count(*)",
        last_sale="max(transactiondate)",
    )
    return (
        add_columns(parcels_df, on_roll="true")
        .join(sales_summary_df, "parcelid", "full")
        .selectExpr(
            "parcelid",
            "on_roll IS NOT NULL AS on_roll",
            "calculatedfinishedsquarefeet",
            "taxvaluedollarcnt",
            "coalesce(n_sales, 0) AS n_sales",
            "last_sale",
        )
    )


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows per defect that would drop, duplicate or add nulls to extract rows."""
    sources = read_sources(spark, data_dir)
    return _sale_checks(sources).union(_parcel_checks(sources))


def _sale_checks(sources: Sources) -> DataFrame:
    """Run the sales quality checks, aggregating per parcel before the join to avoid hot keys."""
    sale_counts_df = aggregate(
        sources.sales, ["parcelid", "transactiondate", "logerror"], n="count(*)"
    )
    parcel_counts_df = aggregate(
        sale_counts_df,
        ["parcelid"],
        n="sum(n)",
        undated="sum(if(transactiondate IS NULL, n, 0))",
        unscored="sum(if(logerror IS NULL, n, 0))",
        repeats="sum(n - 1)",
    )
    parcel_keys_df = sources.parcels.selectExpr("parcelid", "true AS on_roll")
    return _aggregate_check_counts(
        parcel_counts_df.join(parcel_keys_df, "parcelid", "left"),
        n_rows="n",
        sale_without_parcelid="if(parcelid IS NULL, n, 0)",
        sale_without_date="undated",
        sale_without_logerror="unscored",
        sale_of_unknown_parcel="if(parcelid IS NOT NULL AND on_roll IS NULL, n, 0)",
        sale_repeated="repeats",
    )


def _parcel_checks(sources: Sources) -> DataFrame:
    flagged_lookups = {
        key: lookup_df.selectExpr(key, f"true AS has_{key}")
        for key, lookup_df in sources.code_lists.items()
    }
    return _aggregate_check_counts(
        join_lookups(sources.parcels, flagged_lookups),
        n_rows="1",
        parcel_without_coordinates=f"int(NOT ({IS_LOCATED}))",
        **{
            f"unknown_{key}": f"int({key} IS NOT NULL AND has_{key} IS NULL)"
            for key in flagged_lookups
        },
    )


def _aggregate_check_counts(df: DataFrame, **counts: str) -> DataFrame:
    """Sum the counts and unpivot to one row per check, keeping ``n_rows`` as a column."""
    totals_df = aggregate(
        df, [], **{name: f"coalesce(sum({expr}), 0)" for name, expr in counts.items()}
    )
    checks_df = totals_df.unpivot("n_rows", None, "check_name", "n_failed")
    return checks_df.select("check_name", "n_rows", "n_failed")
