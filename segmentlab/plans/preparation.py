"""Cleaning and feature engineering that turn the extract into the homes table for all analyses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.functions.scalars import (
    flag_to_int,
    number_to_category,
    recode,
    truncate_to_long,
)
from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.operators.cleaning import (
    CleaningRules,
    MaterialiseFn,
    clean_columns,
    clean_table,
    explain_columns,
    merge_duplicates,
)
from segmentlab.operators.groups import create_local_table
from segmentlab.operators.profiling import count_missing
from segmentlab.operators.skew import skew_aware_join
from segmentlab.operators.snapshot import join_lookups, get_latest_per_key
from segmentlab.operators.splitting import SPLITS, split_by_key
from segmentlab.plans.extract import (
    IS_IN_PERIOD,
    IS_LOCATED,
    IS_SINGLE_FAMILY,
    finalize_extract,
    home_extract,
    filter_single_family_parcels,
)
from segmentlab.session import run_concurrently
from segmentlab.sources.saved import save_table
from segmentlab.sources.storage import (
    materialize,
    resolve_output_folder,
    small_result,
    temporary_folder,
)
from segmentlab.sources.tables import Sources, read_sources

log = logging.getLogger(__name__)

TARGET = "logerror"
ANALYSIS_YEAR = 2017
MICRODEGREES = 1_000_000

# County names by FIPS code.
COUNTIES = {6037: "LA County", 6059: "Orange County", 6111: "Ventura County"}

# Amenity columns, where null means that the home does not have the amenity.
AMENITIES = (
    "fireplacecnt",
    "garagecarcnt",
    "garagetotalsqft",
    "hashottuborspa",
    "poolcnt",
)

# Columns that duplicate another column or do not describe the home itself.
REDUNDANT_COLUMNS = (
    "calculatedbathnbr",
    "finishedfloor1squarefeet",
    "finishedsquarefeet12",
    "regionidcity",
    "landtaxvaluedollarcnt",
    "taxamount",
    "rawcensustractandblock",
    "roomcnt",
    "regionidcounty",
    "propertycountylandusecode",
    "regionidzip",
    "transactiondate",
    "censustractandblock",
    "threequarterbathnbr",
    "assessmentyear",
)

# Columns required downstream, which cleaning never drops.
CLEANED_COLUMNS = (
    "parcelid",
    TARGET,
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "fips",
    "yearbuilt",
    "taxvaluedollarcnt",
    *AMENITIES,
    "taxdelinquencyflag",
    "propertylandusedesc",
)

CLEANING_RULES = CleaningRules(
    key="parcelid",
    id_pattern="^id$|typeid",
    drop=REDUNDANT_COLUMNS,
    fill_zero=(*AMENITIES, "taxdelinquencyflag"),
    protected=CLEANED_COLUMNS,
)

MEASURES = (
    "bedroomcnt",
    "bathroomcnt",
    "sq_ft",
    "latitude",
    "longitude",
    "taxvaluedollarcnt",
    "taxval_sqft",
    "age",
    *AMENITIES,
)
FEATURES = (*MEASURES, "taxdelinquencyflag", "county", "hot_tub_or_spa")
HOME_KEY = ("parcelid", TARGET)


def clean_extract(
    extract_df: DataFrame, materialize_fn: MaterialiseFn | None = materialize
) -> DataFrame:
    """Return the extract's deduplicated, complete single-family rows with all retained columns.

    Deduplication ignores the parcel ID, so otherwise identical parcels are merged into one row.
    """
    return clean_table(
        extract_df.filter(IS_SINGLE_FAMILY), CLEANING_RULES, materialize_fn
    )


def derive_size_and_location(parcels_df: DataFrame) -> DataFrame:
    """Convert coordinates to degrees and derive ``sq_ft`` and the tax value per square foot."""
    return add_columns(
        parcels_df.withColumnRenamed("calculatedfinishedsquarefeet", "sq_ft"),
        latitude=f"latitude / {MICRODEGREES}",
        longitude=f"longitude / {MICRODEGREES}",
        taxval_sqft="try_divide(taxvaluedollarcnt, sq_ft)",
    )


def derive_features(cleaned_df: DataFrame) -> DataFrame:
    """Return the key, 13 numeric features and three categorical features for each cleaned row."""
    features_df = derive_size_and_location(cleaned_df).withColumns(
        {
            "age": ANALYSIS_YEAR - truncate_to_long(F.col("yearbuilt")),
            "county": recode(F.col("fips"), COUNTIES),
            "taxdelinquencyflag": flag_to_int(F.col("taxdelinquencyflag")),
            "hot_tub_or_spa": number_to_category(F.col("hashottuborspa")),
        }
    )
    return features_df.selectExpr(*HOME_KEY, *FEATURES)


def prepare(
    extract_df: DataFrame, materialize_fn: MaterialiseFn | None = materialize
) -> DataFrame:
    """Clean an extract and derive its features. Outliers are not removed."""
    return derive_features(clean_extract(extract_df, materialize_fn))


def tidy_homes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned extract with all retained columns and return only ``CLEANED_COLUMNS``."""
    with temporary_folder(spark) as temp_folder:
        cleaned_df = clean_extract(home_extract(spark, data_dir), temp_folder.hold)
        return save_table(
            resolve_output_folder(spark, out_dir) / "tidy", cleaned_df
        ).select(*CLEANED_COLUMNS)


def prepare_homes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the cleaned homes with their derived features."""
    with temporary_folder(spark) as temp_folder:
        prepared_df = prepare(home_extract(spark, data_dir), temp_folder.hold)
        homes_df = save_table(
            resolve_output_folder(spark, out_dir) / "homes", prepared_df
        )
    log.info(
        "after preparing: %d rows, %d columns", homes_df.count(), len(homes_df.columns)
    )
    return homes_df


@small_result
def first_homes(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` prepared homes, ordered by key for a deterministic preview."""
    return prepare(home_extract(spark, data_dir)).orderBy(*HOME_KEY).limit(count)


def column_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning keeps, fills or drops each extract column, and why."""
    return explain_columns(home_extract(spark, data_dir), CLEANING_RULES)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage, from raw sales to train/validation/test splits."""
    sources = read_sources(spark, data_dir)
    with temporary_folder(spark) as temp_folder:
        sales_df = sources.sales.drop("id")
        latest_df = temp_folder.hold(
            get_latest_per_key(sales_df, "parcelid", "transactiondate")
        )
        count_fns = (_count_extract_steps, _count_cleaning_steps)
        results = run_concurrently(
            spark, lambda count_fn: count_fn(sources, latest_df), count_fns
        )
    stages = [
        ("sales", sales_df.count()),
        *(stage for counts in results for stage in counts.items()),
    ]
    rows = [(position, *stage) for position, stage in enumerate(stages, start=1)]
    return create_local_table(spark, rows, "position int, stage string, n_rows bigint")


def _count_extract_steps(sources: Sources, latest: DataFrame) -> dict[str, int]:
    land_use_lookup = {
        "propertylandusetypeid": sources.code_lists["propertylandusetypeid"]
    }
    parcel_flags_df = join_lookups(sources.parcels, land_use_lookup).selectExpr(
        "parcelid",
        f"{IS_LOCATED} AS is_located",
        f"{IS_SINGLE_FAMILY} AS is_single_family",
    )
    parcel_counts_df = aggregate(
        latest, ["parcelid"], n="count(*)", kept=f"count_if({IS_IN_PERIOD})"
    )
    counts_df = aggregate(
        parcel_counts_df.join(parcel_flags_df, "parcelid", "left"),
        [],
        latest="sum(n)",
        cutoff="sum(kept)",
        on_roll="sum(kept) FILTER (WHERE is_located IS NOT NULL)",
        located="sum(kept) FILTER (WHERE is_located)",
        single_family="sum(kept) FILTER (WHERE is_located AND is_single_family)",
    )
    return counts_df.fillna(0).first().asDict()


def _count_cleaning_steps(sources: Sources, latest: DataFrame) -> dict[str, int]:
    parcels_df = filter_single_family_parcels(sources.parcels, sources.code_lists)
    extract_df = finalize_extract(
        skew_aware_join(latest, parcels_df, ["parcelid"]), sources
    )
    with temporary_folder(sources.sales.sparkSession) as temp_folder:
        pruned_df = clean_columns(extract_df, CLEANING_RULES, temp_folder.hold)
        deduped_df = merge_duplicates(pruned_df, CLEANING_RULES.key)
        split_df = split_by_key(
            add_columns(deduped_df, whole=f"{count_missing(deduped_df)} = 0"),
            "parcelid",
        )
        size_exprs = {name: f"count_if(whole AND split = '{name}')" for name in SPLITS}
        counts_df = aggregate(
            split_df, [], distinct="count(*)", complete="count_if(whole)", **size_exprs
        )
        return counts_df.first().asDict()
