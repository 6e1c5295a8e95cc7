"""Log error analysis over all recorded sales, without cleaning or deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.operators.columns import unpivot_numeric_columns
from segmentlab.operators.distributions import BoxPlot, density_curve, density_histogram
from segmentlab.operators.groups import fill_missing_keys
from segmentlab.operators.intervals import normal_intervals
from segmentlab.operators.ordering import with_row_number
from segmentlab.operators.significance import one_way_anova, pearson_test
from segmentlab.operators.skew import skew_aware_join
from segmentlab.plans.exploration import unpivot_room_errors
from segmentlab.plans.preparation import TARGET
from segmentlab.plans.segmenter import ROOMS
from segmentlab.sources.storage import materialize
from segmentlab.sources.tables import PARCELS, SALES, read_table, read_tables

FACTORS = ("fips", "regionidzip", "propertylandusetypeid", "bedroomcnt", "bathroomcnt")


def _read_errors_with_parcel_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Join sales to parcels and return the non-null log errors with the given parcel columns."""
    parcels, sales = read_tables(spark, data_dir, PARCELS, SALES)
    valid_sales = sales.dropna(subset=["parcelid", TARGET])
    joined = skew_aware_join(
        valid_sales, parcels.select("parcelid", *columns), ["parcelid"]
    )
    return joined.select(*columns, TARGET)


def sales_sorted_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sales by descending absolute log error, with nulls last."""
    sales = read_table(spark, data_dir, SALES).selectExpr(
        "id", "parcelid", "transactiondate", TARGET, f"abs({TARGET}) AS abs_error"
    )
    return with_row_number(sales, [F.desc_nulls_last("abs_error"), F.asc("id")])


def logerror_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of the log error with at most 50 bins."""
    return density_histogram(read_table(spark, data_dir, SALES), TARGET)


def logerror_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the log error at 200 points."""
    return density_curve(read_table(spark, data_dir, SALES), TARGET).select(
        "point", "x", "density"
    )


def approx_county_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the log error density per county from finely binned values."""
    errors = materialize(
        _read_errors_with_parcel_columns(spark, data_dir, "fips").dropna()
    )
    return density_curve(errors, TARGET, by=["fips"], binned=True)


def zip_box_summary(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> DataFrame:
    """Compute log error quartiles (exact by default), whiskers and outlier counts per ZIP code."""
    errors = materialize(
        _read_errors_with_parcel_columns(spark, data_dir, "regionidzip").dropna()
    )
    return BoxPlot(errors, TARGET, ["regionidzip"], approximate).summary()


def approx_zip_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``zip_box_summary`` with approximate quartiles, saving a pass over the data."""
    return zip_box_summary(spark, data_dir, approximate=True)


def zip_pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pearson test and a linear fit of log error against living area per ZIP code."""
    area_column = "calculatedfinishedsquarefeet"
    errors = _read_errors_with_parcel_columns(
        spark, data_dir, "regionidzip", area_column
    )
    return pearson_test(errors, [(area_column, TARGET)], by=["regionidzip"]).drop(
        "x", "y"
    )


def category_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-way ANOVAs of the log error by county, ZIP code, land use and room counts."""
    errors = _read_errors_with_parcel_columns(spark, data_dir, *FACTORS)
    levels = unpivot_numeric_columns(
        errors, FACTORS, [TARGET], "factor"
    ).withColumnRenamed("value", "level")
    anova = one_way_anova(levels, TARGET, "level", by=["factor"])
    return fill_missing_keys(anova, "factor", FACTORS, zero=["n", "k"])


def room_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log error by bedroom and by bathroom count, with a normal 95% CI."""
    errors = unpivot_room_errors(
        _read_errors_with_parcel_columns(spark, data_dir, *ROOMS)
    )
    intervals = normal_intervals(errors, TARGET, ["feature", "rooms"])
    return intervals.withColumnRenamed("mean", "mean_logerror")
