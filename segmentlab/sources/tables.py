"""Schemas and readers for the source tables: parcels, sales, seven lookup tables and CSV lines.

Each table is a Parquet file or folder named ``<table>.parquet`` in a single data folder.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from segmentlab.operators.columns import require_columns
from segmentlab.session import run_concurrently

PARCELS = "properties_2017"
SALES = "predictions_2017"
EXPORT_LINES = "export_lines"
SAVED_EXTRACT_LINES = "saved_extract_lines"

# Each subject has a lookup table <subject>type with columns <subject>typeid and <subject>desc.
CODE_SUBJECTS = (
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
)

SCHEMAS = {
    PARCELS: {
        "parcelid": "bigint",
        "id": "bigint",
        "airconditioningtypeid": "bigint",
        "architecturalstyletypeid": "bigint",
        "basementsqft": "double",
        "bathroomcnt": "double",
        "bedroomcnt": "double",
        "buildingclasstypeid": "bigint",
        "buildingqualitytypeid": "bigint",
        "calculatedbathnbr": "double",
        "finishedfloor1squarefeet": "double",
        "calculatedfinishedsquarefeet": "double",
        "finishedsquarefeet12": "double",
        "fips": "double",
        "fireplacecnt": "double",
        "fullbathcnt": "double",
        "garagecarcnt": "double",
        "garagetotalsqft": "double",
        "hashottuborspa": "double",
        "heatingorsystemtypeid": "bigint",
        "latitude": "double",
        "longitude": "double",
        "lotsizesquarefeet": "double",
        "poolcnt": "double",
        "pooltypeid7": "bigint",
        "propertycountylandusecode": "string",
        "propertylandusetypeid": "bigint",
        "propertyzoningdesc": "string",
        "rawcensustractandblock": "double",
        "regionidcity": "double",
        "regionidcounty": "double",
        "regionidzip": "double",
        "roomcnt": "double",
        "storytypeid": "bigint",
        "threequarterbathnbr": "double",
        "typeconstructiontypeid": "bigint",
        "unitcnt": "double",
        "yearbuilt": "double",
        "numberofstories": "double",
        "structuretaxvaluedollarcnt": "double",
        "taxvaluedollarcnt": "double",
        "assessmentyear": "double",
        "landtaxvaluedollarcnt": "double",
        "taxamount": "double",
        "taxdelinquencyflag": "string",
        "taxdelinquencyyear": "double",
        "censustractandblock": "double",
    },
    SALES: {
        "id": "bigint",
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "date",
    },
    EXPORT_LINES: {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    SAVED_EXTRACT_LINES: {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    **{
        f"{subject}type": {f"{subject}typeid": "bigint", f"{subject}desc": "string"}
        for subject in CODE_SUBJECTS
    },
}


@dataclass(frozen=True)
class Sources:
    """The parcels and sales tables, plus the lookup tables keyed by code column name."""

    parcels: DataFrame
    sales: DataFrame
    code_lists: Mapping[str, DataFrame]


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], table: str, keep_nan: bool = False
) -> DataFrame:
    """Select and cast the ``schema`` columns, converting NaN to null. Fails on missing columns."""
    require_columns(df, schema, table)

    def cast_sql(name: str, dtype: str) -> str:
        expr = f"CAST({name} AS {dtype})"
        # Unlike nanvl, multiplication lets a later IS NOT NULL be pushed down to the file scan.
        return (
            expr
            if keep_nan or dtype != "double"
            else f"{expr} * if(isnan({expr}), NULL, 1D)"
        )

    return df.selectExpr(
        *(f"{cast_sql(name, dtype)} AS {name}" for name, dtype in schema.items())
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, keep_nan: bool = False
) -> DataFrame:
    """Read a source table. A missing table or column raises an error that names it.

    Set ``keep_nan`` to skip the redundant per-value check when a downstream operator handles NaN.
    """
    try:
        raw_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise FileNotFoundError(f"table {table} is absent from {data_dir}") from error
    return conform_to_schema(raw_df, SCHEMAS[table], table, keep_nan)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables with ``read_table``, fetching their schemas concurrently."""
    return run_concurrently(spark, partial(read_table, spark, data_dir), tables)


def read_lookup_tables(
    spark: SparkSession, data_dir: str, subjects: tuple[str, ...] = CODE_SUBJECTS
) -> dict[str, DataFrame]:
    """Return the lookup tables keyed by code column name."""
    lookups = read_tables(spark, data_dir, *(f"{subject}type" for subject in subjects))
    return {f"{subject}typeid": df for subject, df in zip(subjects, lookups)}


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the nine source tables used to build the extract."""
    lookup_names = [f"{subject}type" for subject in CODE_SUBJECTS]
    parcels, sales, *lookups = read_tables(
        spark, data_dir, PARCELS, SALES, *lookup_names
    )
    return Sources(
        parcels, sales, {f"{name}id": df for name, df in zip(lookup_names, lookups)}
    )
