"""DuckDB reference queries for the extract jobs."""

from segmentlab.plans.extract import EXTRACT_SCHEMA
from segmentlab.sources.tables import CODE_SUBJECTS, PARCELS, SALES, SCHEMAS


def _nan_to_null(table: str) -> str:
    columns = (
        f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
        for name, dtype in SCHEMAS[table].items()
    )
    return f"(SELECT {', '.join(columns)} FROM {table})"


ALL_PARCELS = _nan_to_null(PARCELS)
ALL_SALES = _nan_to_null(SALES)

DESCRIPTIONS = ", ".join(
    f"""(SELECT codes.{subject}desc FROM {subject}type codes
         WHERE codes.{subject}typeid = roll.{subject}typeid) AS {subject}desc"""
    for subject in CODE_SUBJECTS
)

LATEST_SALE_PER_PARCEL = f"""
SELECT * FROM {ALL_SALES}
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
QUALIFY rank() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC) = 1
"""

HOME_EXTRACT = f"""
SELECT * FROM (
    SELECT roll.*, logerror, transactiondate, {DESCRIPTIONS}
    FROM {ALL_PARCELS} roll JOIN ({LATEST_SALE_PER_PARCEL}) sale ON sale.parcelid = roll.parcelid
)
WHERE year(transactiondate) <= 2017 AND latitude + longitude IS NOT NULL
  AND propertylandusedesc = 'Single Family Residential'
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in EXTRACT_SCHEMA.items()
    if dtype == "string"
)

EXTRACT_READ_FROM_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ({HOME_EXTRACT})"

EXTRACT_COLUMN_INFO = f"WITH sold AS MATERIALIZED ({HOME_EXTRACT})" + " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{dtype}' AS data_type,
               count({name}) AS non_null, count(*) AS n_rows, 56 AS n_columns FROM sold"""
    for position, (name, dtype) in enumerate(EXTRACT_SCHEMA.items())
)

PARCEL_SALE_ALIGNMENT = f"""
SELECT parcelid, count(roll.id) > 0 AS on_roll,
       min(calculatedfinishedsquarefeet) AS calculatedfinishedsquarefeet,
       min(taxvaluedollarcnt) AS taxvaluedollarcnt,
       count(sale.id) AS n_sales, max(transactiondate) AS last_sale
FROM {ALL_PARCELS} roll FULL JOIN {ALL_SALES} sale USING (parcelid)
WHERE parcelid IS NOT NULL
GROUP BY parcelid
"""

_FAILURE_COUNTS = {
    "sale_without_parcelid": (ALL_SALES, "count(*) - count(parcelid)"),
    "sale_without_date": (ALL_SALES, "count(*) - count(transactiondate)"),
    "sale_without_logerror": (ALL_SALES, "count(*) - count(logerror)"),
    "sale_of_unknown_parcel": (
        ALL_SALES,
        f"count(parcelid) FILTER (parcelid NOT IN (SELECT parcelid FROM {PARCELS}))",
    ),
    "sale_repeated": (
        ALL_SALES,
        "count(*) - count(DISTINCT (parcelid, transactiondate, logerror))",
    ),
    "parcel_without_coordinates": (
        ALL_PARCELS,
        "count(*) - count(latitude + longitude)",
    ),
    **{
        f"unknown_{table}id": (
            ALL_PARCELS,
            f"count({table}id) FILTER ({table}id NOT IN (SELECT {table}id FROM {table}))",
        )
        for table in (f"{subject}type" for subject in CODE_SUBJECTS)
    },
}

SOURCE_CHECKS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_rows, {count_expr} AS n_failed FROM {table}"
    for name, (table, count_expr) in _FAILURE_COUNTS.items()
)
