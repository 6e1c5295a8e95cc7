"""DuckDB SQL equivalents of the exact profiling and encoding jobs on the parcels table."""

from segmentlab.plans.exploration_sql import CORRELATION
from segmentlab.plans.extract import EXTRACT_SCHEMA
from segmentlab.plans.extract_sql import DESCRIPTIONS, ALL_PARCELS
from segmentlab.plans.preparation_sql import PARCEL_SPLIT
from segmentlab.sources.tables import PARCELS, SCHEMAS

_COLUMNS = SCHEMAS[PARCELS]
_ROW_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in _COLUMNS)
_WITH_DESCRIBED = (
    f"WITH described AS (SELECT roll.*, {DESCRIPTIONS} FROM {ALL_PARCELS} roll)"
)

NUMERIC_COLUMN_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3, max(v) AS max
        FROM (SELECT if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE) AS v FROM {PARCELS})"""
    for name, dtype in _COLUMNS.items()
    if dtype != "string"
)

TEXT_COLUMN_SUMMARY = _WITH_DESCRIBED + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(copies), 0)::BIGINT AS n, count(*) AS n_unique,
               first(v ORDER BY copies DESC, v) AS top, max(copies) AS freq
        FROM (SELECT {name} AS v, count(*) AS copies FROM described GROUP BY v)
        WHERE v IS NOT NULL"""
    for name, dtype in EXTRACT_SCHEMA.items()
    if dtype == "string"
)

NULLS_BY_COLUMN = f"WITH roll AS {ALL_PARCELS}" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing,
               avg(({name} IS NULL)::DOUBLE) AS percent_missing FROM roll"""
    for name in _COLUMNS
)

NULLS_BY_ROW = f"""
SELECT n_missing, n_missing / 47 AS percent_missing, count(*) AS n_rows
FROM (SELECT {_ROW_NULL_COUNT} AS n_missing FROM {ALL_PARCELS}) GROUP BY n_missing
"""

COMPLETENESS_VERDICTS = f"""
WITH full_enough AS (SELECT * FROM {ALL_PARCELS} WHERE 47 - ({_ROW_NULL_COUNT}) >= 24),
     threshold AS (SELECT round_even(count(*) / 2, 0)::BIGINT FROM {PARCELS})
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS non_null, (FROM threshold) AS required,
               count({name}) >= (FROM threshold) AS kept, count(*) AS rows_kept FROM full_enough"""
    for name in _COLUMNS
)

_UNPIVOTED_MEASURES = " UNION ALL ".join(
    f"SELECT parcelid, '{name}' AS name, if(isnan({name}), NULL, {name}) AS value FROM {PARCELS}"
    for name, dtype in _COLUMNS.items()
    if dtype == "double"
)

# Subtract each column's minimum: census codes are large and close together, so corr() would
# otherwise lose precision.
RAW_CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT parcelid, name, value - min(value) OVER (PARTITION BY name) AS value FROM ({_UNPIVOTED_MEASURES})
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n, {CORRELATION} AS r
FROM cells a JOIN cells b USING (parcelid) WHERE a.name < b.name GROUP BY ALL
"""


def _indicators(column: str) -> str:
    train_levels = f"list(DISTINCT {column}) FILTER (split = 'train' AND {column} IS NOT NULL) OVER ()"
    return f"[({column} IS NOT DISTINCT FROM level)::INT FOR level IN list_sort({train_levels})[2:]]"


ONE_HOT_DESCRIPTIONS = f"""{_WITH_DESCRIBED}
SELECT parcelid, split, airconditioningdesc, heatingorsystemdesc,
       list_concat({_indicators("airconditioningdesc")}, {_indicators("heatingorsystemdesc")})
           AS indicators
FROM (SELECT *, {PARCEL_SPLIT} AS split FROM described)
"""

POLYNOMIAL_FEATURES = f"""
SELECT parcelid, CASE WHEN a + b + c IS NOT NULL THEN [
           1, a, b, c, a * a, a * b, a * c, b * b, b * c, c * c,
           a * a * a, a * a * b, a * a * c, a * b * b, a * b * c,
           a * c * c, b * b * b, b * b * c, b * c * c, c * c * c
       ] END AS terms
FROM (SELECT parcelid, bedroomcnt a, bathroomcnt b, calculatedfinishedsquarefeet c FROM {ALL_PARCELS})
"""
