"""DuckDB reference queries for the cleaning jobs."""

from segmentlab.plans.extract import EXTRACT_SCHEMA
from segmentlab.plans.extract_sql import (
    HOME_EXTRACT,
    LATEST_SALE_PER_PARCEL,
    ALL_PARCELS,
)
from segmentlab.plans.preparation import AMENITIES, REDUNDANT_COLUMNS, CLEANED_COLUMNS

PARCEL_SPLIT = """
CASE WHEN ('0x' || md5('77:' || parcelid)[:8])::BIGINT < 0.2 * 4294967296 THEN 'test'
     WHEN ('0x' || md5('77:' || parcelid)[:8])::BIGINT < 0.44 * 4294967296 THEN 'validate'
     ELSE 'train' END
"""

# Column outcomes that do not depend on the data. Other columns are dropped if they are sparse.
_FIXED_OUTCOMES = {
    **dict.fromkeys(CLEANED_COLUMNS, "kept"),
    **dict.fromkeys((*AMENITIES, "taxdelinquencyflag"), "filled"),
    **dict.fromkeys(REDUNDANT_COLUMNS, "listed"),
    **{name: "id" for name in EXTRACT_SCHEMA if name == "id" or "typeid" in name},
    "parcelid": "key",
}
_OPTIONAL_COLUMNS = [name for name in EXTRACT_SCHEMA if name not in _FIXED_OUTCOMES]

_FILLED = f"""(
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in AMENITIES)},
                  coalesce(taxdelinquencyflag, '0') AS taxdelinquencyflag)
FROM ({HOME_EXTRACT}))"""

# SQL cannot drop a column based on its values, so sparse columns are masked with a constant.
_MASKED_SPARSE_COLUMNS = ", ".join(
    f"if(20 * count({name}) OVER () < 19 * count(*) OVER (), '', {name}::VARCHAR) AS {name}"
    for name in _OPTIONAL_COLUMNS
)

_DEDUPLICATED = f"""(
SELECT min(parcelid) AS parcelid, * EXCLUDE (parcelid)
FROM (SELECT {", ".join(CLEANED_COLUMNS)}, {_MASKED_SPARSE_COLUMNS} FROM {_FILLED})
GROUP BY ALL)"""

TIDY_HOMES = f"SELECT {', '.join(CLEANED_COLUMNS)} FROM {_DEDUPLICATED} WHERE COLUMNS(*) IS NOT NULL"

PREPARED_HOMES = f"""
SELECT parcelid, logerror, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet AS sq_ft,
       latitude / 1e6 AS latitude, longitude / 1e6 AS longitude, taxvaluedollarcnt,
       taxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) AS taxval_sqft,
       2017 - trunc(yearbuilt)::BIGINT AS age, {", ".join(AMENITIES)},
       CASE taxdelinquencyflag WHEN 'Y' THEN 1 WHEN '0' THEN 0 END AS taxdelinquencyflag,
       CASE fips WHEN 6037 THEN 'LA County' WHEN 6059 THEN 'Orange County'
                 WHEN 6111 THEN 'Ventura County' ELSE trunc(fips)::BIGINT::VARCHAR END AS county,
       trunc(hashottuborspa)::BIGINT::VARCHAR AS hot_tub_or_spa
FROM ({TIDY_HOMES})
"""

FIRST_HOMES = f"{PREPARED_HOMES} ORDER BY parcelid, logerror LIMIT 5"


def _column_outcome_sql(name: str) -> str:
    fixed_outcome = _FIXED_OUTCOMES.get(name)
    return (
        f"'{fixed_outcome}'"
        if fixed_outcome
        else "if(null_share > 0.05, 'sparse', 'kept')"
    )


COLUMN_DROP_REPORT = f"WITH filled AS MATERIALIZED {_FILLED}" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, avg(({name} IS NULL)::DOUBLE) AS null_share,
               {_column_outcome_sql(name)} AS outcome FROM filled"""
    for name in EXTRACT_SCHEMA
)

_STAGES = {
    "sales": "predictions_2017",
    "latest": "latest",
    "cutoff": "in_period",
    "on_roll": "on_roll",
    "located": "on_roll WHERE latitude + longitude IS NOT NULL",
    "single_family": f"({HOME_EXTRACT})",
    "distinct": _DEDUPLICATED,
    "complete": "samples",
    "train": "samples WHERE split = 'train'",
    "validate": "samples WHERE split = 'validate'",
    "test": "samples WHERE split = 'test'",
}

CLEANING_FUNNEL = f"""
WITH latest AS ({LATEST_SALE_PER_PARCEL}),
     in_period AS (SELECT parcelid FROM latest WHERE year(transactiondate) <= 2017),
     on_roll AS (SELECT * FROM in_period JOIN {ALL_PARCELS} USING (parcelid)),
     samples AS (SELECT {PARCEL_SPLIT} AS split FROM ({TIDY_HOMES}))
""" + " UNION ALL ".join(
    f"SELECT {position} AS position, '{stage}' AS stage, count(*) AS n_rows FROM {relation}"
    for position, (stage, relation) in enumerate(_STAGES.items(), start=1)
)
