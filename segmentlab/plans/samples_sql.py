"""DuckDB SQL equivalents of the splitting, scaling and outlier jobs."""

from segmentlab.plans.preparation import MEASURES
from segmentlab.plans.preparation_sql import PREPARED_HOMES, PARCEL_SPLIT
from segmentlab.plans.samples import OUTLIER_MEASURES

WITH_HOMES = f"""
WITH homes AS MATERIALIZED (
    SELECT parcelid, logerror, {PARCEL_SPLIT} AS split, * EXCLUDE (parcelid, logerror)
    FROM ({PREPARED_HOMES})
), train AS (SELECT * FROM homes WHERE split = 'train')
"""

_UNPIVOTED_MEASURES = " UNION ALL ".join(
    f"SELECT parcelid, logerror, split, '{name}' AS measure, {name}::DOUBLE AS value FROM homes"
    for name in OUTLIER_MEASURES
)

WITH_FENCES = f"""{WITH_HOMES},
measured AS ({_UNPIVOTED_MEASURES}),
fences AS (
    SELECT *, q3 - q1 AS iqr, q1 - k * iqr AS lower_fence, q3 + k * iqr AS upper_fence FROM (
        SELECT measure, unnest([1.5, 15]::DOUBLE[]) AS k,
               quantile_cont(value, 0.25) FILTER (split = 'train') AS q1,
               quantile_cont(value, 0.75) FILTER (split = 'train') AS q3
        FROM measured GROUP BY measure
    )
), outside AS (
    SELECT * FROM measured JOIN fences USING (measure)
    WHERE value < lower_fence OR value > upper_fence
), trimmed AS (
    SELECT * FROM homes ANTI JOIN (FROM outside WHERE k = 15) USING (parcelid, logerror)
)
"""

SPLIT_HOMES = f"{WITH_HOMES} SELECT parcelid, logerror, split FROM homes"

SAMPLE_SHAPES = f"""{WITH_HOMES}
SELECT split, count(parcelid) AS n_rows, 18 AS n_columns
FROM (VALUES ('train'), ('validate'), ('test')) samples(split) LEFT JOIN homes USING (split)
GROUP BY split
"""

_SCALED_COLUMNS = ", ".join(
    f"""({name} - (SELECT min({name}) FROM train))
        / (SELECT coalesce(nullif(max({name}) - min({name}), 0), 1) FROM train) AS {name}"""
    for name in MEASURES
)

SCALED_HOMES = f"{WITH_HOMES} SELECT * REPLACE ({_SCALED_COLUMNS}) FROM homes"

OUTLIER_FENCES = f"""{WITH_FENCES}
SELECT *, (SELECT count(*) FROM outside WHERE (measure, k) = (f.measure, f.k)) AS n_outside
FROM fences f
"""

FLAGGED_OUTLIERS = f"""{WITH_FENCES}
SELECT parcelid, logerror, homes.split, count(measure) > 0 AS is_outlier,
       coalesce(list(measure ORDER BY measure) FILTER (measure IS NOT NULL), []) AS outlier_measures
FROM homes LEFT JOIN (FROM outside WHERE k = 1.5) USING (parcelid, logerror)
GROUP BY ALL
"""

HOMES_WITHOUT_OUTLIERS = f"{WITH_FENCES} SELECT * FROM trimmed"
