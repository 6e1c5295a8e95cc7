"""DuckDB SQL equivalents of the exact summary jobs over all sales."""

from segmentlab.plans.extract_sql import ALL_SALES, ALL_PARCELS

SALES_WITH_PARCELS = f"""(
SELECT logerror, transactiondate, roll.* FROM {ALL_SALES} sale JOIN {ALL_PARCELS} roll USING (parcelid)
WHERE logerror IS NOT NULL)"""

_WITH_ERRORS = (
    f"WITH errors AS (SELECT logerror AS v FROM {ALL_SALES} WHERE v IS NOT NULL)"
)

SALES_SORTED_BY_ERROR = f"""
SELECT row_number() OVER (ORDER BY abs(logerror) DESC NULLS LAST, id) AS position,
       id, parcelid, transactiondate, logerror, abs(logerror) AS abs_error
FROM {ALL_SALES}
"""

LOGERROR_HISTOGRAM = f"""{_WITH_ERRORS},
layout AS (
    SELECT count(*) AS total, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
           if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi,
           2 * iqr / total ** (1 / 3) AS width,
           least(if(iqr = 0, floor(sqrt(total)), ceil((hi - lo) / width)), 50) AS bins
    FROM errors HAVING count(*) > 0
)
SELECT bin, lo + bin * (hi - lo) / bins AS bin_low, lo + (bin + 1) * (hi - lo) / bins AS bin_high,
       n, n / (total * (hi - lo) / bins) AS density
FROM (
    SELECT *, (SELECT count(*) FROM errors
               WHERE least(floor(bins * (v - lo) / (hi - lo)), bins - 1) = bin) AS n
    FROM (SELECT *, unnest(range(bins::INT))::INT AS bin FROM layout)
)
"""

LOGERROR_DENSITY = f"""{_WITH_ERRORS},
grid AS (
    SELECT point, h, lo + point * (hi - lo) / 199 AS x FROM (
        SELECT unnest(range(200))::INT AS point, stddev_samp(v) * count(*) ** -0.2 AS h,
               min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
        FROM errors HAVING min(v) < max(v)
    )
)
SELECT point, x, (SELECT avg(exp(-(((x - v) / h) ** 2) / 2)) FROM errors) / (h * sqrt(2 * pi()))
           AS density
FROM grid
"""

ZIP_BOX_SUMMARY = f"""
WITH errors AS (SELECT regionidzip, logerror AS v FROM {SALES_WITH_PARCELS}),
boxes AS (
    SELECT regionidzip, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM errors GROUP BY regionidzip
)
SELECT regionidzip, count(*) AS n, q1, median, q3,
       min(v) FILTER (v >= lo) AS whisker_low, max(v) FILTER (v <= hi) AS whisker_high,
       count(*) FILTER (v < lo) AS n_below, count(*) FILTER (v > hi) AS n_above
FROM errors JOIN boxes USING (regionidzip) GROUP BY ALL
"""

ROOM_MEAN_INTERVALS = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, {feature} AS rooms, count(*) AS n,
               avg(logerror) AS mean_logerror, stddev_samp(logerror) AS std,
               mean_logerror - 1.96 * std / sqrt(n) AS ci_low,
               mean_logerror + 1.96 * std / sqrt(n) AS ci_high
        FROM {SALES_WITH_PARCELS} WHERE rooms IS NOT NULL GROUP BY rooms"""
    for feature in ("bathroomcnt", "bedroomcnt")
)
