"""DuckDB reference queries for the streaming tables after all sales have been processed."""

from segmentlab.plans.extract_sql import ALL_SALES
from segmentlab.plans.sales_sql import SALES_WITH_PARCELS
from segmentlab.streaming.sales import MONITORED_FEATURES

LATEST_SALE_SUMMARY = f"""
SELECT parcelid, last_sale, count(*) AS n_sales,
       count(*) FILTER (transactiondate = last_sale) AS n_latest,
       avg(logerror) FILTER (transactiondate = last_sale) AS latest_logerror
FROM (
    SELECT *, max(transactiondate) OVER (PARTITION BY parcelid) AS last_sale FROM {ALL_SALES}
    WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
)
GROUP BY ALL
"""

DISTINCT_SALES = f"""
SELECT DISTINCT parcelid, logerror, transactiondate FROM {ALL_SALES} WHERE COLUMNS(*) IS NOT NULL
"""

MONTHLY_ERROR = f"""
SELECT fips, date_trunc('month', transactiondate)::DATE AS month, count(*) AS n,
       avg(logerror) AS mean_logerror, sqrt(avg(logerror * logerror)) AS rmse
FROM {SALES_WITH_PARCELS} WHERE fips IS NOT NULL AND transactiondate IS NOT NULL
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"WITH sold AS {SALES_WITH_PARCELS}" + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n,
               if(min({name}) < max({name}) AND min(logerror) < max(logerror),
                  corr({name}, logerror), NULL) AS r
        FROM sold WHERE {name} IS NOT NULL""" for name in MONITORED_FEATURES
)
