"""DuckDB reference query for the mean baseline."""

from segmentlab.plans.samples_sql import WITH_HOMES

MEAN_BASELINE = f"""{WITH_HOMES}
SELECT split, count(*) AS n, own_mean, train_mean,
       sqrt(avg((logerror - own_mean) ** 2)) AS rmse_own_mean,
       sqrt(avg((logerror - train_mean) ** 2)) AS rmse_train_mean
FROM (
    SELECT split, logerror, avg(logerror) OVER (PARTITION BY split) AS own_mean,
           (SELECT avg(logerror) FROM train) AS train_mean
    FROM homes
)
GROUP BY ALL
"""
