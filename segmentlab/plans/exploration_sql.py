"""DuckDB reference queries for correlations and binned scatter plots on the training split."""

from segmentlab.plans.exploration import NUMERIC_COLUMNS, SCATTER_PANELS
from segmentlab.plans.samples_sql import WITH_FENCES, WITH_HOMES

# The correlation of a.value and b.value, or null if either is constant.
CORRELATION = """
if(min(a.value) FILTER (b.value IS NOT NULL) < max(a.value) FILTER (b.value IS NOT NULL)
   AND min(b.value) FILTER (a.value IS NOT NULL) < max(b.value) FILTER (a.value IS NOT NULL),
   corr(a.value, b.value), NULL)
"""


def _binned_values_cte(table: str, n_bins: int = 1) -> str:
    """Build a CTE with one row per training home and numeric column, holding the value and bin."""
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT parcelid, logerror, '{name}' AS name, {name}::DOUBLE AS value
            FROM {table} WHERE split = 'train'""" for name in NUMERIC_COLUMNS
    )
    return f""", cells AS (
        SELECT *, min(value) OVER own AS low, max(value) OVER own AS high,
               floor({n_bins} * (value - low) / (high - low)) AS step,
               if(low = high, 0, least(step, {n_bins - 1}))::INT AS bin
        FROM ({unpivot_sql}) WINDOW own AS (PARTITION BY name)
    )"""


_PAIRS = "cells a JOIN cells b USING (parcelid, logerror)"

CORRELATION_MATRIX = f"""{WITH_HOMES} {_binned_values_cte("homes")}
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n, {CORRELATION} AS r
FROM {_PAIRS} GROUP BY ALL
"""

TARGET_CORRELATIONS = f"""
SELECT column_a AS feature, n, abs(r) AS abs_r,
       (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, column_a))::INT AS position
FROM ({CORRELATION_MATRIX}) WHERE column_b = 'logerror'
"""

_GRID = "a.name AS x, b.name AS y, a.bin AS x_bin, b.bin AS y_bin, count(*) AS n"

SCATTER_BINS = f"""{WITH_HOMES} {_binned_values_cte("homes", 50)}
SELECT {_GRID}, avg(logerror) AS mean_logerror FROM {_PAIRS}
WHERE (a.name, b.name) IN {tuple(panel[:2] for panel in SCATTER_PANELS)}
  AND a.value + b.value IS NOT NULL
GROUP BY ALL
"""

PAIRWISE_BINS = f"""{WITH_FENCES} {_binned_values_cte("trimmed", 20)}
SELECT {_GRID} FROM {_PAIRS} WHERE a.name <= b.name AND a.value + b.value IS NOT NULL GROUP BY ALL
"""
