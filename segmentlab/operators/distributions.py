"""Aggregations for histograms, density curves, box plots and scatter plots.

All of them scan the input several times, so materialize expensive inputs first. Rows with a
missing value or a null in a ``by`` column are skipped.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from segmentlab.functions.sql import aggregate, array, add_columns, number, quoted, text
from segmentlab.operators.columns import as_number, select_group_values
from segmentlab.operators.groups import GroupStats
from segmentlab.operators.outliers import STANDARD_FACTOR
from segmentlab.operators.quantiles import OUTER_QUARTILES, summarise_values
from segmentlab.operators.scaling import compute_column_bounds

_FREEDMAN_DIACONIS_BINS = "ceil(try_divide(max - min, 2 * (q3 - q1) / pow(n, 1 / 3)))"
# ceil(log2(n)) + 1, computed from the bit length because log2 is inexact at powers of two.
_STURGES_BINS = "length(bin(n - 1)) + 1"

# Kernel contributions below this threshold are omitted from the density sum.
NEGLIGIBLE_DENSITY = 1e-18
BINS_PER_BANDWIDTH = 64
_ROOT_TWO_PI = number(math.sqrt(2 * math.pi))


def bin_index(value: str, low: str, high: str, bins: str | int) -> str:
    """Return a SQL expression for a value's equal-width bin index.

    The last bin includes ``high``. A zero-width range maps to bin 0.
    """
    index = f"least(floor({bins} * ({value} - {low}) / ({high} - {low})), {bins} - 1)"
    return f"CASE WHEN {value} IS NULL THEN NULL WHEN {high} > {low} THEN {index} ELSE 0 END"


def density_histogram(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    max_bins: int = 50,
    approximate: bool = False,
) -> DataFrame:
    """Compute a histogram normalized to unit area, including empty bins.

    The number of bins follows the Freedman-Diaconis rule, or the square root of the count if the
    quartiles are equal. A constant group is given a range of width 1 centred on its value.
    """
    summary_df = summarise_values(df, column, by, OUTER_QUARTILES, approximate)
    bin_specs_df = summary_df.selectExpr(
        *map(quoted, by),
        "n AS total",
        "if(min < max, min, min - 0.5) AS low",
        "if(min < max, max, max + 0.5) AS high",
        f"least(coalesce({_FREEDMAN_DIACONIS_BINS}, floor(sqrt(n))), {max_bins}) AS n_bins",
    )
    return _count_bins(
        df, column, GroupStats(bin_specs_df, by), keep_empty=True
    ).selectExpr(
        *map(quoted, by),
        "int(bin) AS bin",
        "bin_low",
        "bin_high",
        "n",
        "try_divide(n, total * ((high - low) / n_bins)) AS density",
    )


def count_histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), approximate: bool = False
) -> DataFrame:
    """Compute bin counts per group, using the finer of the Sturges and Freedman-Diaconis rules.

    Long tails can produce a very large number of bins, so only non-empty bins are returned.
    """
    summary_df = summarise_values(df, column, by, OUTER_QUARTILES, approximate)
    bin_specs_df = summary_df.selectExpr(
        *map(quoted, by),
        "min AS low",
        "max AS high",
        f"if(min < max, greatest({_STURGES_BINS}, {_FREEDMAN_DIACONIS_BINS}), 1) AS n_bins",
    )
    counts_df = _count_bins(df, column, GroupStats(bin_specs_df, by), keep_empty=False)
    return counts_df.select(*by, "bin", "n_bins", "bin_low", "bin_high", "n")


def _count_bins(
    df: DataFrame, column: str, bin_specs: GroupStats, keep_empty: bool
) -> DataFrame:
    group_keys = [quoted(name) for name in bin_specs.by]
    binned_df = bin_specs.attach(
        select_group_values(df, column, bin_specs.by)
    ).selectExpr(
        *group_keys,
        f"{bin_index('value', 'low', 'high', 'n_bins')} AS bin",
        "1 AS weight",
    )
    if keep_empty:
        zeros_df = bin_specs.table.selectExpr(
            *group_keys, "explode(sequence(0, n_bins - 1))", "0"
        )
        binned_df = binned_df.union(zeros_df)
    return add_columns(
        bin_specs.attach(aggregate(binned_df, [*bin_specs.by, "bin"], n="sum(weight)")),
        bin_low="low + bin * (high - low) / n_bins",
        bin_high="if(bin = n_bins - 1, high, low + (bin + 1) * (high - low) / n_bins)",
    )


def density_curve(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    points: int = 200,
    binned: bool = False,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth per non-constant group.

    The grid of ``points`` spans from three bandwidths below the minimum to three above the maximum.
    Each kernel is evaluated only at the grid points within its cutoff radius. With ``binned``,
    values are first averaged in bins 1/64 of a bandwidth wide. This makes the kernel evaluation
    cost nearly independent of the row count and changes each density by at most 0.3%.
    """
    values_df = select_group_values(df, column, by)
    grid = _density_grids(values_df, by, points)
    weighted_df = add_columns(grid.attach(values_df), copies="1")
    if binned:
        binned_df = add_columns(
            weighted_df,
            cell=f"floor((value - start) / bandwidth * {BINS_PER_BANDWIDTH})",
        )
        weighted_df = grid.attach(
            aggregate(binned_df, [*by, "cell"], value="avg(value)", copies="count(*)")
        )
    support_df = add_columns(
        weighted_df,
        first_point="int(greatest(ceil((value - reach - start) / step), 0))",
        last_point=f"int(least(floor((value + reach - start) / step), {points - 1}))",
    ).filter("first_point <= last_point")
    terms_df = add_columns(
        support_df, point="explode(sequence(first_point, last_point))"
    ).selectExpr(
        *map(quoted, by),
        "point",
        "copies * exp(-pow((start + point * step - value) / bandwidth, 2) / 2) AS term",
    )
    zeros_df = grid.table.selectExpr(
        *map(quoted, by), f"explode(sequence(0, {points - 1}))", "0"
    )
    sums_df = aggregate(terms_df.union(zeros_df), [*by, "point"], total="sum(term)")
    return grid.attach(sums_df).selectExpr(
        *map(quoted, by),
        "point",
        "n",
        "bandwidth",
        "start + point * step AS x",
        f"total / (n * bandwidth * {_ROOT_TWO_PI}) AS density",
    )


def _density_grids(values_df: DataFrame, by: Sequence[str], points: int) -> GroupStats:
    """Compute each group's count, bandwidth, grid start and step, and kernel cutoff (``reach``)."""
    stats_df = aggregate(
        values_df,
        by,
        n="count(*)",
        bandwidth="stddev_samp(value) * pow(count(*), -1 / 5)",
        low="min(value)",
        high="max(value)",
    )
    peak = "greatest(1, 1 / bandwidth)"
    grids_df = stats_df.filter("low < high AND bandwidth > 0").selectExpr(
        *map(quoted, by),
        "n",
        "bandwidth",
        "low - 3 * bandwidth AS start",
        f"(high - low + 6 * bandwidth) / {points - 1} AS step",
        f"bandwidth * sqrt(2 * ln({peak} / {number(NEGLIGIBLE_DENSITY)})) AS reach",
    )
    return GroupStats(grids_df, by)


class BoxPlot:
    """Quartiles per group, with outlier fences at 1.5 IQR below Q1 and above Q3.

    Even with ``approximate`` quartiles, the whiskers and outliers are exact relative to the
    computed quartiles.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        approximate: bool = False,
    ):
        self._df = df
        self._column = column
        self._by = list(by)
        stats_df = summarise_values(df, column, by, approximate=approximate).selectExpr(
            *map(quoted, by),
            "array(q1, median, q3) AS _quartiles",
            f"q1 - {number(STANDARD_FACTOR)} * (q3 - q1) AS _lower",
            f"q3 + {number(STANDARD_FACTOR)} * (q3 - q1) AS _upper",
        )
        self._boxes = GroupStats(stats_df, by)

    def summary(self) -> DataFrame:
        """Return each group's row count, quartiles, whiskers, and low and high outlier counts."""
        inlier_expr = "if(value BETWEEN _lower AND _upper, value, NULL)"
        whisker_exprs = {
            "whisker_low": f"min({inlier_expr})",
            "whisker_high": f"max({inlier_expr})",
            "n_below": "count_if(value < _lower)",
            "n_above": "count_if(value > _upper)",
        }
        values_df = self._boxes.attach(
            select_group_values(self._df, self._column, self._by)
        )
        return self._boxes.attach(
            aggregate(values_df, self._by, n="count(*)", **whisker_exprs)
        ).selectExpr(
            *map(quoted, self._by),
            "n",
            "_quartiles[0] AS q1",
            "_quartiles[1] AS median",
            "_quartiles[2] AS q3",
            *whisker_exprs,
        )

    def beyond_whiskers(self) -> DataFrame:
        """Return the input rows whose value is strictly outside their group's outlier fences."""
        is_outlier = f"{as_number(self._column)} NOT BETWEEN _lower AND _upper"
        outliers_df = self._boxes.attach(self._df).filter(is_outlier)
        return outliers_df.selectExpr(*map(quoted, self._df.columns))


class ScatterPanel(NamedTuple):
    """The x and y columns of a scatter plot, with an optional column to colour by."""

    x: str
    y: str
    hue: str | None = None


def grid_counts(
    df: DataFrame, panels: Sequence[ScatterPanel], bins: int, shade: str | None = None
) -> DataFrame:
    """Aggregate scatter plots into ``bins`` by ``bins`` grids spanning each column's range.

    Returns one row per panel (``x``, ``y``), non-empty cell (``x_bin``, ``y_bin``) and, if any
    panel has a ``hue``, value of that column as the string ``label``. ``n`` is the row count and
    ``mean_<shade>`` is the mean of the ``shade`` column. All panels share two scans.
    """
    x_columns, y_columns, hues = zip(*panels)
    binned_df = _assign_grid_cells(df, x_columns, y_columns, bins)

    def panel_lookup_expr(names: Sequence[str | None]) -> str:
        return f"{array(text(name) if name else 'NULL' for name in names)}[_panel]"

    group_keys = ["_panel", "_cell"]
    agg_exprs = {"n": "count(_cell)"}
    select_exprs = [
        f"{panel_lookup_expr(x_columns)} AS x",
        f"{panel_lookup_expr(y_columns)} AS y",
    ]
    select_exprs += [f"int(_cell div {bins}) AS x_bin", f"_cell % {bins} AS y_bin"]
    if any(hues):
        cases = (
            f"WHEN {i} THEN string({quoted(hue)})" for i, hue in enumerate(hues) if hue
        )
        binned_df = add_columns(binned_df, _label=f"CASE _panel {' '.join(cases)} END")
        group_keys.append("_label")
        select_exprs += [f"{panel_lookup_expr(hues)} AS hue", "_label AS label"]
    if shade:
        agg_exprs[f"mean_{shade}"] = f"avg({as_number(shade)})"
    counts_df = aggregate(binned_df, group_keys, **agg_exprs).filter("n > 0")
    return counts_df.selectExpr(*select_exprs, *map(quoted, agg_exprs))


def _assign_grid_cells(
    df: DataFrame, x_columns: Sequence[str], y_columns: Sequence[str], bins: int
) -> DataFrame:
    """Explode rows by ``_panel`` and assign a ``_cell`` index. Each column is binned only once."""
    bounds = compute_column_bounds(df, sorted({*x_columns, *y_columns}))
    bin_indices = array(
        f"int({bin_index(as_number(name), number(low), number(high), bins)})"
        for name, (low, high) in bounds.items()
    )
    positions = {name: str(i) for i, name in enumerate(bounds)}
    x_bin, y_bin = (
        f"_bins[{array(map(positions.get, axis))}[_panel]]"
        for axis in (x_columns, y_columns)
    )
    exploded_df = add_columns(
        add_columns(df, _bins=bin_indices),
        _panel=f"explode(sequence(0, {len(x_columns) - 1}))",
    )
    return add_columns(exploded_df, _cell=f"{x_bin} * {bins} + {y_bin}")


def pair_plot(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute ``grid_counts`` for every column pair in name order; x = y gives a histogram."""
    names = sorted(columns)
    return grid_counts(
        df, [ScatterPanel(x, y) for x in names for y in names if x <= y], bins
    )
