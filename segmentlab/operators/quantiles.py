"""Exact and approximate quantiles per group, for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task. Here a KLL sketch
first brackets each quantile between two values. Values outside the brackets are then rounded up
to the next bracket. This preserves the rank of every value inside, so ``percentile`` gives the same
result from a small fraction of the distinct values. The rows are scanned but never shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from segmentlab.functions.sql import aggregate, array, add_columns, number, quoted, text
from segmentlab.operators.columns import as_number, select_group_values
from segmentlab.operators.groups import GroupStats
from segmentlab.operators.skew import aggregate_in_two_stages

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}

# A sketch is exact for up to this many values. Beyond that, its rank error is typically
# around 0.01%.
SKETCH_SIZE = 8_192

# A bracket extends MARGIN / STEPS in normalised rank on either side of its quantile, and is
# narrowed until it contains at most MAX_BRACKET_VALUES values.
STEPS = 1_000
MARGIN = 2
MAX_BRACKET_VALUES = 1_000_000

_SUMMARY = ("n", "min", "max")


def summarise_values(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    approximate: bool = False,
) -> DataFrame:
    """Compute ``n``, ``min``, ``max`` and the named quantiles for each group that has values.

    By default quantiles are exact, interpolated linearly between neighbours, and ``df`` is read
    at least twice. If ``approximate``, it is read once, and each quantile is a value from the group
    with a rank error well below 0.1%.
    """
    values = select_group_values(df, column, by)
    probabilities = list(quantiles.values())
    summary_df = (
        _compute_approx_quantiles(values, by, probabilities)
        if approximate
        else _compute_exact_quantiles(values, by, probabilities)
    )
    quantile_exprs = [
        f"points[{i}] AS {quoted(name)}" for i, name in enumerate(quantiles)
    ]
    return summary_df.selectExpr(*map(quoted, by), *_SUMMARY, *quantile_exprs)


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    approximate: bool = False,
    bands: int = 1,
) -> DataFrame:
    """Run ``summarise_values`` on several columns in shared scans, keyed by ``column_name``.

    Columns are assigned round-robin to ``bands`` that are scanned in parallel. A stored columnar
    table is then read by more tasks, each with fewer sketches, without extra reads of any column.
    Any other ``df`` would be recomputed for each band.
    """

    def unpivot_band(band_index: int) -> DataFrame:
        band_values = array(map(as_number, columns[band_index::bands]))
        exploded_df = df.selectExpr(f"posexplode({band_values}) AS (turn, value)")
        return exploded_df.selectExpr(f"{band_index} + turn * {bands} AS pos", "value")

    values = reduce(
        DataFrame.union,
        map(unpivot_band, range(1, min(bands, len(columns)))),
        unpivot_band(0),
    )
    summary_df = summarise_values(values, "value", ["pos"], quantiles, approximate)
    return summary_df.selectExpr(
        f"{array(map(text, columns))}[pos] AS column_name", "*"
    ).drop("pos")


def _sketch_aggregates(value: str) -> tuple[str, str]:
    return f"kll_sketch_agg_double({value}, {SKETCH_SIZE})", "kll_merge_agg_double"


def _sketch_quantiles_sql(sketch: str, probabilities: Iterable[float]) -> str:
    """Return SQL for the quantiles of a sketch column as an array, or null if it is empty."""
    quantiles_expr = (
        f"kll_sketch_get_quantile_double({sketch}, {array(map(number, probabilities))})"
    )
    return f"if(kll_sketch_get_n_double({sketch}) > 0, {quantiles_expr}, NULL)"


def _compute_approx_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: list[float]
) -> DataFrame:
    summary_df = aggregate_in_two_stages(
        values,
        by,
        n=("count(*)", "sum"),
        min=("min(value)", "min"),
        max=("max(value)", "max"),
        points=_sketch_aggregates("value"),
    )
    return add_columns(
        summary_df.filter("n > 0"),
        points=_sketch_quantiles_sql("points", probabilities),
    )


def _compute_exact_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: list[float]
) -> DataFrame:
    brackets = _initialise_brackets(values, by, probabilities)
    shrink_factor = 2 * (MARGIN + 1) / STEPS
    bracket_size = (brackets.largest("n") or 0) * shrink_factor
    while bracket_size > MAX_BRACKET_VALUES:
        brackets = _narrow_brackets(values, brackets, probabilities)
        bracket_size *= shrink_factor

    clamp_exprs = [
        f"if(value <= high{i}, greatest(value, low{i}), NULL)"
        for i in range(len(probabilities))
    ]
    snapped_df = add_columns(
        brackets.attach(values), snapped=f"least({', '.join(clamp_exprs)}, max)"
    )
    counts_df = aggregate(
        snapped_df,
        [*by, "snapped"],
        copies="count(*)",
        moved="count_if(value < snapped)",
    )
    quantiles_expr = f"percentile(snapped, {array(map(number, probabilities))}, copies)"
    # The sketch is randomised, so fail in the very unlikely case that a bracket misses its quantile.
    brackets_valid = " AND ".join(
        _bracket_contains_rank(i, probability)
        for i, probability in enumerate(probabilities)
    )
    checked_expr = f"if({brackets_valid}, {quantiles_expr}, raise_error('a quantile fell outside its bracket'))"
    return aggregate(brackets.attach(counts_df), [*by, *_SUMMARY], points=checked_expr)


def _bracket_contains_rank(i: int, probability: float) -> str:
    """Return aggregate SQL checking that bracket ``i`` contains both neighbours of its quantile."""
    rank = f"{number(probability)} * (n - 1)"
    count_below = (
        f"sum(if(snapped < low{i}, copies, 0) + if(snapped = low{i}, moved, 0))"
    )
    return f"{count_below} <= floor({rank}) AND sum(if(snapped <= high{i}, copies, 0)) > ceil({rank})"


def _initialise_brackets(
    values: DataFrame, by: Sequence[str], probabilities: list[float]
) -> GroupStats:
    """Return the group summary with bounds ``low<i>`` and ``high<i>`` around each quantile.

    In a small group a step covers too few ranks, so its brackets span all of its values.
    """
    rank_margin = MARGIN / STEPS
    endpoints = [
        endpoint
        for p in probabilities
        for endpoint in (max(p - rank_margin, 0), min(p + rank_margin, 1))
    ]
    bounds = {}
    for i in range(len(probabilities)):
        for name, j, fallback in (
            (f"low{i}", 2 * i, "min"),
            (f"high{i}", 2 * i + 1, "max"),
        ):
            sketch_bound = f"if(n > {2 * STEPS}, points[{j}], {fallback})"
            bounds[name] = sketch_bound if 0 < endpoints[j] < 1 else fallback
    return GroupStats(
        add_columns(_compute_approx_quantiles(values, by, endpoints), **bounds).drop(
            "points"
        ),
        by,
    )


def _narrow_brackets(
    values: DataFrame, brackets: GroupStats, probabilities: list[float]
) -> GroupStats:
    """Sketch the values inside each bracket and tighten its bounds around the target ranks."""
    agg_exprs, step_exprs, bounds = {}, {}, {}
    for i, probability in enumerate(probabilities):
        inner_value = f"if(value > low{i} AND value < high{i}, value, NULL)"
        agg_exprs[f"before{i}"] = f"count_if(value <= low{i})", "sum"
        agg_exprs[f"inside{i}"] = f"count({inner_value})", "sum"
        agg_exprs[f"steps{i}"] = _sketch_aggregates(inner_value)
        step_exprs[f"steps{i}"] = _sketch_quantiles_sql(
            f"steps{i}", (step / STEPS for step in range(STEPS + 1))
        )
        rank = f"{number(probability)} * (n - 1)"
        steps_per_rank = f"try_divide({STEPS}, inside{i})"
        lower_index = f"least(floor((floor({rank}) - before{i}) * {steps_per_rank}) - {MARGIN}, {STEPS})"
        upper_index = f"greatest(ceil((ceil({rank}) + 1 - before{i}) * {steps_per_rank}) + {MARGIN}, 0)"
        bounds[f"low{i}"] = (
            f"coalesce(get(steps{i}, try_cast({lower_index} AS int)), low{i})"
        )
        bounds[f"high{i}"] = (
            f"coalesce(get(steps{i}, try_cast({upper_index} AS int)), high{i})"
        )
    sketches_df = aggregate_in_two_stages(
        brackets.attach(values), brackets.by, **agg_exprs
    )
    narrowed_df = add_columns(
        brackets.attach(add_columns(sketches_df, **step_exprs)), **bounds
    )
    return GroupStats(narrowed_df.drop(*agg_exprs), brackets.by)
