"""Pearson correlations over pairwise-complete rows.

Correlations are derived from a table of moments per pair: the count ``n``, the means ``mean_x``
and ``mean_y``, and the centred sums ``sxx``, ``syy`` and ``sxy``. Moments can be merged across
partitions or streaming batches. A constant column has a centred sum of exactly 0, so its r is null
rather than an error or rounding noise.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, array, add_columns, quoted, text
from segmentlab.operators.columns import as_number
from segmentlab.operators.groups import append_null_row

MOMENTS_SCHEMA = (
    "n bigint, mean_x double, mean_y double, sxx double, syy double, sxy double"
)

PEARSON_R_SQL = (
    "if(sxx > 0 AND syy > 0, least(greatest(sxy / sxx * sqrt(sxx / syy), -1), 1), NULL)"
)

# A centred sum below this fraction of the raw sum is unreliable due to catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4


def pair_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the moments of each column pair, named in ``x`` and ``y``, per ``by`` group.

    Without ``by``, every pair gets a row. With it, groups with no complete rows are omitted.
    """
    stack_args = [
        f"{i}, {as_number(x)}, {as_number(y)}" for i, (x, y) in enumerate(pairs)
    ]
    stack_expr = f"stack({len(pairs)}, {', '.join(stack_args)}) AS (pair, x, y)"
    points_df = df.selectExpr(*map(quoted, by), stack_expr).dropna()
    if not by:
        points_df = points_df.union(append_null_row(df.limit(0)).selectExpr(stack_expr))
    moments_df = aggregate(
        points_df,
        [*by, "pair"],
        n="count(x)",
        mean_x="if(min(x) = max(x), min(x), avg(x))",
        mean_y="if(min(y) = max(y), min(y), avg(y))",
        sxx="if(min(x) < max(x), var_pop(x) * count(x), 0)",
        syy="if(min(y) < max(y), var_pop(y) * count(x), 0)",
        sxy="if(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y) * count(x), 0)",
    )
    x_names, y_names = (array(map(text, names)) for names in zip(*pairs))
    return add_columns(moments_df, x=f"{x_names}[pair]", y=f"{y_names}[pair]").drop(
        "pair"
    )


def merge_moments(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments from disjoint subsets of the data into one row per ``by`` group."""
    window = f"OVER (PARTITION BY {', '.join(map(quoted, by))})"

    def pooled_mean_expr(mean: str) -> str:
        weighted_mean = f"try_divide(sum(n * {mean}) {window}, sum(n) {window})"
        return f"least(greatest({weighted_mean}, min({mean}) {window}), max({mean}) {window})"

    return aggregate(
        add_columns(
            partials_df,
            all_x=pooled_mean_expr("mean_x"),
            all_y=pooled_mean_expr("mean_y"),
        ),
        by,
        n="sum(n)",
        mean_x="min(all_x)",
        mean_y="min(all_y)",
        sxx="sum(sxx + n * (mean_x - all_x) * (mean_x - all_x))",
        syy="sum(syy + n * (mean_y - all_y) * (mean_y - all_y))",
        sxy="sum(sxy + n * (mean_x - all_x) * (mean_y - all_y))",
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered column pair (``column_a``, ``column_b``).

    Each task reduces its rows to one set of moments per pair using matrix products, so a wide
    table needs one scan and a shuffle whose size does not grow with the row count.
    """
    numeric_df = df.selectExpr(
        *(f"{as_number(name)} AS c{i}" for i, name in enumerate(columns))
    )
    schema = f"x string, y string, {MOMENTS_SCHEMA}"
    partials_df = append_null_row(numeric_df).mapInArrow(
        partial(_partition_moments, list(columns)), schema
    )
    ordered_pairs = "array_distinct(array(struct(x, y), struct(y AS x, x AS y)))"
    return merge_moments(partials_df, ["x", "y"]).selectExpr(
        f"inline({ordered_pairs}) AS (column_a, column_b)", "n", f"{PEARSON_R_SQL} AS r"
    )


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank features by absolute correlation with the target, in descending order.

    Ties at nine decimal places are broken by name, and undefined correlations rank last.
    """
    moments_df = pair_moments(df, [(feature, target) for feature in features])
    correlations_df = moments_df.selectExpr(
        "x AS feature", "n", f"abs({PEARSON_R_SQL}) AS abs_r"
    )
    entry = F.expr(
        "struct(coalesce(-round(abs_r, 9), 1) AS weakness, feature, n, abs_r)"
    )
    ranking_df = correlations_df.agg(
        F.sort_array(F.collect_list(entry)).alias("ranking")
    )
    return ranking_df.select(F.posexplode("ranking")).selectExpr(
        "col.feature", "col.n", "col.abs_r", "pos + 1 AS position"
    )


def _partition_moments(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of moments per unordered column pair."""
    blocks = (
        batch.to_tensor(null_to_nan=True).to_numpy()
        for batch in batches
        if batch.num_rows
    )
    initial = np.zeros((4, len(columns), len(columns)))
    n, mean, squares, products = reduce(
        _merge_block_moments, map(_block_moments, blocks), initial
    )
    x, y = np.triu_indices(len(columns))
    names, is_empty = pa.array(columns), n[x, y] == 0
    yield pa.record_batch(
        {
            "x": names.take(x),
            "y": names.take(y),
            "n": n[x, y].astype(np.int64),
            "mean_x": pa.array(mean[x, y], mask=is_empty),
            "mean_y": pa.array(mean[y, x], mask=is_empty),
            "sxx": squares[x, y],
            "syy": squares[y, x],
            "sxy": products[x, y],
        }
    )


def _block_moments(block: np.ndarray) -> np.ndarray:
    """Compute pairwise counts, means, and centred sums of squares and cross products.

    Entry [i, j] describes column i over the rows where column j is also non-missing.
    """
    is_valid = ~np.isnan(block)
    origin = np.nan_to_num(block[is_valid.argmax(axis=0), np.arange(block.shape[1])])
    shifted = np.where(is_valid, block - origin, 0)
    weights = is_valid.astype(float)
    n = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = (shifted**2).T @ weights
    offset = sums / np.maximum(n, 1)
    mean = origin[:, None] + offset
    squares = raw_squares - sums * offset
    products = shifted.T @ shifted - sums * offset.T

    for i, j in np.argwhere(squares < CANCELLATION_THRESHOLD * raw_squares):
        both_valid = is_valid[:, i] & is_valid[:, j]
        pair = np.stack([block[both_valid, i], block[both_valid, j]])
        pair_means = pair[:, :1] + (pair - pair[:, :1]).mean(axis=1, keepdims=True)
        x, y = pair - pair_means
        mean[i, j], squares[i, j] = pair_means[0, 0], x @ x
        products[i, j] = products[j, i] = x @ y
    np.fill_diagonal(products, squares.diagonal())
    return np.stack([n, mean, squares, products])


def _merge_block_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two blocks (Chan, Golub and LeVeque, 1979)."""
    (n1, mean1, squares1, products1), (n2, mean2, squares2, products2) = first, second
    weight = n2 / np.maximum(n1 + n2, 1)
    delta = mean2 - mean1
    return np.stack(
        [
            n1 + n2,
            mean1 + delta * weight,
            squares1 + squares2 + delta * delta * n1 * weight,
            products1 + products2 + delta * delta.T * n1 * weight,
        ]
    )
