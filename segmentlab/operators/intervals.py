"""Group means with 95% confidence intervals."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from segmentlab.functions.sql import aggregate, add_columns, quoted
from segmentlab.operators.columns import select_group_values
from segmentlab.operators.groups import GroupStats
from segmentlab.operators.ordering import with_exclusive_prefix_sum
from segmentlab.operators.significance import group_moments
from segmentlab.operators.splitting import SEED

Z_SCORE_95 = 1.96
BLOCK_ROWS = 2_000
SHELF_BLOCKS = 1_000
DRAWS_PER_BATCH = 1 << 17


def normal_intervals(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's ``n``, ``mean``, sample ``std`` and normal CI for the mean."""
    margin_expr = f"{Z_SCORE_95}D * std / sqrt(n)"
    stats = add_columns(
        group_moments(df, column, by), std="sqrt(try_divide(variance * n, n - 1))"
    )
    return stats.selectExpr(
        *map(quoted, by),
        "n",
        "mean",
        "std",
        f"mean - {margin_expr} AS ci_low",
        f"mean + {margin_expr} AS ci_high",
    )


def bootstrap_intervals(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    resamples: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and percentile bootstrap CI for the mean.

    Each group is hash-partitioned into blocks of about BLOCK_ROWS rows, and tasks process one
    block at a time. Each resample's n draws are randomly allocated to blocks, weighted by block
    size, and each block samples its own rows with replacement. This is equivalent to drawing
    n rows from the whole group. Block assignment and sampling depend only on the values and
    the seed, not on the input partitioning.
    """
    values = select_group_values(df, column, by)
    summary = aggregate(
        values, by, n="count(*)", mean="avg(value)", low="min(value)", high="max(value)"
    )
    group_stats = GroupStats(summary, by)
    partial_sums = _resample(values, group_stats, resamples, seed).selectExpr(
        *map(quoted, by), "posexplode(arrays_zip(totals, draws)) AS (resample, part)"
    )
    mean_expr = "try_divide(sum(part.totals), sum(part.draws))"
    resample_means = aggregate(partial_sums, [*by, "resample"], resampled=mean_expr)
    ci_bounds = aggregate(
        resample_means, by, ends="percentile(resampled, array(0.025D, 0.975D))"
    )
    return group_stats.attach(ci_bounds).selectExpr(
        *map(quoted, by),
        "n",
        "mean",
        "least(greatest(ends[0], low), high) AS ci_low",
        "least(greatest(ends[1], low), high) AS ci_high",
    )


def draws_before(row: int, n: int, resamples: int, seed: Sequence[int]) -> np.ndarray:
    """For each resample of n rows, count the draws whose row index is less than ``row``.

    Repeatedly bisects the row range, splitting its draws between the two halves with a binomial
    sample seeded by the range bounds. This lets all blocks compute consistent counts without
    coordination.
    """
    low, high = 0, n
    prefix_draws = np.zeros(resamples, np.int64)
    range_draws = np.full(resamples, n)
    while low < row < high:
        mid = (low + high) // 2
        rng = np.random.default_rng([*seed, low, high, 0])
        left_draws = rng.binomial(range_draws, (mid - low) / (high - low))
        if row < mid:
            high, range_draws = mid, left_draws
        else:
            low = mid
            prefix_draws = prefix_draws + left_draws
            range_draws = range_draws - left_draws
    return prefix_draws if row == low else prefix_draws + range_draws


def _resample(
    values: DataFrame, group_stats: GroupStats, resamples: int, seed: int
) -> DataFrame:
    """Return one row per block with per-resample sums (``totals``) and counts (``draws``)."""
    by = group_stats.by
    value_counts = group_stats.attach(
        aggregate(values, [*by, "value"], copies="count(*)")
    )
    bucketed = add_columns(
        value_counts, _block=f"pmod(xxhash64(value), ceil(n / {BLOCK_ROWS}))"
    )
    block_values = aggregate(
        add_columns(bucketed, _shelf=f"_block div {SHELF_BLOCKS}"),
        [*by, "n", "_shelf", "_block"],
        _size="sum(copies)",
        _values="sort_array(collect_list(struct(value, copies)))",
    )
    blocks = add_columns(
        with_exclusive_prefix_sum(
            block_values, "_size", "_shelf", ["_block"], "_first", by
        ),
        _group=f"shiftrightunsigned(xxhash64({', '.join([*map(quoted, by), 'n'])}), 1)",
    )

    def resample_block(block: pa.Table) -> pa.Table:
        group_id, n, start, size = (
            block[c][0].as_py() for c in ("_group", "n", "_first", "_size")
        )
        distinct_values, frequencies = map(
            np.asarray, block["_values"][0].values.flatten()
        )
        count_draws_before = partial(
            draws_before, n=n, resamples=resamples, seed=(seed, group_id)
        )
        draws = count_draws_before(start + size) - count_draws_before(start)
        rng = np.random.default_rng([seed, group_id, start, start + size, 1])
        totals = _sum_of_draws(distinct_values, frequencies, draws, rng)
        group_keys = {name: block[name][:1] for name in by}
        return pa.table({**group_keys, "totals": [totals], "draws": [draws]})

    result_fields = StructType.fromDDL("totals array<double>, draws array<bigint>")
    schema = StructType([*(values.schema[name] for name in by), *result_fields])
    # Blocks are small but CPU-intensive, so set the partition count to prevent AQE coalescing.
    num_partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = blocks.repartition(num_partitions, *by, "_block").groupBy(*by, "_block")
    return grouped.applyInArrow(resample_block, schema)


def _sum_of_draws(
    values: np.ndarray, copies: np.ndarray, draws: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each count in ``draws``, return the sum of that many values sampled with replacement."""
    size = copies.sum()
    if size > 4 * BLOCK_ROWS:
        # With many duplicates, sample a count per distinct value instead of individual rows.
        return rng.multinomial(draws, copies / size) @ values
    population = np.repeat(values, copies)
    batch_sums = []
    for counts in np.array_split(draws, 1 + draws.sum() // DRAWS_PER_BATCH):
        samples = np.append(population[rng.integers(size, size=counts.sum())], 0)
        batch_sums.append(
            np.add.reduceat(samples, counts.cumsum() - counts) * (counts > 0)
        )
    return np.concatenate(batch_sums)
