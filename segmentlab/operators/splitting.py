"""Deterministic train, validation and test splits.

All splits share one DataFrame and are identified by a ``split`` column. Rows are assigned by a
seeded hash, so unlike ``randomSplit`` the result is stable across repartitioning and task retries.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns, number, quoted

SEED = 77
SPLITS = ("train", "validate", "test")

# The test split is taken first; the validation fraction applies to the remaining rows.
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.3

BUCKET_BITS = 12
MAX_SORTED_ROWS = 20_000


def filter_splits(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named splits."""
    return df.filter(F.col("split").isin(*names))


def get_split_conditions(names: Sequence[str]) -> dict[str, Column]:
    """Return the filter condition for each named split."""
    return {name: F.col("split") == name for name in names}


def sample_sizes(df: DataFrame) -> dict[str, int]:
    """Count the rows in each of the three splits."""
    return dict.fromkeys(SPLITS, 0) | dict(df.groupBy("split").count().collect())


def store_and_count_splits(
    df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> tuple[dict[str, int], DataFrame]:
    """Store ``df`` and collect its ``sample_sizes`` in the same pass."""
    observation = Observation()
    counts = [
        F.count_if(cond).alias(name)
        for name, cond in get_split_conditions(SPLITS).items()
    ]
    stored_df = store(df.observe(observation, *counts))
    return {name: observation.get[name] for name in SPLITS}, stored_df


def key_hash_sql(key: str, seed: int = SEED) -> str:
    """Build SQL for a hash below 2**32: the first eight hex digits of the MD5 of '<seed>:<key>'."""
    return f"bigint(conv(substr(md5(concat('{seed}:', string({quoted(key)}))), 1, 8), 16, 10))"


def split_by_key(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add a ``split`` column based on each row's ``key_hash_sql`` hash.

    Split sizes are approximate, but rows with the same key share a split, assignments are stable
    when rows are added, and any engine with MD5 can reproduce them.
    """
    hashed_df = add_columns(df, _draw=f"{key_hash_sql(key, seed)} / {1 << 32}")
    holdout_fraction = test_fraction + validation_fraction * (1 - test_fraction)
    split = f"""CASE WHEN _draw < {number(test_fraction)} THEN 'test'
                     WHEN _draw < {number(holdout_fraction)} THEN 'validate' ELSE 'train' END"""
    return add_columns(hashed_df, split=split).drop("_draw")


def split_exactly(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add a ``split`` column with exact test and validation sizes, rounded up.

    ``keys`` must uniquely identify a row. Splits are contiguous ranges in key hash order. Only the
    two boundary rows are looked up, so the full table is scanned a few times but never sorted or
    shuffled.
    """
    key_sql = ", ".join(map(quoted, keys))
    hashed_df = add_columns(
        df, _draw=f"shiftrightunsigned(xxhash64({seed}, {key_sql}), 1)"
    )
    sort_cols = ["_draw", *keys]
    shift = 63 - BUCKET_BITS
    buckets = _count_buckets(hashed_df, shift)
    n_rows = sum(size for _, size in buckets)
    n_test = math.ceil(n_rows * Fraction(str(test_fraction)))
    n_val = math.ceil((n_rows - n_test) * Fraction(str(validation_fraction)))
    split = (
        F.when(
            _first_n_condition(n_test, hashed_df.select(sort_cols), buckets, shift),
            "test",
        )
        .when(
            _first_n_condition(
                n_test + n_val, hashed_df.select(sort_cols), buckets, shift
            ),
            "validate",
        )
        .otherwise("train")
    )
    return hashed_df.withColumn("split", split).drop("_draw")


def _count_buckets(hashed_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Return (hash prefix, row count) pairs in ascending prefix order."""
    prefixes_df = hashed_df.selectExpr(f"shiftright(_draw, {shift}) AS prefix")
    return sorted(aggregate(prefixes_df, ["prefix"], size="count(*)").collect())


def _first_n_condition(
    n: int, df: DataFrame, buckets: list[tuple[int, int]], shift: int
) -> Column:
    """Return a condition matching the first ``n`` rows of ``df``, ordered by all columns."""
    if n == 0:
        return F.lit(False)
    for prefix, size in buckets:
        if n <= size:
            break
        n -= size
    bucket_df = df.filter(f"shiftright(_draw, {shift}) = {prefix}")
    if size > MAX_SORTED_ROWS:
        if shift == 0:
            raise ValueError(
                f"{size} rows share one key, but the keys must identify a row"
            )
        next_shift = max(shift - BUCKET_BITS, 0)
        return _first_n_condition(
            n, bucket_df, _count_buckets(bucket_df, next_shift), next_shift
        )
    boundary_row = bucket_df.orderBy(*df.columns).offset(n - 1).first()
    upper_bound = [
        F.lit(boundary_row[name]).cast(dtype).alias(name) for name, dtype in df.dtypes
    ]
    return F.struct(*df.columns) <= F.struct(*upper_bound)
