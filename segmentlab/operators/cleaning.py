"""Drop unneeded columns and duplicate or incomplete rows. Null and NaN both count as missing."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns, quoted
from segmentlab.operators.columns import (
    columns_matching,
    drop_columns,
    require_columns,
    nan_to_null_expressions,
)
from segmentlab.operators.groups import create_local_table
from segmentlab.operators.profiling import count_missing
from segmentlab.sources.storage import materialize

log = logging.getLogger(__name__)

MaterialiseFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CleaningRules:
    """Column-level cleaning rules for ``clean_table``.

    Attributes:
        key: entity key column. It is retained but not compared during deduplication.
        id_pattern: regular expression; columns whose name contains a match are dropped.
        drop: additional columns to drop.
        fill_zero: columns whose missing values are filled with zero.
        protected: columns exempt from the ``max_null_share`` threshold.
        max_null_share: other columns are dropped if their missing fraction exceeds this value.
    """

    key: str
    id_pattern: str
    drop: Sequence[str] = ()
    fill_zero: Sequence[str] = ()
    protected: Sequence[str] = ()
    max_null_share: float = 0.05

    def id_columns(self, df: DataFrame) -> list[str]:
        """Return the columns that match ``id_pattern``, excluding the key."""
        return [
            name for name in columns_matching(df, self.id_pattern) if name != self.key
        ]


@dataclass(frozen=True)
class Gaps:
    """A table's row count and missing-value counts for selected columns."""

    n_rows: int
    missing: Mapping[str, int]

    @classmethod
    def count(cls, df: DataFrame, columns: Sequence[str]) -> "Gaps":
        """Count rows and missing values in a single scan."""
        return cls._of(columns, df.agg(*cls._counts(df, columns)).first())

    @classmethod
    def count_while_holding(
        cls, df: DataFrame, columns: Sequence[str], hold: MaterialiseFn
    ) -> tuple["Gaps", DataFrame]:
        """Materialize ``df``, collecting the counts as observed metrics to avoid an extra scan."""
        observation = Observation()
        materialized_df = hold(df.observe(observation, *cls._counts(df, columns)))
        return (
            cls._of(
                columns, [observation.get[f"n{i}"] for i in range(len(columns) + 1)]
            ),
            materialized_df,
        )

    @staticmethod
    def _counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
        exprs = ["1", *map(nan_to_null_expressions(df).get, columns)]
        return [F.expr(f"count({expr}) AS n{i}") for i, expr in enumerate(exprs)]

    @classmethod
    def _of(cls, columns: Sequence[str], counts: Sequence[int]) -> "Gaps":
        n_rows, *non_null_counts = counts
        return cls(
            n_rows, {name: n_rows - n for name, n in zip(columns, non_null_counts)}
        )

    def share(self, column: str) -> float | None:
        """Return the column's fraction of missing values, or None if there are no rows."""
        return self.missing[column] / self.n_rows if self.n_rows else None

    def sparse_columns(self, max_null_share: float) -> list[str]:
        """Return the columns whose missing fraction is strictly above ``max_null_share``."""
        return [
            name for name in self.missing if (self.share(name) or 0) > max_null_share
        ]


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with zero cast to the column's type ('0' for strings)."""
    require_columns(df, columns)
    exprs = nan_to_null_expressions(df)
    dtypes = dict(df.dtypes)
    fill_exprs = {
        name: f"coalesce({exprs[name]}, CAST(0 AS {dtypes[name]}))" for name in columns
    }
    return add_columns(df, **fill_exprs)


def merge_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows on all columns except ``key``, keeping the smallest key."""
    dedup_columns = [quoted(name) for name in df.columns if name != key]
    deduplicated_df = aggregate(df, dedup_columns, **{key: f"min({quoted(key)})"})
    return deduplicated_df.selectExpr(*map(quoted, df.columns))


def clean_columns(
    df: DataFrame, rules: CleaningRules, hold: MaterialiseFn | None = materialize
) -> DataFrame:
    """Drop ID and listed columns, zero-fill the configured columns, then drop sparse columns.

    Missing-value counts are needed before downstream steps can run, so they are collected while
    ``hold`` materializes the pruned table. Pass None if ``df`` is already materialized.
    """
    filled_df = fill_zero(
        drop_columns(df, [*rules.id_columns(df), *rules.drop]), rules.fill_zero
    )
    exempt_columns = {rules.key, *rules.fill_zero, *rules.protected}
    columns_to_check = [
        name for name in filled_df.columns if name not in exempt_columns
    ]
    if hold:
        null_stats, filled_df = Gaps.count_while_holding(
            filled_df, columns_to_check, hold
        )
    else:
        null_stats = Gaps.count(filled_df, columns_to_check)
    sparse_columns = null_stats.sparse_columns(rules.max_null_share)
    log.info("before cleaning: %d rows, %d columns", null_stats.n_rows, len(df.columns))
    log.info("dropped as sparse: %s", ", ".join(sparse_columns))
    return drop_columns(filled_df, sparse_columns)


def clean_table(
    df: DataFrame, rules: CleaningRules, hold: MaterialiseFn | None = materialize
) -> DataFrame:
    """Apply ``clean_columns``, drop rows with missing values, then deduplicate."""
    return merge_duplicates(clean_columns(df, rules, hold).dropna(), rules.key)


def explain_columns(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Report each column's missing fraction after filling and how ``clean_columns`` handles it."""
    null_stats = Gaps.count(fill_zero(df, rules.fill_zero), df.columns)
    outcomes = {
        "key": [rules.key],
        "id": rules.id_columns(df),
        "listed": rules.drop,
        "filled": rules.fill_zero,
        "sparse": set(null_stats.sparse_columns(rules.max_null_share))
        - set(rules.protected),
        "kept": df.columns,
    }
    rows = [
        (
            name,
            null_stats.share(name),
            next(label for label in outcomes if name in outcomes[label]),
        )
        for name in df.columns
    ]
    schema = "column_name string, null_share double, outcome string"
    return create_local_table(df.sparkSession, rows, schema)


def filter_by_completeness(
    df: DataFrame, column_share: float, row_share: float
) -> tuple[DataFrame, DataFrame]:
    """Keep the rows, then the columns, with at least the given fraction of non-missing values.

    Both thresholds are computed from the original shape and rounded half to even. Returns the
    filtered table and a report with one row per original column.
    """
    n_columns = len(df.columns)
    min_per_row = round(n_columns * row_share)
    row_filter = f"{count_missing(df)} <= {n_columns - min_per_row}"
    count_exprs = {
        f"n{i}": f"count({expr})"
        for i, expr in enumerate(nan_to_null_expressions(df).values())
    }
    group_counts = aggregate(
        add_columns(df, _kept=row_filter), ["_kept"], n="count(*)", **count_exprs
    ).collect()

    min_per_column = round(sum(row["n"] for row in group_counts) * column_share)
    rows_kept, *non_null_counts = next(
        (row[1:] for row in group_counts if row["_kept"]), [0] * (n_columns + 1)
    )
    report_df = create_local_table(
        df.sparkSession,
        [
            (name, n, min_per_column, n >= min_per_column, rows_kept)
            for name, n in zip(df.columns, non_null_counts)
        ],
        "column_name string, non_null bigint, required bigint, kept boolean, rows_kept bigint",
    )
    sparse_columns = [
        name for name, n in zip(df.columns, non_null_counts) if n < min_per_column
    ]
    return drop_columns(df.dropna(thresh=min_per_row), sparse_columns), report_df
