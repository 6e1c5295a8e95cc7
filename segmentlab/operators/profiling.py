"""Data profiling: table shape, missing values and per-column summary statistics.

Null and NaN both count as missing. Every requested column gets a row, even if it has no values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from segmentlab.functions.sql import aggregate, array, add_columns, number, quoted, text
from segmentlab.operators.columns import (
    as_number,
    columns_of_type,
    nan_to_null_expressions,
)
from segmentlab.operators.groups import (
    GroupStats,
    create_local_table,
    fill_missing_keys,
)
from segmentlab.operators.quantiles import summarise_columns
from segmentlab.operators.skew import aggregate_in_two_stages

# 2**15 registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

# For a stored table with a few dozen columns, each task then reads only a few of them.
WIDE_TABLE_BANDS = 8

_FIVE_NUMBER_SUMMARY = ("min", "q1", "median", "q3", "max")


def table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for the table, or for each ``by`` group."""
    counts_df = aggregate(df, by, n_rows="count(*)")
    return counts_df.selectExpr("*", f"{len(df.columns) - len(by)} AS n_columns")


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the table shape."""
    counts = array(f"count({expr})" for expr in nan_to_null_expressions(df).values())
    totals_df = aggregate(df, [], counts=counts, n_rows="count(*)")
    return totals_df.selectExpr(
        "posexplode(counts) AS (position, non_null)", "n_rows"
    ).selectExpr(
        "position",
        f"{array(map(text, df.columns))}[position] AS column_name",
        f"{array(text(dtype) for _, dtype in df.dtypes)}[position] AS data_type",
        "non_null",
        "n_rows",
        f"{len(df.columns)} AS n_columns",
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Count the missing values in each column. ``percent_missing`` is a fraction from 0 to 1."""
    return column_info(df).selectExpr(
        "column_name",
        "n_rows - non_null AS n_missing",
        "try_divide(n_rows - non_null, n_rows) AS percent_missing",
    )


def count_missing(df: DataFrame) -> str:
    """Return SQL for the number of missing values in a row of ``df``."""
    return " + ".join(
        f"int({expr} IS NULL)" for expr in nan_to_null_expressions(df).values()
    )


def missing_by_row(df: DataFrame) -> DataFrame:
    """Count rows by number of missing values. ``percent_missing`` is a fraction from 0 to 1."""
    missing_df = df.selectExpr(f"{count_missing(df)} AS n_missing")
    counts_df = aggregate(missing_df, ["n_missing"], n_rows="count(*)")
    fraction_expr = f"n_missing / {len(df.columns)} AS percent_missing"
    return counts_df.selectExpr("n_missing", fraction_expr, "n_rows").orderBy(
        "n_missing"
    )


def column_quartiles(
    df: DataFrame, columns: Sequence[str], approximate: bool = False, bands: int = 1
) -> DataFrame:
    """Compute the count, min, max and quartiles of numeric columns with ``summarise_columns``."""
    summary_df = summarise_columns(df, columns, approximate=approximate, bands=bands)
    quartiles_df = summary_df.select("column_name", "n", *_FIVE_NUMBER_SUMMARY)
    return fill_missing_keys(quartiles_df, "column_name", columns, zero=["n"])


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    approximate: bool = False,
    bands: int = 1,
) -> DataFrame:
    """Return ``column_quartiles`` plus the mean and sample standard deviation."""
    columns = columns or columns_of_type(df)
    summary_df = column_quartiles(df, columns, approximate, bands)
    quartiles_df = GroupStats(summary_df, ["column_name"]).table

    def build_moments_sql(name: str, median: float | None) -> str:
        # Centre on the median to preserve precision for large values with a small variance.
        expr = as_number(name)
        return (
            f"struct({text(name)}, avg({expr}), stddev_samp({expr} - {number(median)}))"
        )

    # Aggregating per column avoids the explode to one row per value that the quartiles need.
    struct_array = array(
        build_moments_sql(row.column_name, row.median) for row in quartiles_df.collect()
    )
    moments_df = aggregate(df, [], all=struct_array).selectExpr(
        "inline(all) AS (column_name, mean, std)"
    )
    stats_df = quartiles_df.join(moments_df, "column_name")
    return stats_df.select("column_name", "n", "mean", "std", *_FIVE_NUMBER_SUMMARY)


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, distinct count and mode (smallest if tied) of string columns."""
    columns = columns or columns_of_type(df, StringType)
    values_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    ).dropna()
    summary_df = aggregate(
        aggregate(values_df, ["column_name", "value"], copies="count(*)"),
        ["column_name"],
        n="sum(copies)",
        n_unique="count(*)",
        top="min(struct(-copies, value)).value",
        freq="max(copies)",
    )
    return fill_missing_keys(summary_df, "column_name", columns, zero=["n", "n_unique"])


def describe_all(df: DataFrame, bands: int = 1) -> DataFrame:
    """Combine ``describe_numeric`` and ``describe_text``, casting non-numeric columns to string."""
    spark = df.sparkSession
    numeric_columns = columns_of_type(df)
    string_casts = {
        name: f"string({quoted(name)})"
        for name in df.columns
        if name not in numeric_columns
    }
    numeric_fields = ", ".join(
        f"{name} double" for name in ("mean", "std", *_FIVE_NUMBER_SUMMARY)
    )
    schema = f"column_name string, n bigint, n_unique bigint, top string, freq bigint, {numeric_fields}"
    stats_df = create_local_table(spark, [], schema)
    if numeric_columns:
        stats_df = stats_df.unionByName(
            describe_numeric(df, bands=bands), allowMissingColumns=True
        )
    if string_casts:
        stats_df = stats_df.unionByName(
            describe_text(add_columns(df, **string_casts)), allowMissingColumns=True
        )
    metadata_rows = [(position, *column) for position, column in enumerate(df.dtypes)]
    metadata_df = create_local_table(
        spark, metadata_rows, "position int, column_name string, data_type string"
    )
    return metadata_df.join(stats_df, "column_name").select(
        *metadata_df.columns, *stats_df.columns[1:]
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""
    column_exprs = nan_to_null_expressions(df)
    long_columns = columns_of_type(df, LongType)

    def as_long(name: str) -> str:
        hashed = f"if({column_exprs[name]} IS NULL, NULL, xxhash64({quoted(name)}))"
        return quoted(name) if name in long_columns else hashed

    encoded_df = df.selectExpr(
        *(f"{as_long(name)} AS c{i}" for i, name in enumerate(column_exprs))
    )
    agg_exprs, struct_exprs = {}, []
    for i, name in enumerate(column_exprs):
        agg_exprs[f"n{i}"] = f"count(c{i})", "sum"
        agg_exprs[f"sketch{i}"] = (
            f"hll_sketch_agg(c{i}, {DISTINCT_SKETCH_BITS})",
            "hll_union_agg",
        )
        struct_exprs.append(
            f"struct({text(name)}, coalesce(n{i}, 0), hll_sketch_estimate(sketch{i}))"
        )
    return (
        aggregate_in_two_stages(encoded_df, [], **agg_exprs)
        .selectExpr(f"inline({array(struct_exprs)}) AS (column_name, n, estimate)")
        .selectExpr("column_name", "n", "least(estimate, n) AS n_unique")
    )
