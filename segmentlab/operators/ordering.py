"""Distributed row numbering and prefix sums over a global ordering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentlab.functions.sql import add_columns, quoted
from segmentlab.operators.groups import create_local_table
from segmentlab.sources.storage import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Prepend a column of consecutive, 1-based row numbers ordered by ``order_by``.

    An unpartitioned window would sort in one task. Here range partitions are sorted in parallel,
    and a row's number is its position in its partition plus the row count of earlier partitions.
    The source partition ID breaks ties, so a heavily skewed sort key also spans many partitions.
    """
    partitioned_df = add_columns(df, _origin="spark_partition_id()").repartitionByRange(
        *order_by, "_origin"
    )
    indexed_df = add_columns(
        partitioned_df.sortWithinPartitions(*order_by).drop("_origin"),
        _range="spark_partition_id()",
        _serial="monotonically_increasing_id()",
    )
    # Range boundaries are sampled, so both passes must read the same materialized sort result.
    materialized_df = materialize(indexed_df)
    partition_stats = sorted(
        materialized_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets_df = create_local_table(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return materialized_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        f"_serial + _shift AS {quoted(name)}", *map(quoted, df.columns)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_column: str,
    block_column: str,
    order_by: Sequence,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of the group's preceding values, ordered by ``block_column`` and ``order_by``.

    Blocks are summed in parallel and only their totals are combined in one task, so groups can be
    of any size. ``df`` is read twice and must return the same rows both times.
    """

    def sum_preceding(column: str, window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    block_key = F.struct(*by, block_column).alias("_cell")
    totals_df = df.groupBy(*by, block_column).agg(F.sum(value_column).alias("_total"))
    offsets_df = totals_df.select(
        block_key,
        sum_preceding("_total", Window.partitionBy(*by).orderBy(block_column)).alias(
            "_start"
        ),
    )
    local_sums_df = df.select("*", block_key).withColumn(
        name,
        sum_preceding(value_column, Window.partitionBy("_cell").orderBy(*order_by)),
    )
    prefix_sums_df = local_sums_df.join(offsets_df, "_cell").withColumn(
        name, F.col(name) + F.col("_start")
    )
    return prefix_sums_df.drop("_cell", "_start")
