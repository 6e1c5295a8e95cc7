"""Helpers for building small summary tables and joining group statistics back to source rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentlab.operators.skew import skew_aware_join
from segmentlab.sources.storage import materialize

MAX_BROADCAST_GROUPS = 100_000


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so aggregations that ignore nulls still emit rows for empty input."""
    null_row_df = df.sparkSession.range(0, 1, numPartitions=1).drop("id")
    return df.unionByName(null_row_df, allowMissingColumns=True)


def fill_missing_keys(
    df: DataFrame, key: str, names: Iterable[str], zero: Sequence[str]
) -> DataFrame:
    """Return a summary row per key in ``names``, filling nulls in the ``zero`` columns with 0."""
    keys_df = create_local_table(
        df.sparkSession, [(name,) for name in names], f"{key} string"
    )
    return keys_df.join(df, key, "left").fillna(0, list(zero))


class GroupStats:
    """An aggregate with one row per group, computed once and reused in later passes.

    Results of up to MAX_BROADCAST_GROUPS rows are kept in driver memory and broadcast. Larger
    results are materialized to shared storage and joined with a salted shuffle join.
    """

    def __init__(self, stats_df: DataFrame, by: Sequence[str]):
        self.by = list(by)
        head = stats_df.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
        if head.num_rows <= MAX_BROADCAST_GROUPS:
            self._rows = head
            self.table = stats_df.sparkSession.createDataFrame(head, stats_df.schema)
        else:
            self._rows = None
            self.table = materialize(stats_df)

    def largest(self, column: str):
        """Return the maximum of ``column`` across groups, or None if there are no groups."""
        if self._rows is None:
            return self.table.agg(F.max(column)).first()[0]
        return pc.max(self._rows[column]).as_py()

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner-join the group statistics to ``df``, dropping rows with no matching group."""
        if self._rows is None:
            return skew_aware_join(df, self.table, self.by)
        if self.by:
            return df.join(F.broadcast(self.table), self.by)
        stats = next(iter(self._rows.to_pylist()), {})
        literals = {
            name: F.lit(stats.get(name)).cast(dtype)
            for name, dtype in self.table.dtypes
        }
        return (df if stats else df.limit(0)).withColumns(literals)
