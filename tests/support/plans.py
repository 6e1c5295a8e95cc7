"""Helpers for inspecting a DataFrame's physical plan and partition skew."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
