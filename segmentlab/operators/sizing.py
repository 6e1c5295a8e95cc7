"""Size checks for deciding whether a DataFrame can be broadcast."""

from pyspark.sql import DataFrame

# Spark estimates compressed bytes, so the threshold is well below a task's memory limit.
SMALL_BYTES = 4 << 20

FEW_ROWS = 1_000_000


def is_broadcastable_by_size(df: DataFrame) -> bool:
    """Check whether Spark's size estimate allows broadcasting ``df``. Does not trigger a job."""
    return _estimated_bytes(df) <= SMALL_BYTES


def is_broadcastable_by_count(df: DataFrame) -> bool:
    """Check whether a table with few columns is small enough to broadcast.

    Falls back to a row count because the size estimate ignores filters.
    """
    return is_broadcastable_by_size(df) or df.count() <= FEW_ROWS


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
