"""Build a snapshot of entities and their latest events from a star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, all_not_null, quoted
from segmentlab.operators.skew import SALT, HotKeys, skew_aware_join


def get_latest_per_key(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest events for each key.

    Ties and duplicates are kept. Rows with a null key or timestamp are dropped.
    """
    latest_df, _ = _get_salted_latest(events, key, time_col)
    return latest_df.selectExpr(*map(quoted, events.columns))


def join_latest(
    entities: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each entity to its latest events, as defined by ``get_latest_per_key``.

    The join reuses the window's partitioning, so each side is shuffled once. It is never a
    broadcast join, which would collect all tied rows of a hot key in one task.
    """
    latest_df, hot_keys = _get_salted_latest(events, key, time_col)
    return (
        hot_keys.replicate(entities)
        .join(latest_df.hint("merge"), hot_keys.salted_keys)
        .drop(SALT)
    )


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each lookup table on its join key. Null or unmatched keys produce nulls."""
    for join_key, lookup_df in lookups.items():
        df = skew_aware_join(df, lookup_df, [join_key], "left")
    return df


def _get_salted_latest(
    events: DataFrame, key: str, time_col: str
) -> tuple[DataFrame, HotKeys]:
    """Return the latest events, partitioned by key and salt, and the detected hot keys.

    Each hot key is filtered to its latest timestamp before the shuffle. Its remaining rows are
    all tied, so they can safely be salted across multiple window partitions.
    """
    df = events.filter(all_not_null([key, time_col]))
    hot_keys = HotKeys.find(df, [key])
    if hot_keys.condition:
        max_times = aggregate(
            df.filter(hot_keys.condition), [key], _latest=f"max({quoted(time_col)})"
        )
        df = df.join(F.broadcast(max_times), key, "left")
        df = df.filter(f"_latest IS NULL OR {quoted(time_col)} = _latest").drop(
            "_latest"
        )
    window = Window.partitionBy(hot_keys.salted_keys)
    salted_df = hot_keys.spread(df).withColumn("_latest", F.max(time_col).over(window))
    return salted_df.filter(f"{quoted(time_col)} = _latest").drop("_latest"), hot_keys
