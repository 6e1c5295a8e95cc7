"""Joins and aggregations that keep tasks balanced under data skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns, quoted
from segmentlab.operators.sizing import is_broadcastable_by_size
from segmentlab.session import configured

SALT = "_salt"
LANE = "_lane"
LANES = 128

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 5_000
MAX_HOT_KEYS = 200


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys, and the salting that distributes their rows across tasks.

    The choice of hot keys affects only load balancing, never results.
    """

    keys: tuple[str, ...]
    condition: str | None = None
    salts: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling. A key beyond the cap has under 1/MAX_HOT_KEYS of the rows."""
        if is_broadcastable_by_size(df):
            return cls(tuple(keys))
        dtypes = dict(df.dtypes)
        key_sql = ", ".join(f"try_cast({quoted(key)} AS {dtypes[key]})" for key in keys)
        counts = (
            df.sample(SAMPLE_FRACTION, seed=0)
            .groupBy(F.expr(f"xxhash64({key_sql})"))
            .count()
        )
        hot_counts = counts.filter(F.col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
        hashes = [
            str(row[0])
            for row in hot_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        ]
        if not hashes:
            return cls(tuple(keys))
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            tuple(keys), f"xxhash64({key_sql}) IN ({', '.join(hashes)})", n_salts
        )

    @property
    def salted_keys(self) -> list[str]:
        """The columns to join or partition on after ``spread`` and ``replicate``."""
        return [*self.keys, SALT] if self.condition else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt hot-key rows by their source partition ID.

        This distributes even duplicate rows, and the salt is stable across task retries.
        """
        if not self.condition:
            return df
        return add_columns(
            df,
            **{SALT: f"if({self.condition}, spark_partition_id() % {self.salts}, 0)"},
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value."""
        if not self.condition:
            return df
        max_salt = f"if({self.condition}, {self.salts - 1}, 0)"
        return add_columns(df, **{SALT: f"explode(sequence(0, {max_salt}))"})


def skew_aware_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a ``dimension`` that has few rows per key.

    A dimension that is known to be small is broadcast. Otherwise both sides are shuffled, with
    the hot keys of ``facts`` salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a salted dimension"
        )
    if is_broadcastable_by_size(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    hot_keys = HotKeys.find(facts, keys)
    return (
        hot_keys.spread(facts)
        .join(hot_keys.replicate(dimension), hot_keys.salted_keys, how)
        .drop(SALT)
    )


@contextmanager
def standing_join(
    dimension: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner ``skew_aware_join`` that shuffles the dimension only once.

    The dimension is cached in sorted partitions, and each batch of facts is co-partitioned with it.
    Hot-key facts skip the shuffle: the few matching dimension rows are broadcast instead.
    """
    keys = list(keys)
    if is_broadcastable_by_size(dimension):
        yield lambda facts: facts.join(F.broadcast(dimension), keys)
        return
    n_partitions = int(dimension.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Disable AQE, which would hide the cached DataFrame's partitioning from downstream joins.
    with configured(dimension.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        cached_dim = (
            dimension.repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )

    def join_batch(facts: DataFrame) -> DataFrame:
        is_hot_key = F.expr(HotKeys.find(facts, keys).condition or "false")
        hot_joined = facts.filter(is_hot_key).join(
            F.broadcast(cached_dim.filter(is_hot_key)), keys
        )
        return facts.filter(~is_hot_key).join(cached_dim, keys).union(hot_joined)

    try:
        yield join_batch
    finally:
        cached_dim.unpersist()


def add_partition_bucket(df: DataFrame) -> DataFrame:
    """Add a LANE column that groups the partitions into at most LANES buckets."""
    return add_columns(df, **{LANE: f"spark_partition_id() % {LANES}"})


def aggregate_in_two_stages(
    df: DataFrame, by: Sequence[str], **aggs: tuple[str, str]
) -> DataFrame:
    """Aggregate in two stages, given an (aggregate SQL, merge function) pair per output column.

    Sketches are small, but merging one from every task of a large scan would overload a group's
    single reducer. Pre-aggregating by partition bucket limits it to LANES sketches per group.
    """
    partial_aggs = {name: agg_sql for name, (agg_sql, _) in aggs.items()}
    final_aggs = {
        name: f"{merge_fn}({quoted(name)})" for name, (_, merge_fn) in aggs.items()
    }
    return aggregate(
        aggregate(add_partition_bucket(df), [*by, LANE], **partial_aggs),
        by,
        **final_aggs,
    )
