"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.session import configured
from segmentlab.sources.storage import Folder, generate_unique_name

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The Bloom filter has 64 bits per row. Its false positive rate is 6%, and rises at this row cap.
FILTER_ROWS = 1_000_000
_KEYS_PER_ROW = 4


def document_key() -> Column:
    """Return the key that identifies and sorts a document. Never null, so safe as a join key."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("content"),
    )


def cast_to_key_type(key: Column, stored_df: DataFrame) -> Column:
    """Cast ``key`` to the type of a stored table's first column, whose fields are all nullable.

    A join would otherwise add this cast, and then not share its shuffle with an aggregate.
    """
    return key.cast(stored_df.schema[0].dataType)


def materialise(folder: Folder, df: DataFrame) -> DataFrame:
    """Write an intermediate table to shared storage and clean up its shuffle files.

    Spark would otherwise keep them until its next garbage collection, so files from each step of
    an operator would accumulate on the executors' disks.
    """
    with configured(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return folder.hold(df)


def with_derived_columns(
    df: DataFrame, value: Column, columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add the columns derived from it."""
    temp_col = generate_unique_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    names = df.select(struct).schema[0].dataType.names
    return with_derived_columns(
        df, struct, lambda value: {name: value[name] for name in names}
    )


def attach(
    df: DataFrame,
    key: Column,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``findings``, matching its first column to ``key``, and add derived columns.

    ``columns`` receives the matched row as a struct, or null if there is no match, so its fields
    cannot collide with column names in ``df``.
    """
    key_col = generate_unique_name()
    match_col = generate_unique_name()
    lookup_df = findings.select(
        F.col(findings.columns[0]).alias(key_col), F.struct("*").alias(match_col)
    )
    joined = df.withColumn(key_col, key).join(lookup_df, key_col, "left")
    return joined.withColumns(dict(columns(F.col(match_col)))).drop(key_col, match_col)


def split_join_candidates(
    df: DataFrame, key: Column, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in a stored table's first column, and the rest.

    Only the candidates need a shuffle to be joined to that table. The split uses a Bloom filter
    of bounded size, which has no false negatives. Both keys must be of the same type.
    """
    n_filter_rows = min(stored_df.count() // _KEYS_PER_ROW + 1, FILTER_ROWS)

    def locate_bit(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, 64).cast("int")
        )
        return F.pmod(F.shiftright(hashed, 6), n_filter_rows), mask

    bucket_col = generate_unique_name()
    bits_col = generate_unique_name()
    bucket, mask = locate_bit(stored_df[0])
    bloom_filter = F.broadcast(
        stored_df.groupBy(bucket.alias(bucket_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    bucket, mask = locate_bit(key)
    may_match = (bucket == F.col(bucket_col)) & (mask.bitwiseAND(F.col(bits_col)) != 0)
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element evaluation in array functions."""
    return F.transform(F.array(value), body)[0]


def constant(value, kind: str) -> Column:
    """Build a literal from nested lists and dicts with one call into the JVM."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(constant(rows, f"array<struct<{fields}>>"))
    )
