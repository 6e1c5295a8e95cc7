"""Helpers for streaming source tables and running queries with the available-now trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from segmentlab.session import configured
from segmentlab.sources.storage import Folder
from segmentlab.sources.tables import SCHEMAS, conform_to_schema, to_ddl

FILE_SOURCE_OPTIONS = {
    # Process a backlog in micro-batches of this size to limit the work lost on failure.
    "maxBytesPerTrigger": 64 << 30,
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
}

# RocksDB keeps state on executor disks with lookups by key. Only the changelog is checkpointed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Values that never occur in real data, read in place of null when a file is missing a column.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770001",
    "double": "-1.7976931348620001E308",
    "date": "+271828-01-01",
    "string": "(no such column)",
}


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a source table's Parquet files with its declared schema, converting NaN to null.

    If a file is missing a column used by the query, its batch fails and the file stays unprocessed.
    """
    sentinels = {
        name: f"CAST('{_MISSING_COLUMN_SENTINELS[dtype]}' AS {dtype})"
        for name, dtype in SCHEMAS[table].items()
    }
    schema = StructType.fromDDL(to_ddl(SCHEMAS[table]))
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": sentinels[field.name]}
    reader = spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS)
    # The braces make the path a glob, so it can match a single file as well as a folder.
    raw_df = reader.parquet(f"{data_dir}/{{{table}.parquet}}")

    def require_column_sql(name: str) -> str:
        error_message = (
            f"concat('{table} has no column {name} in ', _metadata.file_path)"
        )
        return f"if({name} <=> {sentinels[name]}, raise_error({error_message}), {name}) AS {name}"

    return conform_to_schema(
        raw_df.selectExpr(*map(require_column_sql, sentinels)), SCHEMAS[table], table
    )


def process_available_input(writer: DataStreamWriter, folder: Folder) -> None:
    """Process all available input, resuming from the checkpoint in ``folder``."""
    checkpointed_writer = writer.option(
        "checkpointLocation", (folder / "progress").path
    )
    with configured(folder.spark, STATE_SETTINGS):
        query = checkpointed_writer.trigger(availableNow=True).start()
    query.awaitTermination()
