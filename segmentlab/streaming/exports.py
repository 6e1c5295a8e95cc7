"""Incremental ingestion of sales CSV files from a landing folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from segmentlab.functions.sql import aggregate
from segmentlab.plans.exports import classify_lines
from segmentlab.sources.csv_lines import (
    mark_headers,
    add_line_numbers,
    relative_path_sql,
)
from segmentlab.sources.storage import Folder, resolve_output_folder
from segmentlab.streaming.runner import FILE_SOURCE_OPTIONS, process_available_input

log = logging.getLogger(__name__)


def ingest_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Ingest each new CSV file under ``data_dir`` exactly once and summarize all ingested files.

    Valid lines are parsed and appended to ``lines/status=good``; invalid lines are quarantined
    unchanged in ``lines/status=bad``. Both partitions share one file sink, so each batch commits
    atomically. Read them via ``lines``, whose metadata log excludes files from failed attempts.

    Files are identified by their path relative to ``data_dir``, or by the SQL expression
    ``file_name``. Names starting with '_' or '.' mark in-progress uploads, which are logged and
    skipped.
    """
    source = Folder(spark, data_dir)
    output = resolve_output_folder(spark, out_dir)
    if hidden_paths := source.hidden_paths():
        log.warning("not ingested until they are renamed: %s", ", ".join(hidden_paths))
    reader = spark.readStream.options(**FILE_SOURCE_OPTIONS, recursiveFileLookup=True)
    lines = add_line_numbers(
        reader.text(data_dir), file_name or relative_path_sql(source)
    )
    records = classify_lines(mark_headers(lines)).filter("status IN ('good', 'bad')")
    sink_path = (output / "lines").path
    process_available_input(
        records.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", sink_path),
        output,
    )
    return aggregate(
        spark.read.schema(records.schema).parquet(sink_path),
        ["file_name"],
        n_good="count_if(status = 'good')",
        n_bad="count_if(status = 'bad')",
        first_sale="min(transactiondate)",
        last_sale="max(transactiondate)",
        mean_logerror="avg(logerror)",
    )
