"""Ingestion of an extract that external tools saved as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession

from segmentlab.functions.sql import add_columns
from segmentlab.plans.extract import EXTRACT_SCHEMA
from segmentlab.sources.csv_lines import add_line_numbers, relative_path_sql
from segmentlab.sources.csv_records import read_records
from segmentlab.sources.saved import save_table
from segmentlab.sources.storage import Folder, resolve_output_folder, temporary_folder
from segmentlab.sources.tables import SAVED_EXTRACT_LINES, read_table

log = logging.getLogger(__name__)


def import_lines(
    lines_df: DataFrame, out_dir: str | None, cache_dir: str | None
) -> DataFrame:
    """Parse numbered lines, write the records to ``out_dir/records`` and return the valid ones.

    Malformed records are quarantined in the ``status=bad`` partition. If ``cache_dir`` is set,
    the extract is also cached there so that reports can run without the source tables.
    """
    spark = lines_df.sparkSession
    records_df = read_records(lines_df, EXTRACT_SCHEMA).filter(
        "status IN ('good', 'bad')"
    )
    output_df = add_columns(records_df, line_text="if(status = 'bad', line_text, NULL)")
    saved_df = save_table(
        resolve_output_folder(spark, out_dir) / "records",
        output_df,
        partition_by=["status"],
    )
    log.info("imported records: %s", dict(saved_df.groupBy("status").count().collect()))
    extract_df = saved_df.filter("status = 'good'").select(*EXTRACT_SCHEMA)
    return (
        save_table(resolve_output_folder(spark, cache_dir), extract_df)
        if cache_dir
        else extract_df
    )


def import_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Import the extract from a table of CSV lines, quarantining malformed records."""
    return import_lines(
        read_table(spark, data_dir, SAVED_EXTRACT_LINES), out_dir, cache_dir
    )


def import_extract_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Import the extract from a CSV file or directory, normalizing line endings to LF."""
    lines_df = add_line_numbers(
        spark.read.text(data_dir), relative_path_sql(Folder(spark, data_dir))
    )
    with temporary_folder(spark) as temp_folder:
        return import_lines(temp_folder.hold(lines_df), out_dir, cache_dir)
