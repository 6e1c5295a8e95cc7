"""Ingestion of additional home sales from manually maintained CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.plans.extract import home_extract
from segmentlab.sources.csv_lines import (
    infer_types,
    mark_headers,
    add_line_numbers,
    parse_lines,
    relative_path_sql,
)
from segmentlab.sources.saved import save_table
from segmentlab.sources.storage import Folder, resolve_output_folder
from segmentlab.sources.tables import EXPORT_LINES, read_table

log = logging.getLogger(__name__)

EXPORT_SCHEMA = {
    "parcelid": "bigint",
    "bathroomcnt": "double",
    "bedroomcnt": "double",
    "calculatedfinishedsquarefeet": "double",
    "fips": "double",
    "latitude": "double",
    "longitude": "double",
    "propertycountylandusecode": "string",
    "propertyzoningdesc": "string",
    "yearbuilt": "double",
    "taxvaluedollarcnt": "double",
    "logerror": "double",
    "transactiondate": "date",
}

_LINE_COUNTS = {
    f"n_{status}": f"count_if(status = '{status}')"
    for status in ("good", "bad", "empty", "header")
}


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored export lines and mark their headers, as ``csv_lines`` expects."""
    return mark_headers(read_table(spark, data_dir, EXPORT_LINES))


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line with its file and ``status``, parsed if valid and as raw text otherwise."""
    parsed_df = parse_lines(lines_df, EXPORT_SCHEMA)
    return add_columns(parsed_df, line_text="if(status = 'good', NULL, line_text)")


def load_exports(lines_df: DataFrame, output_folder: Folder) -> DataFrame:
    """Write all lines to ``output_folder/lines`` and return the valid ones with ``file_name``.

    The output is partitioned by status. Malformed lines are quarantined in ``status=bad``.
    """
    saved_df = save_table(
        output_folder / "lines", classify_lines(lines_df), partition_by=["status"]
    )
    log.info(
        "export lines: %s", aggregate(saved_df, [], **_LINE_COUNTS).first().asDict()
    )
    return saved_df.filter("status = 'good'").select(*EXPORT_SCHEMA, "file_name")


def load_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``load_exports`` on the CSV files in ``data_dir``."""
    lines_df = add_line_numbers(
        spark.read.text(data_dir), relative_path_sql(Folder(spark, data_dir))
    )
    return load_exports(mark_headers(lines_df), resolve_output_folder(spark, out_dir))


def csv_typed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the export lines that match the schema as typed rows and quarantine the rest."""
    lines_df = read_export_lines(spark, data_dir)
    return load_exports(lines_df, resolve_output_folder(spark, out_dir)).drop(
        "file_name"
    )


def csv_line_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each export file by status: good, bad, empty or header."""
    parsed_df = parse_lines(read_export_lines(spark, data_dir), EXPORT_SCHEMA)
    return aggregate(parsed_df, ["file_name"], n_lines="count(*)", **_LINE_COUNTS)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each export column, ignoring the declared types."""
    return infer_types(read_export_lines(spark, data_dir), list(EXPORT_SCHEMA))


def append_exports_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extract and the valid export rows by name, filling missing columns with null."""
    parsed_df = parse_lines(read_export_lines(spark, data_dir), EXPORT_SCHEMA)
    valid_df = parsed_df.filter("status = 'good'").select(*EXPORT_SCHEMA, "file_name")
    return home_extract(spark, data_dir).unionByName(valid_df, allowMissingColumns=True)
