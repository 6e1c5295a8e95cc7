"""Versioned persistence for tables and fitted models, so jobs can be safely stopped and rerun."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentlab.functions.sql import quoted
from segmentlab.sources.storage import Folder, Manifests, generate_unique_name

log = logging.getLogger(__name__)

Fitted = TypeVar("Fitted")

# Escape quotes by doubling and keep surrounding whitespace. Spark's defaults backslash and trim.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so capping the file size also caps the task size.
MAX_CSV_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=MAX_CSV_ROWS_PER_FILE)
    writer.csv(path, mode="errorifexists", lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read well-formed CSV files with a header, inferring the schema if none is given.

    Empty fields are read as null. Malformed records raise an error; see ``csv_lines`` for files
    that may contain them. ``options`` are passed to Spark's CSV reader.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST", inferSchema=True
    )
    return reader.options(**options).csv(path, schema)


def save_table(
    folder: Folder,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Save a new version of the table in ``folder`` and read it back.

    Each attempt writes to a unique subfolder, then commits a manifest with its name and schema.
    Partial writes are therefore never visible, and reruns never overwrite data.
    CSV does not distinguish empty strings from null, so only Parquet round-trips exactly.
    """
    attempt_dir = f"save-{generate_unique_name()}"
    if file_format == "parquet":
        folder.write_table(attempt_dir, df, partition_by)
    elif file_format == "csv" and not partition_by:
        write_csv(df, (folder / attempt_dir).path)
    else:
        raise ValueError(
            f"cannot save as {file_format}, partitioned by {list(partition_by)}"
        )
    manifest = {
        "folder": attempt_dir,
        "format": file_format,
        "schema": df.schema.jsonValue(),
    }
    Manifests(folder).commit(manifest)
    return _read_saved(folder, manifest)


def load_table(folder: Folder) -> DataFrame:
    """Load the latest committed version of the table in ``folder``."""
    return _read_saved(folder, Manifests(folder).read())


def load_or_build(
    folder: Folder, build: Callable[[], DataFrame], file_format: str = "parquet"
) -> DataFrame:
    """Load the table in ``folder``, or build and save it if missing. Saved tables never expire."""
    if Manifests(folder).count():
        log.info("reading the table saved in %s", folder.path)
        return load_table(folder)
    log.info("no complete save in %s; building it", folder.path)
    return save_table(folder, build(), file_format=file_format)


class TableSetVersion:
    """A snapshot of related tables in subfolders of ``folder``, such as those of a report.

    A rerun resumes an unfinished snapshot and builds only the missing tables.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._log = Manifests(folder / "_editions")
        if not self._log.count() or self._log.read()["finished"]:
            self._record(finished=False)
        self._at_start = self._log.read()["versions"]

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return this snapshot's version of a table, building and saving it if not yet saved."""
        if Manifests(self._folder / name).count() > self._at_start.get(name, 0):
            return load_table(self._folder / name)
        return save_table(self._folder / name, build(), partition_by)

    def finish(self) -> None:
        """Commit the table versions in this snapshot. The next run starts a new snapshot."""
        self._record(finished=True)

    def _record(self, finished: bool) -> None:
        versions = {
            name: Manifests(self._folder / name).count()
            for name in self._folder.names()
        }
        self._log.commit({"finished": finished, "versions": versions})


def save_fitted_state(folder: Folder, name: str, state: object) -> None:
    """Save a new version of a fitted-state dataclass as JSON, which preserves full precision."""
    Manifests(folder / name).commit(asdict(state))


def load_or_fit(
    folder: Folder,
    name: str,
    fit: Callable[[], Fitted],
    restore: Callable[[Mapping], Fitted],
) -> Fitted:
    """Restore the state saved under ``name``, fitting and saving it first if missing."""
    manifests = Manifests(folder / name)
    if not manifests.count():
        save_fitted_state(folder, name, fit())
    return restore(manifests.read())


def _read_saved(folder: Folder, manifest: Mapping) -> DataFrame:
    path = (folder / manifest["folder"]).path
    schema = StructType.fromJson(manifest["schema"])
    if manifest["format"] == "csv":
        # Without an explicit lineSep, the reader would normalize line breaks inside fields.
        return read_csv(folder.spark, path, schema, lineSep="\n")
    return (
        folder.spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*map(quoted, schema.names))
    )
