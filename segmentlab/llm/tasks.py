"""Helpers for running this package's NumPy code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from segmentlab.llm.ragged import Ragged
from segmentlab.sources.storage import create_scratch_folder, generate_unique_name

# Processing a slice takes tens of times its size in memory, regardless of the session's batch size.
SLICE_VALUES = 1 << 19

# At Spark's default of 64 MB, copies of a batch use several hundred MB of off-heap memory.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        _distribute_package(spark, package_dir)


def _distribute_package(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(spark)
    filename = f"{generate_unique_name()}.zip"
    folder.write_bytes(filename, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / filename).path)


def map_slices(
    spark: SparkSession,
    column: str | Column,
    func: Callable[[Ragged], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to slices of a string or array column. It must return one result per row."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Ragged.from_arrow(batch).slices(SLICE_VALUES))

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    return apply_to_slices.asNondeterministic()(column)
