"""Utilities for the file system shared by all executors.

This module never overwrites data and only deletes scratch folders that it created.
"""

import json
import logging
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_JOB_SCRATCH: ContextVar["Folder | None"] = ContextVar("job_scratch", default=None)


def generate_unique_name() -> str:
    """Return a file name that is unique across attempts, runs and applications."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible to Spark. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which identifies the same folder on every node."""
        fs, path = _resolve_hadoop_path(self)
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding temporary and hidden files."""
        fs, path = _resolve_hadoop_path(self)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_paths(self) -> list[str]:
        """Recursively list paths that Spark's readers ignore, except _SUCCESS and .crc files."""
        fs, paths, parent_glob = _resolve_hadoop_path(self)[0], [], self
        while fs.globStatus(_resolve_hadoop_path(parent_glob / "*")[1]):
            statuses = fs.globStatus(_resolve_hadoop_path(parent_glob / "[_.]*")[1])
            paths += [status.getPath().toString() for status in statuses]
            parent_glob /= "*"
        return sorted(
            path for path in paths if not path.endswith(("/_SUCCESS", ".crc"))
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        fs, path = _resolve_hadoop_path(self / name)
        return fs.exists(path)

    def write_text(self, name: str, content: str) -> None:
        """Atomically create a small text file. See ``write_bytes``."""
        self.write_bytes(name, content.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        fs, target_path = _resolve_hadoop_path(self / name)
        if fs.exists(target_path):
            raise FileExistsError((self / name).path)
        _, temp_path = _resolve_hadoop_path(self / f"_{generate_unique_name()}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not create {(self / name).path}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        fs, path = _resolve_hadoop_path(self / name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new Parquet table and read it back."""
        path = (self / name).path
        df.write.parquet(
            path, mode="errorifexists", partitionBy=list(partition_by) or None
        )
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result in a uniquely named subfolder."""
        return self.write_table(generate_unique_name(), df)


@dataclass(frozen=True)
class Manifests:
    """A commit log of small JSON files numbered from 1. Each new file commits a new version."""

    folder: Folder

    def count(self) -> int:
        """Return the latest version, using binary search to avoid listing a long history."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=self._lacks)

    def read(self, version: int | None = None) -> dict:
        """Read the manifest for ``version``, defaulting to the latest."""
        return json.loads(self.folder.read_text(self._name(version or self.count())))

    def commit(self, manifest: Mapping, version: int | None = None) -> None:
        """Write a manifest as ``version`` (default: the next). Fails if that version exists."""
        self.folder.write_text(
            self._name(version or self.count() + 1), json.dumps(manifest)
        )

    def _lacks(self, version: int) -> bool:
        return not self.folder.holds(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010}.json"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir`` that goes when the application ends."""
    folder = (
        Folder(spark, _checkpoint_root(spark)) / f"segmentlab-{generate_unique_name()}"
    )
    fs, path = _resolve_hadoop_path(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, path = _resolve_hadoop_path(folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    if path:
        return Folder(spark, str(path))
    folder = create_scratch_folder(spark)
    log.warning(
        "no folder was named; %s is used, and goes when the application ends",
        folder.path,
    )
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and truncate its lineage.

    Unlike a cache, the result survives executor loss. Unlike ``checkpoint()``, it is compressed
    and columnar, so later reads benefit from column pruning.
    """
    return (_JOB_SCRATCH.get() or create_scratch_folder(df.sparkSession)).hold(df)


def small_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job whose output row count does not grow with the input size.

    The result is collected eagerly, and the job's ``materialize`` output is deleted immediately.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_folder(spark) as scratch:
            token = _JOB_SCRATCH.set(scratch)
            try:
                result = job(spark, *args, **kwargs)
            finally:
                _JOB_SCRATCH.reset(token)
            if result.isLocal():
                return result
            return spark.createDataFrame(result.toArrow(), result.schema)

    return wrapper


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="segmentlab-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(folder: Folder):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a folder."""
    path = folder.spark._jvm.org.apache.hadoop.fs.Path(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path
