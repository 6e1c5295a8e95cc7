"""A Parquet table with atomic, exactly-once batch writes."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.operators.groups import create_local_table
from segmentlab.operators.sizing import is_broadcastable_by_count
from segmentlab.operators.skew import skew_aware_join
from segmentlab.sources.storage import Folder, Manifests, generate_unique_name

FOLDED_AT_ONCE = 8


class _Manifest(NamedTuple):
    """Metadata for one table version.

    ``batches`` holds inclusive [first, last] ranges of committed batch IDs. ``folders`` lists the
    data folders, oldest first, each with its compaction level (the number of times compacted).
    """

    version: int
    batches: list[list[int]]
    folders: list[tuple[str, int]]

    def has(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.batches)

    def batches_with(self, batch_id: int) -> list[list[int]]:
        ranges = []
        for first, last in sorted([*self.batches, [batch_id, batch_id]]):
            is_adjacent = ranges and ranges[-1][1] + 1 == first
            ranges.append([ranges.pop()[0] if is_adjacent else first, last])
        return ranges


class BatchTable:
    """An idempotent, single-writer sink for ``foreachBatch`` and incremental loads.

    Each batch writes only its changes to a new folder, then commits the next manifest. Readers see
    only the folders in the latest manifest, and batch IDs already recorded there are skipped.
    Upserts are merge-on-read: superseded rows are filtered out at query time. Precedence follows
    batch order, or the ``ordered_by`` column if given.

    Every FOLDED_AT_ONCE folders at the same level are compacted into one, so both the folder count
    and write amplification grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: tuple[str, ...] = (),
        ordered_by: str = "_version",
    ):
        self._data = folder / "data"
        self._manifests = Manifests(folder / "manifests")
        self._empty = create_local_table(folder.spark, [], schema)
        self._stored_schema = f"{schema}, _version bigint, _replaces boolean"
        self._keys, self._order = list(keys), ordered_by

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._latest().has(batch_id)

    def read(self, where: str = "true", matching: DataFrame | None = None) -> DataFrame:
        """Return current rows filtered by ``where`` and, if given, the keys in ``matching``."""
        folders = self._latest().folders
        df = (self._current(folders) if folders else self._empty).filter(where)
        if matching is not None:
            df = skew_aware_join(
                df, matching.select(self._keys), self._keys, "left_semi"
            )
        return df.selectExpr(*self._empty.columns)

    def merge(
        self,
        batch_id: int,
        inserts: DataFrame | None = None,
        upserts: DataFrame | None = None,
    ) -> None:
        """Apply inserts and upserts atomically. Upserts replace all earlier rows with the same key.

        Missing columns are filled with null.
        """
        base = self._latest()
        if base.has(batch_id):
            return
        changes = ((inserts, False), (upserts, True))
        dfs = [
            self._stored_form(base, df, replaces)
            for df, replaces in changes
            if df is not None
        ]
        folders, level = [
            *base.folders,
            (self._write(reduce(DataFrame.union, dfs)), 0),
        ], 0
        while (
            len(same_level := [entry for entry in folders if entry[1] == level])
            >= FOLDED_AT_ONCE
        ):
            level += 1
            folders[-len(same_level) :] = [
                (self._write(self._current(same_level)), level)
            ]
        self._commit(base, batch_id, folders)

    def publish(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        base = self._latest()
        if not base.has(batch_id):
            self._commit(
                base, batch_id, [(self._write(self._stored_form(base, df)), 0)]
            )

    def _current(self, folders: list[tuple[str, int]]) -> DataFrame:
        """Read ``folders``, excluding rows superseded by upserts within those folders."""
        paths = [(self._data / name).path for name, _ in folders]
        reader = self._data.spark.read.schema(self._stored_schema)
        df = reader.parquet(*paths)
        if not self._keys or len(paths) == 1:
            return df
        upsert_paths = paths[1:] if self._order == "_version" else paths
        upserts = reader.parquet(*upsert_paths).filter("_replaces")
        latest_upserts = aggregate(upserts, self._keys, _since=f"max({self._order})")
        if is_broadcastable_by_count(upserts):
            df = df.join(F.broadcast(latest_upserts), self._keys, "left")
        else:
            df = skew_aware_join(df, latest_upserts, self._keys, "left")
        return df.filter(f"_since IS NULL OR {self._order} >= _since").drop("_since")

    def _stored_form(
        self, base: _Manifest, df: DataFrame, replaces: bool = False
    ) -> DataFrame:
        input_columns = set(df.columns)
        cast_exprs = [
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self._empty.dtypes
        ]
        metadata_columns = {
            "_version": f"bigint({base.version + 1})",
            "_replaces": str(replaces),
        }
        return add_columns(df.selectExpr(*cast_exprs), **metadata_columns)

    def _write(self, df: DataFrame) -> str:
        name = generate_unique_name()
        self._data.write_table(name, df)
        return name

    def _commit(
        self, base: _Manifest, batch_id: int, folders: list[tuple[str, int]]
    ) -> None:
        """Commit the version after ``base``. Fails if another writer has already committed it."""
        manifest = _Manifest(base.version + 1, base.batches_with(batch_id), folders)
        self._manifests.commit(manifest._asdict(), manifest.version)

    def _latest(self) -> _Manifest:
        version = self._manifests.count()
        return (
            _Manifest(**self._manifests.read(version))
            if version
            else _Manifest(0, [], [])
        )
