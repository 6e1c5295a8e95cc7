"""Read and write a corpus as binary files of Simple-8b encoded token ids.

A dataset is a folder containing ``shards/*.s8b`` and the Parquet table ``index``, which has one row
per shard segment. A segment consists entirely of little-endian 64-bit integers:

    Header: MAGIC, then the lengths of the seven arrays that follow
    Documents: doc_ids, row indices of null ids, token offsets (including the final end offset)
    Tokens: word offsets per block, escape offsets per block, packed words, escaped ids

Each task attempt writes its own file. The index is written last and lists only files from attempts
that Spark committed, so a lost executor leaves at most an orphaned file that is never read.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.llm.encoders import Encoder
from segmentlab.llm.frames import materialise
from segmentlab.llm.ragged import Ragged
from segmentlab.llm.simple8b import PackedIds, pack
from segmentlab.llm.tasks import prepare_workers
from segmentlab.operators.ordering import with_exclusive_prefix_sum
from segmentlab.sources.storage import Folder, temporary_folder, generate_unique_name

MAGIC = int.from_bytes(b"S8BTOK01", "little")

# Bytes of input text per segment. Each segment is encoded and read as a unit.
SEGMENT_BYTES = 2 << 20

_ARRAYS_PER_SEGMENT = 7
_INDEX_SCHEMA = (
    "part long, file string, offset long, length long, n_docs long, n_tokens long"
)


@dataclass(frozen=True)
class Segment:
    """The ids, token offsets and packed tokens of a group of consecutive documents."""

    doc_ids: pa.Array
    bounds: np.ndarray
    packed: PackedIds

    @classmethod
    def from_bytes(cls, content: bytes) -> "Segment":
        """Parse a segment without decoding its tokens."""
        values = np.frombuffer(content, "<i8")
        lengths = values[1 : 1 + _ARRAYS_PER_SEGMENT]
        body = values[1 + _ARRAYS_PER_SEGMENT :]
        if not len(body) or values[0] != MAGIC or lengths.sum() != len(body):
            raise ValueError("not a whole segment of a token file")
        doc_ids, null_indices, bounds, *packed_arrays = np.split(
            body, np.cumsum(lengths[:-1])
        )
        null_mask = np.isin(np.arange(len(doc_ids)), null_indices)
        return cls(pa.array(doc_ids, mask=null_mask), bounds, PackedIds(*packed_arrays))

    def to_bytes(self) -> bytes:
        """Serialise the segment to its on-disk format."""
        null_indices = np.flatnonzero(self.doc_ids.is_null())
        packed = self.packed
        arrays = [self.doc_ids.fill_null(0).to_numpy(), null_indices, self.bounds]
        arrays += [
            packed.word_offsets,
            packed.escape_offsets,
            packed.words,
            packed.escapes,
        ]
        return np.concatenate(
            [[MAGIC, *map(len, arrays)], *arrays], dtype="<i8"
        ).tobytes()

    def tokens(self, start: int = 0, stop: int | None = None) -> Ragged:
        """Decode the token ids of the documents in ``[start, stop)``, defaulting to all documents."""
        bounds = self.bounds[start : None if stop is None else stop + 1]
        ids = self.packed.unpack(bounds[0], bounds[-1])
        return Ragged(ids.astype("<i4"), bounds - bounds[0])


def write_token_files(docs: DataFrame, folder: Folder, encode: Encoder) -> None:
    """Tokenise each text with ``encode`` and write the 32-bit ids in ascending ``doc_id`` order.

    Texts are sorted before encoding because they are smaller than their token ids. Null text is
    encoded as empty, and a text larger than ``SEGMENT_BYTES`` gets its own segment. Null ids sort
    last, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns are
    ignored. Empty input produces an empty dataset. Raises ``FileExistsError`` if the dataset exists.
    """
    if folder.holds("index"):
        raise FileExistsError((folder / "index").path)
    prepare_workers(folder.spark)
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS content"
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "content"]
    partitioned = rows.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    write_partition = partial(_write_shard, (folder / "shards").uri(), encode)
    with temporary_folder(folder.spark) as work_dir:
        segments = materialise(
            work_dir, sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA)
        )
        folder.write_table(
            "index",
            with_exclusive_prefix_sum(
                segments, "n_tokens", "part", ["offset"], "start"
            ),
        )


def read_token_files(folder: Folder, raw: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    If ``raw`` is true, ``ids`` is a binary column of little-endian 32-bit integers, not an array.
    """
    spark = folder.spark
    prepare_workers(spark)
    index = spark.read.parquet((folder / "index").path)
    partitioned = index.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "offset"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if raw else 'array<int>'}"
    return partitioned.mapInArrow(
        partial(_read_segments, (folder / "shards").uri(), raw), schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_shard(
    uri: str, encode: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, shard_dir = _resolve_filesystem(uri)
    fs.create_dir(shard_dir)
    partition_id = TaskContext.get().partitionId()
    filename = f"{partition_id:06d}-{generate_unique_name()}.s8b"
    index_rows = []
    with fs.open_output_stream(f"{shard_dir}/{filename}") as shard:
        for batch in chain([first_batch], batches):
            doc_ids = batch["doc_id"]
            for texts in Ragged.from_arrow(batch["text"]).slices(SEGMENT_BYTES):
                ids = encode(texts)
                content = Segment(
                    doc_ids[: len(ids)], ids.bounds, pack(ids.values)
                ).to_bytes()
                location = {
                    "part": partition_id,
                    "file": filename,
                    "offset": shard.tell(),
                    "length": len(content),
                }
                index_rows.append(
                    location | {"n_docs": len(ids), "n_tokens": len(ids.values)}
                )
                shard.write(content)
                doc_ids = doc_ids[len(ids) :]
    yield pa.RecordBatch.from_pylist(index_rows)


def _read_segments(
    uri: str, raw: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{shard_dir}/{entry['file']}") as shard:
            segment = Segment.from_bytes(
                shard.read_at(entry["length"], entry["offset"])
            )
        ids = segment.tokens()
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + ids.bounds[:-1],
                "n_tokens": ids.sizes,
                "ids": ids.to_binary().cast(pa.binary()) if raw else ids.to_lists(),
            }
        )
