"""Co-locate similar texts in the same task and cluster them by verified matches.

1. Texts with identical shingle sets are deduplicated into one node.
2. Nodes that share enough routing keys form a neighbourhood. Each node is linked to the first node
   with the same key, so a key shared by n nodes produces n rows.
3. Each node's text is shuffled to its neighbourhood once, where a ``Matcher`` verifies the matches.
4. A neighbourhood too large for one task is split into chunks. Matching first runs within each
   chunk, and a small sample of nodes is replicated to all chunks to connect them. Only nodes left
   outside the largest component are then compared with the other chunks. No match is lost, and a
   large cluster of near duplicates takes linear work.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.llm.components import (
    connected_components,
    with_component,
    with_representative,
)
from segmentlab.llm.frames import document_key, materialise
from segmentlab.llm.ragged import Ragged, to_list_array, to_struct_array
from segmentlab.llm.shingles import build_shingle_sets
from segmentlab.llm.tasks import SLICE_VALUES, map_slices
from segmentlab.sources.storage import Folder, temporary_folder

# Chunk size in shingles, with each text adding TEXT_OVERHEAD. A task holds two chunks.
CHUNK_WEIGHT = 2_000_000
TEXT_OVERHEAD = 256
_WEIGHT_SQL = f"sum(size + {TEXT_OVERHEAD})"

# The sample replicated to all chunks of a neighbourhood is about 1 / SCOUT_DIVISOR of a chunk.
SCOUT_DIVISOR = 8

_UNITS_SCHEMA = """array<struct<
    start: long, stop: long, size: long, digest: binary,
    routes: array<struct<needed: long, keys: array<long>>>
>>"""


class Matcher(Protocol):
    """Finds similar sets of ``width``-word shingles among units of at least ``min_words`` words."""

    width: int
    min_words: int

    def units(self, texts: Ragged) -> Ragged:
        """Split texts into the units to compare, leaving the bytes unchanged."""

    def routes(self, sets: Ragged) -> pa.Array:
        """Return lists of ``keys`` per set. Similar sets share ``needed`` keys from one list."""

    def link(self, sets: Ragged, labels: np.ndarray) -> None:
        """Merge the component labels of similar sets in place."""


class Neighbourhoods(NamedTuple):
    """Materialised tables of a corpus's units and their neighbourhood assignments.

    ``units`` has each unit's ``document``, ``start`` and ``stop`` byte offsets, and the ``size`` and
    ``digest`` of its shingle set. ``nodes`` has the distinct sets, each with its ``first`` unit.
    ``members`` has the nodes with a candidate match, with their ``group`` and ``text``.
    """

    units: DataFrame
    nodes: DataFrame
    members: DataFrame


def find_neighbourhoods(
    docs: DataFrame, matcher: Matcher, work_dir: Folder
) -> Neighbourhoods:
    """Group the documents' units into neighbourhoods, materialising the tables in ``work_dir``."""
    texts = docs.select(document_key().alias("document"), "text")
    units, nodes = _deduplicate_shingle_sets(texts, matcher, work_dir)
    groups = connected_components(_find_key_collisions(nodes, work_dir), work_dir).toDF(
        "node", "group"
    )
    candidates = nodes.select("node", "size", "first.*").join(groups, "node")
    unit_text_sql = "substring(binary(text), int(start + 1), int(stop - start)) AS text"
    members = candidates.join(texts, "document").selectExpr(
        "node", "group", "size", unit_text_sql
    )
    return Neighbourhoods(units, nodes, materialise(work_dir, members))


def cluster_units(docs: DataFrame, matcher: Matcher, work_dir: Folder) -> DataFrame:
    """Return every unit with the first document of its component as ``leader``.

    The result reads from ``work_dir``.
    """
    units, nodes, members = find_neighbourhoods(docs, matcher, work_dir)
    node_docs = nodes.select("node", "digest", "first.document")
    representatives = with_representative(
        node_docs, _link_groups(members, matcher, work_dir), "document", work_dir
    )
    return units.join(representatives.select("digest", "leader"), "digest").drop(
        "digest"
    )


def replicate_to_tiles(members: DataFrame, work_dir: Folder) -> DataFrame:
    """Assign each member a ``chunk`` and copy it to every ``tile`` (chunk pair) with that chunk."""
    chunked = _with_chunk(members, _find_oversized_groups(members, work_dir))
    return add_columns(chunked, tile=_explode_tiles_sql("sequence(0, chunks - 1)"))


def map_tiles(
    members: DataFrame,
    width: int,
    join_tile: Callable[[dict, Ragged], pa.RecordBatch],
    fields: str,
) -> DataFrame:
    """Call ``join_tile`` with the columns and the shingle sets of each ``tile`` of a ``group``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(partition_rows, itemgetter("group", "tile")):
            rows = list(tile)
            columns = {name: [row[name] for row in rows] for name in rows[0]}
            text_slices = Ragged.from_arrow(pa.array(columns["text"])).slices(
                SLICE_VALUES
            )
            sets = [
                shingles
                for text_slice in text_slices
                for shingles in build_shingle_sets(text_slice, width)
            ]
            yield join_tile(columns, Ragged.from_rows(sets, np.uint64))

    partitioned = members.repartition("group", "tile").sortWithinPartitions(
        "group", "tile"
    )
    return partitioned.mapInArrow(process_partition, fields)


def _deduplicate_shingle_sets(
    texts: DataFrame, matcher: Matcher, work_dir: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return all units, and one node with an id and routes for each distinct shingle set."""
    units_col = map_slices(
        texts.sparkSession, "text", partial(_extract_units, matcher), _UNITS_SCHEMA
    )
    doc_units = texts.select("document", units_col.alias("units"))
    with temporary_folder(texts.sparkSession) as staging_dir:
        units = materialise(
            staging_dir, doc_units.select("document", F.inline("units"))
        )
        nodes = aggregate(
            units,
            ["digest"],
            first="min(struct(document, start, stop))",
            size="any_value(size)",
            routes="any_value(routes)",
        )
        nodes_with_ids = nodes.withColumn("node", F.monotonically_increasing_id())
        return materialise(work_dir, units.drop("routes")), materialise(
            work_dir, nodes_with_ids
        )


def _extract_units(matcher: Matcher, texts: Ragged) -> pa.Array:
    units = matcher.units(texts)
    sets = build_shingle_sets(units, matcher.width, matcher.min_words)
    non_empty = np.flatnonzero(sets.sizes)
    sets = Ragged.from_sizes(sets.values, sets.sizes[non_empty])
    list_offsets = np.searchsorted(units.bounds[non_empty], texts.bounds)
    text_starts = np.repeat(texts.bounds[:-1], np.diff(list_offsets))
    unit_structs = to_struct_array(
        start=units.bounds[non_empty] - text_starts,
        stop=units.bounds[non_empty + 1] - text_starts,
        size=sets.sizes,
        digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        routes=matcher.routes(sets),
    )
    return to_list_array(list_offsets, unit_structs)


def _find_key_collisions(nodes: DataFrame, work_dir: Folder) -> DataFrame:
    """Return candidate edges from each node to the lowest node id that shares each of its keys.

    If two nodes share ``needed`` keys, the rarest sorts before ``needed - 1`` others in both. Each
    node can therefore skip that many of its most frequent keys, which come from boilerplate.
    """
    routes = nodes.select("node", F.posexplode("routes").alias("route", "entry"))
    node_keys = routes.selectExpr(
        "node", "route", "entry.needed", "explode(entry.keys) AS key"
    )
    key_counts = aggregate(node_keys, ["key"], holders="count(*)", other="min(node)")
    shared_keys = materialise(work_dir, key_counts.filter("holders > 1"))
    collisions = aggregate(
        node_keys.join(shared_keys, "key"),
        ["node", "route", "needed"],
        hits="sort_array(collect_list(struct(holders, key, other)))",
    )
    prefix_filter_sql = (
        "slice(hits.other, 1, int(greatest(size(hits) - needed + 1, 0)))"
    )
    return collisions.selectExpr(
        "node", f"explode(array_distinct({prefix_filter_sql})) AS other"
    )


def _find_oversized_groups(members: DataFrame, work_dir: Folder) -> DataFrame:
    """Return the groups that are too large for one task, with their number of ``chunks``."""
    chunk_counts = aggregate(
        members, ["group"], chunks=f"ceil({_WEIGHT_SQL} / {CHUNK_WEIGHT})"
    )
    return materialise(work_dir, chunk_counts.filter("chunks > 1"))


def _with_chunk(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    with_chunk_counts = members.join(oversized_groups, "group", "left").fillna(
        1, "chunks"
    )
    return add_columns(with_chunk_counts, chunk="pmod(xxhash64(node), chunks)")


def _explode_tiles_sql(partners: str) -> str:
    return f"explode(transform({partners}, it -> sort_array(array(chunk, it))))"


def _link_groups(members: DataFrame, matcher: Matcher, work_dir: Folder) -> DataFrame:
    """Compute the connected components of the verified matches within each group."""
    oversized_groups = _find_oversized_groups(members, work_dir)
    is_replicated_sql = f"pmod(xxhash64(node, 'scout'), chunks * {SCOUT_DIVISOR}) = 0"
    within_chunk_tiles = add_columns(
        _with_chunk(members, oversized_groups),
        tile=f"explode(if({is_replicated_sql}, sequence(0, chunks - 1), array(chunk)))",
        component="node",
    )
    components = connected_components(
        _link_tiles(within_chunk_tiles, matcher), work_dir
    )
    if oversized_groups.isEmpty():
        return components

    oversized_members = with_component(
        members.join(oversized_groups, "group", "left_semi"), components
    )
    chunk_layout = aggregate(
        aggregate(oversized_members, ["group", "component"], weight=_WEIGHT_SQL),
        ["group"],
        core="max_by(component, weight)",
        core_chunks=f"ceil(max(weight) / {CHUNK_WEIGHT})",
        loose_chunks=f"ceil((sum(weight) - max(weight)) / {CHUNK_WEIGHT})",
    )
    rechunked = add_columns(
        oversized_members.join(
            materialise(work_dir, chunk_layout.filter("loose_chunks > 0")), "group"
        ),
        chunk="""if(component = core, loose_chunks + pmod(xxhash64(node), core_chunks),
                    pmod(xxhash64(node), loose_chunks))""",
        partners="sequence(0, loose_chunks + if(component = core, 0, core_chunks) - 1)",
    )
    cross_chunk_tiles = add_columns(
        rechunked, tile=_explode_tiles_sql("array_remove(partners, chunk)")
    )
    return connected_components(
        _link_tiles(cross_chunk_tiles, matcher).union(components), work_dir
    )


def _link_tiles(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Run the matcher on each tile, starting from known components. Return one edge per member."""

    def link_tile(columns: dict, sets: Ragged) -> pa.RecordBatch:
        _, first_indices, inverse = np.unique(
            columns["component"], return_index=True, return_inverse=True
        )
        labels = first_indices[inverse]
        nodes = np.array(columns["node"])
        matcher.link(sets, labels)
        return pa.record_batch({"node": nodes, "other": nodes[labels]})

    tiles = members.select("group", "tile", "node", "component", "text")
    return map_tiles(tiles, matcher.width, link_tile, "node long, other long")
