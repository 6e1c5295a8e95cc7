"""Find near-duplicate embeddings with an exact range join on angular distance.

Each vector's primary cell is the Voronoi cell of its nearest pivot. If a neighbour within the
radius belongs to another cell, then by the triangle inequality that cell's pivot is at most two
radii further away than the primary pivot, and the cell boundary is at most one radius away. The
vector is replicated only to those cells, and each cell joins its primary vectors with each other
and with its replicas. Large cells are split into blocks to bound memory per task.

Pruning effectiveness depends on the data. If vectors are spread uniformly over many dimensions,
all pivots are roughly equidistant, no cells are pruned, and the cost is quadratic in the row count.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.llm.components import (
    connected_components,
    merge_components,
    with_representative,
)
from segmentlab.llm.frames import attach, materialise
from segmentlab.llm.ragged import Ragged
from segmentlab.llm.tasks import map_slices
from segmentlab.sources.storage import Folder, create_scratch_folder, temporary_folder

# Element budgets for all pivots, one block of vectors, and one batch of cosine similarities.
PIVOT_VALUES = 1 << 20
BLOCK_VALUES = 1 << 20
PRODUCT_VALUES = 1 << 20

# Tolerance for rounding error in an angle computed from a cosine near 1.
_ANGLE_MARGIN = 1e-6

_VALID_EMBEDDING_SQL = """exists(embedding, it -> it != 0)
    AND forall(embedding, it -> it IS NOT NULL AND abs(it) < double('Infinity'))"""


def cosine_components(
    vectors: DataFrame, threshold: float = 0.9, cell_rows: int = 4096
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with
    that id. One pivot is sampled per ``cell_rows`` distinct vectors; this only affects performance.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Identical vectors are deduplicated before the join and
    always linked, so a row's duplicates count towards ``n_links``. Null ids are ignored when taking
    the minimum. Empty input produces empty output, and existing output columns are replaced.
    """
    spark = vectors.sparkSession
    digest = F.expr(
        f"""struct(xxhash64(embedding) AS low, xxhash64(size(embedding), embedding) AS high,
                   coalesce({_VALID_EMBEDDING_SQL}, false) AS usable)"""
    )
    valid_df = vectors.select(digest.alias("digest"), "vec_id", "embedding").filter(
        "digest.usable"
    )
    agg_exprs = {
        "first": "min(vec_id)",
        "copies": "count(*)",
        "embedding": "any_value(embedding)",
    }
    with temporary_folder(spark) as work_dir:
        distinct_df = aggregate(valid_df, ["digest"], **agg_exprs)
        nodes_df = materialise(
            work_dir, add_columns(distinct_df, node="monotonically_increasing_id()")
        )
        tiles_df = _assign_tiles(
            nodes_df, _sample_pivots(nodes_df, cell_rows), threshold, work_dir
        )
        joined_df = tiles_df.groupBy("cell", "tile").applyInArrow(
            lambda tile: _join_tile(threshold, tile),
            "node long, other long, links long",
        )
        edges_df = materialise(work_dir, joined_df)
        components_df = connected_components(edges_df, work_dir)
        labelled_df = with_representative(
            nodes_df.drop("embedding"), components_df, "first", work_dir
        )
        counts_df = labelled_df.join(
            aggregate(edges_df, ["node"], links="sum(links)"), "node", "left"
        )
        n_links = "copies - 1 + coalesce(links, 0) AS n_links"
        linked_df = counts_df.selectExpr("digest", "leader", n_links).filter(
            "n_links > 0"
        )
        linked_df = materialise(create_scratch_folder(spark), linked_df)

    def build_output_columns(node: Column) -> dict[str, Column]:
        component = F.coalesce(node["leader"], "vec_id")
        return {
            "n_links": F.coalesce(node["n_links"], F.lit(0)),
            "component_id": component,
            "kept": component.eqNullSafe(F.col("vec_id")),
        }

    return attach(vectors, digest, linked_df, build_output_columns)


def cells_to_join(
    pivots: dict[int, np.ndarray], threshold: float, vectors: Ragged
) -> pa.Array:
    """Return each vector's primary cell, followed by the cells it is replicated to.

    ``pivots`` is keyed by dimension. For each pair of cells, vectors are replicated in only one
    direction, which alternates between pairs to balance the load.
    """
    radius = math.acos(threshold) + _ANGLE_MARGIN
    cells = [np.zeros(1, np.int64)] * len(vectors)
    for dim, centres in pivots.items():
        rows = np.flatnonzero(vectors.sizes == dim)
        cell_ids = np.arange(len(centres))
        for batch in np.array_split(
            rows, 1 + len(rows) * len(centres) // PRODUCT_VALUES
        ):
            points = _l2_normalise(vectors.take(batch).values.reshape(-1, dim))
            cosines = np.clip(points @ centres.T, -1, 1)
            angles = np.arccos(cosines)
            primary_cells = cosines.argmax(axis=1, keepdims=True)
            is_candidate = angles <= angles.min(axis=1, keepdims=True) + 2 * radius
            is_candidate &= (
                _angles_to_boundaries(
                    cosines, centres[primary_cells.ravel()] @ centres.T
                )
                <= radius
            )
            replica_masks = is_candidate & (
                ((primary_cells + cell_ids) % 2 == 0) == (primary_cells < cell_ids)
            )
            for row, primary_cell, replica_mask in zip(
                batch, primary_cells, replica_masks
            ):
                cells[row] = np.concatenate([primary_cell, cell_ids[replica_mask]])
    return Ragged.from_rows(cells, np.int64).to_lists()


def _angles_to_boundaries(cosines: np.ndarray, pivot_cosines: np.ndarray) -> np.ndarray:
    """Return lower bounds on the angles from each vector to the boundaries of its primary cell.

    A boundary is the hyperplane midway between the primary pivot and another pivot. The arguments
    are the cosine similarities of the vectors, and of their primary pivots, to all pivots.
    """
    cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
    chords = np.sqrt(np.maximum(2 - 2 * pivot_cosines, 0)) + _ANGLE_MARGIN
    return np.arcsin(np.minimum(cosine_gaps / chords, 1))


def _sample_pivots(nodes_df: DataFrame, cell_rows: int) -> dict[int, np.ndarray]:
    """Return a deterministic sample of the vectors, L2-normalised and keyed by dimension."""
    n_nodes, max_dim = nodes_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    n_pivots = min(math.ceil(n_nodes / cell_rows), PIVOT_VALUES // max_dim)
    # Downsample to a small multiple of ``n_pivots`` first, or every task would send that many rows.
    candidates_df = nodes_df.filter(
        f"pmod(digest.high, {1 + n_nodes // (4 * n_pivots + 16)}) = 0"
    )
    sample = [row.embedding for row in candidates_df.orderBy("digest").take(n_pivots)]
    return {
        dim: _l2_normalise(
            np.array([vector for vector in sample if len(vector) == dim])
        )
        for dim in set(map(len, sample))
    }


def _assign_tiles(
    nodes_df: DataFrame, pivots: dict, threshold: float, work_dir: Folder
) -> DataFrame:
    """Replicate each vector to every tile (block pair) it belongs to. Primary blocks come first."""
    assign_cells = partial(cells_to_join, pivots, threshold)
    cells = map_slices(
        nodes_df.sparkSession, "embedding", assign_cells, "array<long>"
    ).alias("cells")
    dim = F.size("embedding").alias("length")
    assigned_df = materialise(
        work_dir, nodes_df.select("node", "copies", "embedding", dim, cells)
    )
    members_df = assigned_df.select("*", F.posexplode("cells").alias("turn", "pivot"))
    members_df = add_columns(
        members_df, cell="struct(length, pivot)", resident="turn = 0"
    )
    block_counts_df = aggregate(
        members_df,
        ["cell"],
        homes=f"ceil(sum(if(resident, length, 0)) / {BLOCK_VALUES})",
        guests=f"ceil(sum(if(resident, 0, length)) / {BLOCK_VALUES})",
    )
    block_pairs_df = add_columns(
        members_df.join(
            materialise(work_dir, block_counts_df.filter("homes > 0")), "cell"
        ),
        block="if(resident, pmod(xxhash64(node), homes), homes + pmod(xxhash64(node), guests))",
        partner="explode(sequence(0, homes + if(resident, guests, 0) - 1))",
    )
    tile_expr = (
        "struct(least(block, partner) AS low, greatest(block, partner) AS high) AS tile"
    )
    return block_pairs_df.selectExpr(
        "cell", tile_expr, "block", "node", "copies", "embedding"
    )


def _join_tile(threshold: float, members: pa.Table) -> pa.Table:
    """Return the link count and local component representative of each linked node in a tile."""
    tile = members["tile"][0].as_py()
    members = members.sort_by("block")
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    vectors_f64 = _rescale_vectors(
        pc.list_flatten(members["embedding"]).to_numpy().reshape(len(nodes), -1)
    )
    norms = np.linalg.norm(vectors_f64, axis=1)
    unit_f32 = _l2_normalise(vectors_f64).astype(np.float32)
    tolerance = (vectors_f64.shape[1] + 4) * float(np.finfo(np.float32).eps)
    blocks = members["block"].to_numpy()
    low_stop = np.searchsorted(blocks, tile["low"], "right")
    high_start = np.searchsorted(blocks, tile["high"])

    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    step = math.isqrt(PRODUCT_VALUES)
    for row_start in range(0, low_stop, step):
        for col_start in range(max(row_start, high_start), len(nodes), step):
            cosines = (
                unit_f32[row_start : min(row_start + step, low_stop)]
                @ unit_f32[col_start : col_start + step].T
            )
            candidates = np.flatnonzero(cosines >= threshold - tolerance)
            src = row_start + candidates // cosines.shape[1]
            dst = col_start + candidates % cosines.shape[1]
            is_linked = src < dst
            for pair in np.flatnonzero(
                is_linked & (cosines.take(candidates) < threshold + tolerance)
            ):
                i, j = src[pair], dst[pair]
                is_linked[pair] = (
                    vectors_f64[i] @ vectors_f64[j] / (norms[i] * norms[j]) >= threshold
                )
            src, dst = src[is_linked], dst[is_linked]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            merge_components(labels, src, dst)
    return pa.table(
        {"node": nodes, "other": nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines and keeping squares finite."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
