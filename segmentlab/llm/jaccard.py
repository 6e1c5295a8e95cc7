"""An exact similarity self-join of documents on their word shingles.

Signature trees find the similar pairs. A single tree over the whole corpus would have every bit
set near its root, so documents are first blocked into neighbourhoods. Blocking never separates
similar documents: if shingles are hashed into more buckets than two similar sets can have
differences, some of their buckets must be identical (the pigeonhole principle).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.llm.frames import attach, document_key, materialise, cast_to_key_type
from segmentlab.llm.neighbourhoods import (
    cluster_units,
    find_neighbourhoods,
    replicate_to_tiles,
    map_tiles,
)
from segmentlab.llm.ragged import Ragged, to_list_array, to_struct_array
from segmentlab.llm.shingles import as_ratio, mix64
from segmentlab.llm.signature_tree import SignatureTree
from segmentlab.sources.storage import (
    create_scratch_folder,
    temporary_folder,
    generate_unique_name,
)

# A set's size class determines its number of buckets. Size classes grow by this factor.
CLASS_GROWTH = 1.5

# Buckets per possible difference. The extra ones separate documents that share only a passage.
PARTS_PER_DIFFERENCE = 1.15


@dataclass(frozen=True)
class TreeMatcher:
    """Matches whole texts by blocking on shingle buckets and linking with signature trees."""

    threshold: Fraction
    width: int
    min_words: int = 1

    def units(self, texts: Ragged) -> Ragged:
        """Return the texts unchanged, as each whole text is one matching unit."""
        return texts

    def routes(self, sets: Ragged) -> pa.Array:
        """Return bucket hashes per set and size class, and how many a similar set must share."""
        offsets, min_matches, keys = [0], [], []
        for tokens in sets:
            for max_size, n_buckets, max_differences in self._classes(len(tokens)):
                bucket_hashes = mix64(
                    np.arange(n_buckets, dtype=np.uint64) + (max_size << 32)
                )
                np.add.at(bucket_hashes, (tokens % n_buckets).view(np.int64), tokens)
                keys.append(bucket_hashes)
                min_matches.append(n_buckets - max_differences)
            offsets.append(len(keys))
        hashes = Ragged.from_rows(keys, np.uint64).to_lists()
        return to_list_array(
            offsets,
            to_struct_array(needed=pa.array(min_matches, pa.int64()), keys=hashes),
        )

    def link(self, sets: Ragged, labels: np.ndarray) -> None:
        """Merge the component labels of similar sets in place."""
        SignatureTree(sets).link(self.threshold, labels)

    def _classes(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield the possible size classes of the smaller of this set and a similar one.

        Each is a tuple of (maximum set size, bucket count, maximum number of differing tokens).
        """
        numer, denom = self.threshold.as_integer_ratio()
        max_size = 0
        while max_size < size:
            max_size = math.ceil(max_size * CLASS_GROWTH) + 1
            if max_size * denom >= size * numer:
                n_buckets = (
                    int(max_size * (denom - numer) // numer * PARTS_PER_DIFFERENCE) + 1
                )
                other_size = max_size if max_size < size else size * denom // numer
                yield max_size, n_buckets, (size + other_size) * (denom - numer) // (
                    denom + numer
                )


def jaccard_components(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    A document's set is its distinct shingles of ``width`` words, with A to Z lowercased; a shorter
    text is one shingle. Documents are linked if their Jaccard similarity is ``threshold`` or more.
    ``component_id`` is the smallest id in the connected component; ``kept`` flags that document.

    A null or blank text has no shingles and no links. Null ids sort last. Duplicate rows are
    preserved and get the same values. Empty input gives empty output, and existing columns with
    the three names are replaced. Shingles are compared by 64-bit hash regardless of text length.
    """
    key = document_key()

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.coalesce(match["size"], F.lit(0)),
            "component_id": F.coalesce(match["leader"]["doc_id"], "doc_id"),
            "kept": match["leader"].eqNullSafe(match["document"]),
        }

    return attach(docs, key, _cluster_documents(docs, threshold, width), build_columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_components`` component, keeping its first document."""
    key_col = generate_unique_name()
    duplicates = _cluster_documents(docs, threshold, width).filter("document != leader")
    keyed_docs = docs.withColumn(key_col, cast_to_key_type(document_key(), duplicates))
    representatives = keyed_docs.join(
        duplicates.select(F.col("document").alias(key_col)), key_col, "left_anti"
    )
    return representatives.dropDuplicates([key_col]).drop(key_col)


def jaccard_links(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return the ``jaccard_components`` edges: ``doc_id``, a later ``other_id`` and ``jaccard``.

    Documents with identical sets are each linked to the first of them, which represents them in
    all other edges. All of those edges are returned, so n near-duplicates can give O(n^2) rows.
    """
    spark = docs.sparkSession
    matcher = TreeMatcher(as_ratio(threshold), width)
    with temporary_folder(spark) as temp_folder:
        units, nodes, members = find_neighbourhoods(docs, matcher, temp_folder)
        representatives = nodes.selectExpr("node", "digest", "first.document AS first")
        tiles = replicate_to_tiles(members, temp_folder).select(
            "group", "tile", "chunk", "node", "text"
        )
        find_links = partial(_find_tile_links, matcher.threshold)
        node_links = map_tiles(
            tiles, width, find_links, "node long, other long, jaccard double"
        )
        other_docs = representatives.selectExpr("node AS other", "first AS document")
        near_matches = node_links.join(representatives, "node").join(
            other_docs, "other"
        )
        exact_matches = (
            units.join(representatives, "digest").filter("document != first").distinct()
        )
        endpoints = "least(first, document).doc_id", "greatest(first, document).doc_id"
        links = near_matches.selectExpr(*endpoints, "jaccard").union(
            exact_matches.selectExpr(*endpoints, "1D")
        )
        return materialise(
            create_scratch_folder(spark), links.toDF("doc_id", "other_id", "jaccard")
        )


def _find_tile_links(
    threshold: Fraction, columns: dict, sets: Ragged
) -> pa.RecordBatch:
    """Find similar pairs across a tile's two chunks, or within the chunk if it has only one."""
    nodes, (low_chunk, high_chunk) = np.array(columns["node"]), columns["tile"][0]
    sides = nodes if low_chunk == high_chunk else np.array(columns["chunk"])
    a, b, overlap = np.hstack(
        [np.empty((3, 0), int), *SignatureTree(sets).pairs(threshold, sides)]
    )
    jaccard = overlap / (sets.sizes[a] + sets.sizes[b] - overlap)
    return pa.record_batch({"node": nodes[a], "other": nodes[b], "jaccard": jaccard})


def _cluster_documents(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    spark = docs.sparkSession
    with temporary_folder(spark) as temp_folder:
        units = cluster_units(
            docs, TreeMatcher(as_ratio(threshold), width), temp_folder
        )
        return materialise(
            create_scratch_folder(spark),
            units.select("document", "size", "leader").distinct(),
        )
