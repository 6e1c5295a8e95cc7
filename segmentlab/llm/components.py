"""Connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.llm.frames import materialise
from segmentlab.llm.tasks import prepare_workers
from segmentlab.sources.storage import Folder

# Maximum edges processed in a single task. This many take about 100 MB and one second.
TASK_LINKS = 1_000_000


def merge_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge connected nodes in place, labelling each with the smallest index in its component."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def connected_components(
    links: DataFrame, work_dir: Folder, seed: int = 0
) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given (``node``, ``other``) edges.

    Each round contracts every node into its neighbour with the lowest random rank. This shrinks any
    graph by a constant fraction on average, so even a long chain needs only O(log n) rounds. Rounds
    repeat until the remaining edges fit in one task. A component's id is one of its node ids.
    """
    links = materialise(work_dir, links.select("node", "other").filter("node != other"))
    if links.count() <= TASK_LINKS:
        prepare_workers(links.sparkSession)
        return materialise(
            work_dir,
            links.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            ),
        )

    undirected_df = links.union(links.select("other", "node"))
    min_neighbour_df = aggregate(
        undirected_df, ["node"], other=f"min_by(other, xxhash64({seed}, other))"
    )
    parent_expr = (
        f"if(xxhash64({seed}, other) < xxhash64({seed}, node), other, node) AS parent"
    )
    parents_df = materialise(work_dir, min_neighbour_df.selectExpr("node", parent_expr))
    contracted_df = (
        links.join(parents_df, "node")
        .join(parents_df.toDF("other", "uncle"), "other")
        .selectExpr("least(parent, uncle) AS node", "greatest(parent, uncle) AS other")
    )
    parent_components_df = connected_components(
        contracted_df.distinct(), work_dir, seed + 1
    ).toDF("parent", "component")
    labelled_df = parents_df.join(parent_components_df, "parent", "left")
    return materialise(
        work_dir,
        labelled_df.selectExpr("node", "coalesce(component, parent) AS component"),
    )


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each ``node``'s component. An isolated node forms its own component."""
    return add_columns(
        nodes_df.join(components_df, "node", "left"),
        component="coalesce(component, node)",
    )


def with_representative(
    nodes_df: DataFrame, components_df: DataFrame, rank_col: str, work_dir: Folder
) -> DataFrame:
    """Add ``leader``, the minimum value of ``rank_col`` in each node's component."""
    linked_df = nodes_df.join(components_df, "node")
    leaders_df = materialise(
        work_dir, linked_df.groupBy("component").agg(F.min(rank_col).alias("leader"))
    )
    joined_df = with_component(nodes_df, components_df).join(
        leaders_df, "component", "left"
    )
    return joined_df.withColumn("leader", F.coalesce("leader", rank_col)).drop(
        "component"
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        labels = np.arange(len(nodes))
        merge_components(labels, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
