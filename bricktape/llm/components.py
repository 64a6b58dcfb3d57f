"""Connected components using per-partition union-find and recursive graph contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.llm.batches import ship_package
from bricktape.llm.corpus import join_lookup, partition_count
from bricktape.storage.scratch import Workspace

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, workspace: Workspace, *, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges ``a, b`` to the smallest node in its component, ``root``.

    Edges are evenly range-partitioned, so one node's edges may span many partitions, and each task
    runs union-find on its own partition. When tasks assign a node different roots, those roots are
    connected in a contracted graph that is solved recursively. Distances at least halve per level.
    """
    ship_package(edges.sparkSession)
    edges, size = workspace.store_measured(edges.select("a", "b"))
    if not size.rows:
        return edges.toDF("node", "root")
    symmetric_edges = edges.union(edges.select("b", "a"))
    partitioned = symmetric_edges.repartitionByRange(
        partition_count(size.rows, links_per_task), "a", "b"
    )
    local_roots = workspace.store(
        partitioned.mapInArrow(_union_find_partition, "node long, root long")
    )
    parents = local_roots.groupBy("node").agg(F.min("root").alias("parent"))
    conflicts = local_roots.join(parents, "node").filter(
        F.col("root") != F.col("parent")
    )
    contracted_edges = conflicts.select(
        F.col("root").alias("a"), F.col("parent").alias("b")
    ).distinct()
    parent_roots = connected_components(
        contracted_edges, workspace, links_per_task=links_per_task
    )
    joined = join_lookup(
        parents, parent_roots.withColumnRenamed("node", "parent"), "parent", how="left"
    )
    return joined.select("node", F.coalesce("root", "parent").alias("root"))


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(src, dst)``.

    Each iteration attaches every root to its smallest adjacent root, then applies path compression.
    """
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def _union_find_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        roots = union_find(len(nodes), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
