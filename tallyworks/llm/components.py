"""Connected components of a graph that may be too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, size

from tallyworks.llm.corpus import staged

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has the same two columns. In each iteration, tasks contract their partition of the edges to stars,
    and pointer jumping then moves every node to its root's root. Edges are partitioned by ``node``, so the root of
    a huge component is never a grouping key, and adaptive query execution handles its skew in the join.
    """
    edges = staged(edges)
    while True:
        partitioned = edges.repartition(
            max(math.ceil(edges.count() / links_per_task), 1), "node"
        )
        stars = partitioned.mapInArrow(_contract_to_stars, EDGE_SCHEMA)
        roots_by_node = staged(
            stars.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        next_roots = roots_by_node.select(
            col("node").alias("root"), array_min("roots").alias("next")
        )
        jumps = roots_by_node.withColumn("root", explode("roots")).join(
            next_roots, "root", "left"
        )
        not_converged = col("next").isNotNull() | (size("roots") > 1)
        edges = staged(
            jumps.select(
                "node",
                coalesce("next", "root").alias("root"),
                not_converged.alias("unsettled"),
            )
        )
        if edges.where("unsettled").isEmpty():
            return edges.drop("unsettled")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
