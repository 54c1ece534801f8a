"""Connected components: union-find within tasks, and large-star and small-star steps (Kiveris, 2014) across tasks."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.columns import allow_skew_join
from macrotide.llm.scratch import ScratchDir

# Approximate number of edges a task processes in one union-find pass.
EDGES_PER_BLOCK = 200_000


def connected_components(
    edges: DataFrame, scratch: ScratchDir, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Reduce edges (``node``, ``root``) to a star forest: one edge from each node to its component's minimum node.

    The minimum node has no row of its own. The iteration count is logarithmic in component size, the edge count
    never grows, and no task holds more than one block of edges, regardless of component size.
    """
    while True:
        edges = scratch.table(edges)
        blocks = edges.coalesce(max(1, math.ceil(edges.count() / block_links)))
        edges = scratch.table(
            blocks.mapInArrow(
                partial(_contract_blocks, block_links), "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _contract_blocks(
    block_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= block_links:
            yield _local_components(pa.concat_batches(block))
            block = []
    if block:
        yield _local_components(pa.concat_batches(block))


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find one block's components by merging each root into its smallest adjacent root until no edge spans two."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each node's incoming edges to the smallest node it points to."""
    parents = allow_skew_join(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    return edges.join(parents, "root", "left").selectExpr(
        "node", "coalesce(least, root) as root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    parents = allow_skew_join(edges.groupBy("node").agg(F.min("root").alias("least")))
    return (
        edges.join(parents, "node")
        .selectExpr("if(root = least, node, root) as node", "least as root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple roots and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        F.count_if("is_leaf").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 and links > 1").count() == 0
