"""Distributed connected components for graphs of any size with bigint node ids.

Following Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), two steps alternate until every
component is a star rooted at its smallest node. The iteration count is logarithmic in the longest path length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsift.llm.frames import broadcast_or_salted_join
from msgsift.runtime import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each `node` to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), roots = np.split(endpoints, 2), np.arange(len(nodes))
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield to_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(batches).columns)
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges from a `node` to a smaller `root`, link each non-root node to the smallest node in its component.

    Edges are partitioned by their larger endpoint and never grow in number, so a giant component spans all tasks.
    """
    edges = materialize(edges.select("node", "root"))
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        star_edges = materialize(
            edges.repartition(n_partitions, "node").mapInArrow(_contract, EDGE_SCHEMA)
        )
        endpoints = star_edges.select(
            F.stack(F.lit(2), "node", "root", "root", F.lit(None)).alias(
                "root", "onward"
            )
        )
        node_stats = endpoints.groupBy("root").agg(
            F.min("onward").alias("onward"), F.count("*").alias("n")
        )
        internal_nodes = materialize(
            node_stats.filter(F.isnotnull("onward") & (F.col("n") > 1)).drop("n")
        )
        if internal_nodes.count() == 0:
            return star_edges
        joined_df = broadcast_or_salted_join(
            star_edges, internal_nodes, ["root"], "node", "left"
        )
        edges = joined_df.select("node", F.coalesce("onward", "root").alias("root"))
