"""Distributed connected components for graphs of any size.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) shorten all
paths in a logarithmic number of iterations and never add edges. They use aggregations and joins, so a high-degree node
is reduced map-side and split in the join. After each iteration, tasks also contract their own partition of the graph,
a bounded number of edges at a time, which eliminates most iterations.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.operators.skew import join_summary
from spendlens.session import release


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null long columns. Nodes that are their own root are omitted.
    """
    edges = corpus.staged(edges.toDF("node", "root"))
    while True:
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        contracted_df = edges.coalesce(n_tasks).mapInArrow(
            partial(_contract_partition, max_edges=edges_per_task), edges.schema
        )
        forest_df = corpus.staged(contracted_df)
        release(edges)
        if _is_star_forest(forest_df):
            return forest_df
        edges = corpus.staged(_small_star(_large_star(forest_df)))
        release(forest_df)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    nodes_df = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, points)")
    return (
        nodes_df.groupBy("end")
        .agg(F.expr("max(points) = 1 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour. Edges always point from larger to smaller."""
    joined_df = join_summary(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_summary(edges, _get_min_neighbours(edges), ["node"], "inner")
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _contract_partition(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [column.to_numpy() for column in batch.columns]]
        )
        while edge_buffer.shape[1] >= max_edges:
            yield _build_star_edges(edge_buffer[:, :max_edges])
            edge_buffer = edge_buffer[:, max_edges:]
    yield _build_star_edges(edge_buffer)


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return edges linking each non-root node directly to its component's minimum. ``edges`` has shape ``(2, n)``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )
