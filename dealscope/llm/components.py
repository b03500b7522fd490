"""Distributed connected components over an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import Batches
from dealscope.operators.skew import fits_broadcast
from dealscope.runtime import materialize

EDGE_SCHEMA = "node long, parent long"
LINKS_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the smallest node in its connected component.

    Input edges (``node``, ``parent``) are undirected and may include duplicates and self-loops. Edges with a null
    endpoint are ignored. Each iteration rewires edges to their endpoints' smallest parents, halving path lengths,
    and each task contracts its edges into stars before the shuffle. Edges are partitioned by their larger endpoint,
    so the centre of a large star does not become a hot key. Once the edges fit in one task's buffer, a single
    contraction replaces the remaining iterations.
    """
    edges = edges.select(
        F.col("node").cast("long"), F.col("parent").cast("long")
    ).filter("node != parent")
    edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        edges = materialize(edges.repartition("node").distinct())
        if edges.count() <= LINKS_IN_MEMORY:
            return materialize(
                edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA)
            )
        non_star_nodes = materialize(_find_non_star_nodes(edges))
        if non_star_nodes.isEmpty():
            return edges
        non_star_nodes = non_star_nodes.hint(
            "broadcast" if fits_broadcast(non_star_nodes) else "merge"
        )
        rewired = edges.join(non_star_nodes.toDF("node", "least"), "node", "left")
        rewired = rewired.join(
            non_star_nodes.toDF("parent", "onward"), "parent", "left"
        )
        # Keep each node's edge to its smallest parent, and connect its other parents to that parent instead.
        rewired = rewired.selectExpr(
            "IF(least < parent, least, node) AS node",
            "coalesce(onward, parent) AS parent",
        )
        edges = rewired.mapInArrow(_contract_edges, EDGE_SCHEMA)


def with_component(rows: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag for rows whose ``key`` equals it. Null keys are kept as singletons."""
    labelled = rows.join(components.toDF(key, "component_id"), key, "left")
    return labelled.withColumns(
        {
            "component_id": F.coalesce("component_id", key),
            "kept": F.isnull("component_id"),
        }
    )


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``size - 1`` with the smallest node in its connected component."""
    labels = np.arange(size)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
        left, right = labels[left], labels[right]
    return labels


def _contract_edges(batches: Batches) -> Batches:
    """Contract edges into star graphs with the same connectivity."""
    for edges in _buffer_edges(batches):
        nodes, endpoints = np.unique(edges, return_inverse=True)
        roots = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)


def _buffer_edges(batches: Batches) -> Iterator[np.ndarray]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        edge_count += len(batch)
        if edge_count >= LINKS_IN_MEMORY:
            yield np.hstack(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and degree above 1, each with its smallest parent. Star graphs have none."""
    endpoints = edges.selectExpr("stack(2, node, parent, parent, NULL) AS (id, upward)")
    node_stats = endpoints.groupBy("id").agg(
        F.min("upward").alias("least"), F.count("*").alias("links")
    )
    return node_stats.filter("least IS NOT NULL AND links > 1").drop("links")
