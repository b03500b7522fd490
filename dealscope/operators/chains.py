"""Root resolution for parent-child hierarchies of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.skew import lookup_join
from dealscope.runtime import materialize

JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``edges`` (one ``parent`` per ``node``) to an ancestor with no parent.

    Returns ``node``, ``parent``, ``root`` and ``hops``; the last two are null if the path leads into a cycle.

    Uses pointer jumping: each pass quadruples the length of every unresolved path, so a chain of n edges
    takes log4(n) passes. Only internal nodes are iterated over; the leaves, usually most of
    the nodes, are resolved by one final jump.
    """
    edges = materialize(edges.select("node", "parent"))
    paths = edges.selectExpr(
        "node", "parent", "parent AS root", "1L AS hops", "false AS ended"
    )
    internal_paths = paths.join(
        edges.selectExpr("parent AS node").distinct(), "node", "left_semi"
    ).drop("parent")
    internal_paths, unresolved_count = _checkpoint_paths(internal_paths)
    while unresolved_count:
        unresolved = internal_paths.filter("NOT ended")
        extended = unresolved
        for _ in range(JUMPS_PER_PASS):
            extended = _extend_paths(extended, internal_paths)
        internal_paths, new_unresolved_count = _checkpoint_paths(
            extended.unionByName(internal_paths.filter("ended"))
        )
        # If any unresolved path led to a root, the shortest would have resolved in this pass. The rest are cyclic.
        if new_unresolved_count == unresolved_count:
            break
        unresolved_count = new_unresolved_count
    return _extend_paths(paths, internal_paths).selectExpr(
        "node",
        "parent",
        "IF(ended, root, NULL) AS root",
        "int(IF(ended, hops, NULL)) AS hops",
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path from its current ``root``, or mark it ``ended`` if there is none."""
    path_lookup = known_paths.selectExpr(
        "node AS root", "struct(root, hops, ended) AS onward"
    )
    updated_columns = {
        "root": F.coalesce("onward.root", "root"),
        "hops": F.expr("hops + coalesce(onward.hops, 0)"),
        "ended": F.expr("coalesce(onward.ended, true)"),
    }
    return (
        lookup_join(paths, path_lookup, ["root"], "left")
        .withColumns(updated_columns)
        .drop("onward")
    )


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    materialized = materialize(paths)
    return materialized, materialized.filter("NOT ended").count()
