"""Connected components for distributed edge lists in Spark and for small graphs within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.joins import join_lookup
from panelwright.scratch import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of a two-column edge list. A component's root is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain. The number of iterations
    is logarithmic in the longest path. Each step is an aggregation and a join that Spark can split across tasks, so no
    single task has to hold all of a node's neighbours.
    """
    src, dst = edge_list[0], edge_list[1]
    edges = edge_list.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while not _is_forest_of_stars(edges := materialise(edges.distinct())):
        large_star = join_lookup(edges, _min_neighbours(edges), {"node": "root"})
        large_star = large_star.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        small_star = join_lookup(large_star, _min_neighbours(large_star), "node")
        child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = small_star.select(child.alias("node"), F.col("lowest").alias("root"))
    return edges


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).count() == 0
