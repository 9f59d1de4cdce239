"""Local and distributed connected components of an undirected graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from leafstack.llm.execution import write_checkpoint


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component_id``, the smallest node in its component.

    The smallest node itself has no output row. In each iteration, every node picks its smallest neighbour as its
    parent and edges are rewired to the parents, until every component is a star. A path of n nodes takes about log n
    iterations. Both sides of each join are checkpointed, so adaptive query execution can split the skewed partitions
    of high-degree nodes.
    """
    edges_df = write_checkpoint(
        _orient_edges(edge_list_df.toDF("a", "b")).drop("a", "b").distinct()
    )
    while True:
        parents_df = write_checkpoint(
            edges_df.groupBy("node").agg(F.min("target").alias("parent"))
        )
        grandparents_df = parents_df.toDF("target", "grandparent")
        rewired_df = (
            edges_df.join(parents_df, "node")
            .join(grandparents_df, "target", "left")
            .selectExpr(
                "if(target = parent, node, parent) AS a",
                "coalesce(grandparent, target) AS b",
                "target != parent OR grandparent IS NOT NULL AS moved",
            )
        )
        edges_df = write_checkpoint(
            _orient_edges(rewired_df)
            .groupBy("node", "target")
            .agg(F.max("moved").alias("moved"))
        )
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("node", col("target").alias("component_id"))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("a != b").withColumns(
        {"node": greatest("a", "b"), "target": least("a", "b")}
    )
