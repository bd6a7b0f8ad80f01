"""Distributed connected components, computed without collecting the edges in one place."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from funnelcast.operators.skew import lookup_join
from funnelcast.runtime import checkpoint


class UnionFind:
    """Union-find over the rows of a single task, which lets the task emit fewer edges than it has rows."""

    def __init__(self, rows: int):
        self.roots = np.arange(rows)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each row pair. Afterwards ``roots`` maps each row to its component's first row."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``node``-``other`` edges, return each non-root ``node`` with its ``root``, the component's smallest node.

    Alternates large-star and small-star steps until every component is a star, which takes a
    logarithmic number of rounds even for chains (Kiveris et al., 2014). A high-degree node's minimum neighbour is
    aggregated map-side and joined back to its edges, so they are never collected in one task.
    """
    edges = _canonicalize_edges(edges)
    while True:
        symmetric_edges = edges.unionByName(
            edges.select(col("other").alias("node"), col("node").alias("other"))
        )
        bounds = checkpoint(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("least"), F.max("other").alias("most")
            )
        )
        non_roots = bounds.filter("least < node")
        if not non_roots.filter("least < most").count():
            return edges.withColumnRenamed("other", "root")

        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star = lookup_join(
            edges, non_roots.select(col("node").alias("other"), "least"), ["other"]
        )
        edges = checkpoint(
            large_star.select("node", coalesce("least", "other").alias("other"))
        )

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = checkpoint(
            edges.groupBy("node").agg(F.min("other").alias("least"))
        )
        small_star = lookup_join(edges, min_neighbours, ["node"], "inner").select(
            col("other").alias("node"), "least"
        )
        edges = _canonicalize_edges(
            small_star.unionByName(min_neighbours).withColumnRenamed("least", "other")
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return checkpoint(edges.filter("node != other").select(*endpoints).distinct())


def with_component_ids(rows: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum ``id_column`` value in each row's component. ``node`` must not be null."""
    with_roots = lookup_join(rows, connected_components(edges), ["node"])
    with_roots = checkpoint(with_roots.withColumn("root", coalesce("root", "node")))
    component_ids = checkpoint(
        with_roots.groupBy("root").agg(F.min(id_column).alias("component_id"))
    )
    return lookup_join(with_roots, component_ids, ["root"]).drop("root")
