"""Connected components of a similarity graph, with edges pruned per task to reduce shuffling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmarket.llm.tasks import Columns, map_batches, store
from reelmarket.operators.graph import find_connected_components
from reelmarket.operators.joins import lookup_join

EDGE_SCHEMA = "node long, target long"


class UnionFind:
    """Union-find over ``range(size)``. It stores one edge per node regardless of how many are
    added, so the pairwise edges within a component never need to be shuffled."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair. Afterwards ``roots`` maps each node to its set's minimum."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, node_ids: np.ndarray) -> Columns:
        """Return an edge from each non-root node to its root, mapping indices to ``node_ids``."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(node_ids)))
        return {"node": node_ids[non_roots], "target": node_ids[self.roots[non_roots]]}


def min_per_component(nodes: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """Return ``(node, least)``: the minimum of ``column`` over each node's connected component.

    ``nodes`` must have one row per ``node``. Nodes with no edge in ``links(node, target)`` are
    omitted.
    """
    forest_edges = store(
        map_batches(links.repartition("node"), _spanning_forest_edges, EDGE_SCHEMA)
    )
    components = find_connected_components(forest_edges)
    roots = components.select(col("root").alias("node"), "root").distinct()
    node_values = store(
        components.union(roots).join(nodes.select("node", column), "node")
    )
    component_mins = store(
        node_values.groupBy("root").agg(F.min(column).alias("least"))
    )
    return lookup_join(
        node_values.select("node", "root"), component_mins, "root"
    ).select("node", "least")


def _spanning_forest_edges(links: pa.RecordBatch) -> Columns:
    endpoints = np.concatenate([links["node"].to_numpy(), links["target"].to_numpy()])
    node_ids, node_indices = np.unique(endpoints, return_inverse=True)
    forest = UnionFind(len(node_ids))
    forest.link(*np.split(node_indices, 2))
    return forest.links(node_ids)
