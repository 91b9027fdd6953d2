"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from reelmarket.operators.joins import lookup_join
from reelmarket.scratch import materialize, materialize_and_measure


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node in ``edges(node, target)`` to the terminal node of its chain.

    Each node may have at most one outgoing edge. Returns ``node``, its final ``target`` and the
    ``hops`` to it; the last two are null if the chain enters a cycle. Self-loops are dropped.

    Pointer jumping doubles the distance covered in each iteration. A long chain contains chains
    of every shorter length, so once an iteration resolves nothing new, only cycles remain.
    """
    unresolved_count_expr = count_if(~col("ended"))
    initial_chains = edges.filter(col("node") != col("target")).select(
        "node", "target", lit(1).cast("long").alias("hops"), lit(False).alias("ended")
    )
    chains, unresolved_count = materialize_and_measure(
        _jump_pointers(initial_chains), unresolved_count_expr
    )
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        chains, unresolved_count = materialize_and_measure(
            _jump_pointers(chains), unresolved_count_expr
        )
    return chains.select(
        "node",
        *(when(col("ended"), col(name)).alias(name) for name in ("target", "hops"))
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Point every node at the target of its target."""
    successors = chains.toDF("target", "next_target", "next_hops", "next_ended")
    return lookup_join(chains, successors, "target", "left").select(
        "node",
        coalesce("next_target", "target").alias("target"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)``, where ``root`` is the smallest node in the connected component.

    ``edges(node, target)`` is treated as undirected. Root nodes have no row of their own.

    As in Boruvka's algorithm, each node attaches to its smallest neighbour, if that is smaller
    than itself; the resulting trees are contracted to their roots; and edges between trees carry
    over to the next iteration. A root with no children is merged in that next iteration, so every
    two iterations at least halve the node count. High-degree nodes only pass through partial
    aggregations and skew-tolerant joins.
    """
    active_edges = _orient_edges(edges)
    components = None
    while True:
        parents = materialize(
            active_edges.groupBy("node").agg(F.min("target").alias("target"))
        )
        roots = resolve_chains(parents).select("node", col("target").alias("root"))
        components = (
            roots
            if components is None
            else materialize(
                _replace_with_roots(components, "root", roots).union(roots)
            )
        )
        contracted_edges = _orient_edges(
            _replace_with_roots(
                _replace_with_roots(active_edges, "node", roots), "target", roots
            )
        )
        active_edges, edge_count = materialize_and_measure(
            contracted_edges.distinct(), count("*")
        )
        if edge_count == 0:
            return components


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from its larger node to its smaller one."""
    return edges.filter(col("node") != col("target")).select(
        greatest("node", "target").alias("node"),
        least("node", "target").alias("target"),
    )


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(df, roots.toDF(node_col, "_root"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_root", node_col)).select(
        *df.columns
    )
