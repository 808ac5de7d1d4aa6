"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, label)`` row for each node in the edge list ``(a, b)``.

    Two nodes share a label if and only if a path connects them, and the label is a node of their
    component. Nodes that only have self-loops are omitted.

    Each iteration maps every node to the node with the smallest hash among itself and its
    neighbours. This roughly halves even a path graph, so the iteration count is logarithmic.
    Adjacency lists are never collected, and each iteration reads tables materialized in the shared
    directory.
    """
    edges = _materialize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        mapping = materialize(
            _select_leaders(edges, seed=len(contractions)), "contraction"
        )
        contractions.append(mapping)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for mapping in reversed(contractions):
        labels = materialize(_relabel_nodes(mapping, "label", labels), "components")
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "links")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    leader = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), leader.alias("leader"))
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("label"))
    )


def _relabel_nodes(pairs: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    salt_expr = ", ".join(pairs.columns)
    joined_df = lookup_join(
        pairs, labels.toDF(node_col, "moved_to"), [node_col], salt_expr, "left"
    )
    return joined_df.withColumn(node_col, F.coalesce("moved_to", node_col)).select(
        pairs.columns
    )
