"""Connected components of an undirected graph, by randomised contraction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import skew_join
from starsift.sources.workspace import materialize, materialize_with_metrics

# At or below this edge count, single-task union-find is faster than starting another contraction round.
MAX_UNION_FIND_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Given materialized edges between nodes ``a`` and ``b``, return each ``node`` and its ``component`` label.

    Each round assigns every node to the lowest-hash node among itself and its neighbours, then contracts
    the graph to the edges between these groups (Bögeholz, Brand and Todor, 2020). A fraction of the nodes
    is eliminated per round, so even a long chain needs only logarithmically many rounds. Once at most
    ``max_union_find_edges`` edges remain, they are labelled with union-find.
    """
    levels = []
    while True:
        assignments = materialize(_assign_components(edges, seed=len(levels)))
        levels.append(assignments)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, assignments), edges=F.count("*")
        )
        if metrics["edges"] <= max_union_find_edges:
            break
    if metrics["edges"]:
        levels.append(
            materialize(
                edges.coalesce(1).mapInArrow(_label_with_union_find, assignments.schema)
            )
        )
    labels = levels.pop()
    for assignments in reversed(levels):
        relabelled = skew_join(
            assignments, labels.toDF("component", "coarser"), ["component"], "left"
        )
        labels = relabelled.select(
            "node", F.coalesce("coarser", "component").alias("component")
        )
    return labels


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    return edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    node = F.col("node")
    neighbour = F.col("neighbour")
    candidate = F.when(hash_node(node) < hash_node(neighbour), node).otherwise(
        neighbour
    )
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min_by(candidate, hash_node(candidate)).alias("component"))
    )


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    labelled = edges
    for endpoint in ("a", "b"):
        labelled = skew_join(
            labelled,
            assignments.toDF(endpoint, f"group_{endpoint}"),
            [endpoint],
            keys_like=edges,
        )
    group_cols = ("group_a", "group_b")
    cross_group_edges = labelled.filter("group_a <> group_b")
    return cross_group_edges.select(
        F.least(*group_cols).alias("a"), F.greatest(*group_cols).alias("b")
    ).distinct()


def _label_with_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    labels = {"node": list(parents), "component": [find_root(node) for node in parents]}
    yield pa.record_batch(
        {name: pa.array(nodes, batch["a"].type) for name, nodes in labels.items()}
    )
