"""Resolve pointer chains to their terminal nodes, where each node has at most one outgoing pointer."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import skew_join
from starsift.sources.workspace import materialize_with_metrics


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Given one ``target`` per unique ``node``, return each ``node`` and the ``end`` of its chain.

    A chain ends at the first node without a pointer or, if it enters a cycle, at the cycle's smallest
    node. Each iteration doubles the path length (pointer jumping) and extends only unresolved paths, so a
    chain of n hops takes about log2(n) iterations.
    """
    unresolved = pointers.select(
        "node", "target", F.col("node").alias("least"), F.lit(False).alias("arrived")
    )
    resolved, hops = [], 1
    while True:
        extended = _extend_paths(
            unresolved, reduce(DataFrame.union, resolved, unresolved)
        )
        paths, counts = materialize_with_metrics(
            extended, arrived=F.count_if("arrived"), total=F.count("*")
        )
        hops *= 2
        resolved.append(paths.filter("arrived"))
        unresolved = paths.filter("NOT arrived")
        if counts["arrived"] == counts["total"]:
            break
        # If no path terminated in this iteration, none ever will. Once the hop count reaches the number of
        # remaining nodes, every path has entered its cycle, and paths starting in a cycle have visited all of it.
        if counts["arrived"] == 0 and hops >= counts["total"]:
            break
    cycle_min_nodes = unresolved.select(
        F.col("node").alias("target"), F.col("least").alias("end")
    )
    cyclic_paths = skew_join(unresolved, cycle_min_nodes, ["target"]).select(
        "node", "end"
    )
    return cyclic_paths.union(
        reduce(DataFrame.union, resolved).select("node", "target")
    )


def _extend_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path with the path starting at its target, tracking the smallest visited node in ``least``."""
    next_paths = all_paths.toDF(
        "target", "onward_target", "onward_least", "onward_arrived"
    )
    return skew_join(paths, next_paths, ["target"], "left").select(
        "node",
        F.coalesce("onward_target", "target").alias("target"),
        F.least("least", "onward_least").alias("least"),
        F.coalesce("onward_arrived", F.lit(True)).alias("arrived"),
    )
