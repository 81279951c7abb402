"""PageRank over a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.fixed_point import solve_fixed_point
from starsift.operators.link_blocks import BLOCK_LINKS, link_blocks
from starsift.sources.workspace import TempTableStore, materialize

UPDATES_PER_JOB = 4


def pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-6,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Return each node's ``id`` and ``rank``, given materialized, distinct links from ``source`` to ``target``.

    Ranks are normalized to a mean of 1. Dangling nodes distribute their rank evenly across all nodes. This
    only scales the solution, so the iteration skips it and the final normalization accounts for it. Ids must
    be of an atomic type, such as numbers or strings. Each task holds about ``block_links`` links regardless
    of graph size.
    """
    with link_blocks(links, block_links) as blocks, TempTableStore() as temp_store:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return blocks.pass_on(ranks, damping, UPDATES_PER_JOB)

        solution = solve_fixed_point(blocks.ones(), update_ranks, tolerance, temp_store)
        raw_ranks = materialize(blocks.by_node(solution))
    return raw_ranks.select(
        "id", (F.col("value") / raw_ranks.agg(F.avg("value")).scalar()).alias("rank")
    )
