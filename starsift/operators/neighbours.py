"""Exact item-to-item nearest neighbours by shared users, regardless of how many items a user has.

Counting co-occurrences by enumerating each user's item pairs is quadratic in that user's activity. Pairs are
therefore enumerated only for *light* users, whose item count is bounded, which is linear in the input. *Heavy*
users are still counted exactly: a blockwise overlap count generates the few candidate pairs per item that can
reach its top k, and their contribution to each pair is then looked up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.overlaps import BLOCK_ITEMS, find_top_matches
from starsift.operators.ranking import top_per_group
from starsift.operators.sizing import (
    estimated_bytes,
    is_broadcastable,
    shuffle_task_bytes,
    spread_by,
)
from starsift.operators.skew import skew_join
from starsift.sources.workspace import materialize, materialize_with_metrics

MAX_LIGHT_ITEMS = 500


def nearest_items(
    links: DataFrame,
    count: int,
    min_shared: int,
    max_light_items: int = MAX_LIGHT_ITEMS,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """For stored, distinct rows of ``user`` and ``item``, list each item's nearest by Jaccard similarity.

    Returns ``item``, ``place``, ``other``, ``shared`` and ``similarity`` for pairs with at least
    ``min_shared`` users in common; ties go to more shared users, then to the lesser ``other``.
    ``max_light_items`` and ``block_items`` change how the work is done and never the result.
    """
    sizes = materialize(links.groupBy("item").agg(F.count("*").alias("size")))
    activity = links.groupBy("user").agg(F.count("*").alias("activity"))
    heavy_users, metrics = materialize_with_metrics(
        activity.filter(F.col("activity") > max_light_items), users=F.count("*")
    )
    if metrics["users"] == 0:
        pairs = _count_shared(_light_user_pairs(links))
    else:
        heavy_links = materialize(
            skew_join(links, heavy_users, ["user"]).select("user", "item")
        )
        items = materialize(_heavy_user_items(heavy_links, sizes))
        light_pairs = _light_user_pairs(skew_join(links, heavy_users, ["user"], "anti"))
        candidates = _count_shared(
            light_pairs.union(
                _generate_candidate_pairs(
                    heavy_links, items, count, min_shared, block_items
                )
            )
        )
        pruned_pairs = materialize(
            _prune_candidate_pairs(candidates, items, sizes, min_shared)
        )
        pairs = _merge_shared_counts(
            pruned_pairs, _shared_heavy_users(pruned_pairs, heavy_links)
        )
    return _rank_top_pairs(pairs.filter(F.col("shared") >= min_shared), sizes, count)


def _light_user_pairs(links: DataFrame) -> DataFrame:
    """Emit one row per item pair (``a`` < ``b``) and shared user. Assumes each user has few items."""
    baskets = (
        spread_by(links, "user")
        .groupBy("user")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    exploded_df = baskets.select("items", F.posexplode("items").alias("position", "a"))
    pairs = exploded_df.select(
        "a",
        F.explode(F.slice("items", F.col("position") + 2, F.size("items"))).alias("b"),
    )
    return pairs.selectExpr("a", "b", "true is_shared")


def _count_shared(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count_if("is_shared").alias("shared"))


def _heavy_user_items(heavy_links: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each heavy-user ``item`` with its ``size``, ``heavy_users`` count and their fingerprint, ``users``."""
    # Fingerprint the user set with two hashes, 128 bits in total.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "user")) for seed in range(2))
    ).alias("users")
    return (
        heavy_links.groupBy("item")
        .agg(fingerprint, F.count("*").alias("heavy_users"))
        .join(sizes, "item")
    )


def _generate_candidate_pairs(
    heavy_links: DataFrame,
    items: DataFrame,
    count: int,
    min_shared: int,
    block_items: int,
) -> DataFrame:
    """Return each item's top ``count`` pairs, counting only shared heavy users.

    Shared light users can only increase a pair's score, so no other heavy-only pair can reach the top ``count``.
    Items with the same heavy users have the same overlap with any other item, so only the smallest few are considered.
    """
    items = materialize(items.filter(F.col("heavy_users") >= min_shared))
    smallest_items = materialize(
        top_per_group(items, ["users"], [F.asc("size"), F.asc("item")], count + 1)
    )
    sides = (side.select("item", "size") for side in (items, smallest_items))
    top_matches = find_top_matches(heavy_links, *sides, count, min_shared, block_items)
    return top_matches.selectExpr(
        "least(item, other) a", "greatest(item, other) b", "false is_shared"
    )


def _prune_candidate_pairs(
    pairs: DataFrame, heavy_items: DataFrame, all_items: DataFrame, min_shared: int
) -> DataFrame:
    """Keep pairs that could reach ``min_shared`` with heavy users added, oriented so ``a`` has fewer heavy users."""
    heavy_user_counts = materialize(heavy_items.select("item", "heavy_users"))
    return (
        _with_sizes(pairs, heavy_user_counts, all_items, "left")
        .fillna(0, ["size_a", "size_b"])
        .filter(F.col("shared") + F.least("size_a", "size_b") >= min_shared)
        .selectExpr(
            "if(size_a <= size_b, a, b) AS a",
            "if(size_a <= size_b, b, a) AS b",
            "shared",
        )
    )


def _shared_heavy_users(pairs: DataFrame, heavy_links: DataFrame) -> DataFrame:
    """Emit one row per materialized pair and shared heavy user, by matching the users of ``a`` against ``b``."""
    pair_users = skew_join(
        pairs.select("a", "b"), heavy_links.selectExpr("user", "item AS a"), ["a"]
    )
    shared_users = pair_users.join(
        heavy_links.selectExpr("user", "item AS b"), ["user", "b"], "semi"
    )
    return shared_users.selectExpr("a", "b", "1L shared")


def _merge_shared_counts(pairs: DataFrame, extra_counts: DataFrame) -> DataFrame:
    return (
        pairs.union(extra_counts).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    )


def _with_sizes(
    pairs: DataFrame, sizes: DataFrame, all_items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``size_a`` and ``size_b`` onto distinct pairs of ``all_items`` from a materialized table of item sizes.

    The pairs are materialized and scanned for hot keys only if a single item could overload a task. That cannot
    happen if the sizes are broadcast, or if one item's pairs with every other item fit in a task.
    """
    if is_broadcastable(sizes) or 2 * estimated_bytes(all_items) <= shuffle_task_bytes(
        pairs.sparkSession
    ):
        hot_key_source = pairs.limit(0)
    else:
        hot_key_source = pairs = materialize(pairs)
    for join_key in ("a", "b"):
        pairs = skew_join(
            pairs,
            sizes.toDF(join_key, f"size_{join_key}"),
            [join_key],
            how,
            keys_like=hot_key_source,
        )
    return pairs


def _rank_top_pairs(pairs: DataFrame, sizes: DataFrame, count: int) -> DataFrame:
    if is_broadcastable(sizes):
        # Broadcast joins add no shuffle, so a task would otherwise hold all its pair counts during the top-k sort.
        pairs = materialize(pairs)
    scored_pairs = _with_sizes(pairs, sizes, all_items=sizes).selectExpr(
        "stack(2, a, b, b, a) AS (item, other)",
        "shared",
        "shared / (size_a + size_b - shared) AS similarity",
    )
    top_pairs = top_per_group(
        scored_pairs,
        ["item"],
        [F.desc("similarity"), F.desc("shared"), F.asc("other")],
        count,
    )
    return top_pairs.select("item", "place", "other", "shared", "similarity")
