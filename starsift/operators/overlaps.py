"""Find each item's top matches by shared users, counting in blocks to avoid generating a row per pair.

This is a tiled multiplication of the item-by-user matrix by its transpose. Each task holds one block of items and
their running top matches while streaming through the blocks that share a user with it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.operators.sizing import spread_by
from starsift.operators.skew import skew_join
from starsift.sources.workspace import materialize

BLOCK_ITEMS = 2048

_USER_BATCH_SIZE = 512


def find_top_matches(
    links: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    count: int,
    min_shared: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``item`` and ``other`` for each item's top ``count`` matches among ``candidates``.

    ``items`` and ``candidates`` are materialized tables of ``item`` and ``size``. A match must share at least
    ``min_shared`` users in ``links``. Matches are ranked by Jaccard similarity, with ties broken by shared users
    descending, then ``other`` ascending.
    """
    left_blocks, left_users = _build_item_blocks(links, items, block_items)
    right_blocks, right_users = _build_item_blocks(links, candidates, block_items)
    joined_df = skew_join(
        left_users, right_users.toDF("user", "other_block", "other_places"), ["user"]
    ).drop("user")
    # Each tile starts with a header row listing the members of its two blocks.
    headers = (
        joined_df.select("block", "other_block")
        .distinct()
        .join(left_blocks, "block")
        .join(right_blocks.toDF("other_block", "other_members"), "other_block")
    )
    tiles = spread_by(headers.unionByName(joined_df, allowMissingColumns=True), "block")
    sorted_tiles = tiles.sortWithinPartitions(
        "block", "other_block", F.isnull("members")
    )
    schema = items.selectExpr("item", "item AS other").schema
    return sorted_tiles.mapInArrow(
        partial(_top_matches_per_block, count, min_shared, to_arrow_schema(schema)),
        schema,
    )


def _build_item_blocks(
    links: DataFrame, items: DataFrame, block_items: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sorted ``members`` per ``block``, and the item indices (``places``) per ``user`` and ``block``."""
    block = F.pmod(
        F.xxhash64("item"), F.lit(max(math.ceil(items.count() / block_items), 1))
    )
    item_index = F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    indexed_df = materialize(
        items.withColumn("block", block).withColumn("place", item_index)
    )
    members = indexed_df.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("item", "size"))).alias("members")
    )
    users = (
        skew_join(links, indexed_df, ["item"])
        .groupBy("user", "block")
        .agg(F.collect_list("place").alias("places"))
    )
    return members, materialize(users)


def _top_matches_per_block(
    count: int, min_shared: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, block_rows in groupby(rows, lambda row: row["block"].as_py()):
        top_k = []
        for _, tile in groupby(block_rows, lambda row: row["other_block"].as_py()):
            top_k = [
                _top_k_per_item(
                    pa.concat_tables(
                        [*top_k, _top_matches_in_tile(tile, count, min_shared)]
                    ),
                    count,
                )
            ]
        yield from top_k[0].select(schema.names).cast(schema).to_batches()


def _top_matches_in_tile(
    tile: Iterator[pa.StructScalar], count: int, min_shared: int
) -> pa.Table:
    header = next(tile)
    items, sizes = header["members"].values.flatten()
    others, other_sizes = header["other_members"].values.flatten()
    rows, columns, shared = _count_shared_users(tile, len(items), len(others))
    items = items.take(rows)
    others = others.take(columns)
    similarity = shared / (
        sizes.to_numpy()[rows, None] + other_sizes.to_numpy()[columns] - shared
    )
    similarity[shared < min_shared] = 0
    self_matches = pc.index_in(items, others)
    similarity[
        np.flatnonzero(self_matches.is_valid()), self_matches.drop_null().to_numpy()
    ] = 0

    matches = []
    for _ in range(count):
        is_max = similarity == similarity.max(axis=1, keepdims=True)
        best_columns = np.argmax(shared * is_max, axis=1)
        row_idx = np.flatnonzero(similarity[np.arange(len(items)), best_columns])
        pair_idx = (row_idx, best_columns[row_idx])
        scores = {
            "row": rows[row_idx],
            "similarity": similarity[pair_idx],
            "shared": shared[pair_idx],
        }
        matches.append(
            pa.table(
                {
                    "item": items.take(row_idx),
                    "other": others.take(best_columns[row_idx]),
                    **scores,
                }
            )
        )
        similarity[pair_idx] = 0
    return pa.concat_tables(matches)


def _count_shared_users(
    users: Iterator[pa.StructScalar], height: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return a tile's non-empty row and column indices, and the matrix of shared-user counts between them."""
    shared = np.zeros((height, width), np.int32)
    rows = []
    columns = []
    while batch := list(islice(users, _USER_BATCH_SIZE)):
        (batch_rows, left), (batch_columns, right) = _build_incidence_matrix(
            batch, "places"
        ), _build_incidence_matrix(batch, "other_places")
        shared[np.ix_(batch_rows, batch_columns)] += (left @ right.T).astype(np.int32)
        rows = np.union1d(rows, batch_rows).astype(int)
        columns = np.union1d(columns, batch_columns).astype(int)
    return rows, columns, shared[np.ix_(rows, columns)]


def _build_incidence_matrix(
    users: list[pa.StructScalar], field_name: str
) -> tuple[np.ndarray, np.ndarray]:
    user_items = [user[field_name].values.to_numpy() for user in users]
    item_indices, inverse = np.unique(np.concatenate(user_items), return_inverse=True)
    matrix = np.zeros((len(item_indices), len(users)), np.float32)
    matrix[inverse, np.repeat(np.arange(len(users)), list(map(len, user_items)))] = 1
    return item_indices, matrix


def _top_k_per_item(pairs: pa.Table, count: int) -> pa.Table:
    sort_keys = [
        ("row", "ascending"),
        ("similarity", "descending"),
        ("shared", "descending"),
        ("other", "ascending"),
    ]
    ranked = pairs.sort_by(sort_keys)
    rows = ranked["row"].to_numpy()
    return ranked.filter(np.arange(len(rows)) - np.searchsorted(rows, rows) < count)
