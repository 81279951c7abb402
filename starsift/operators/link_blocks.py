"""Partition a graph's links into bounded-size blocks for iterative message passing.

Nodes are hash-partitioned by id, together with their outgoing links. Blocks exchange their ordered target ids once,
up front. Each iteration then shuffles one array of partial sums per pair of connected blocks, whereas a join would
sort, hash and shuffle one row per link.

A hub is a node with too many links for one block. Its links are split across several blocks, and the node is
replicated in each.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import SPLITS_PER_TASK, skew_join
from starsift.operators.vectors import VECTOR_SCHEMA, pack, unpack, vector_block
from starsift.sources.workspace import TempTableStore

BLOCK_LINKS = 500_000

# Per-block routing data: each source's out-degree; each link's source and target indices; the target indices
# in send order; and the receiving blocks, each with the start offset of its slice.
_OUTGOING = ("degrees", "sources", "targets", "routes", "receivers", "starts")
_OUTGOING_FIELDS = ", ".join(f"{name} binary" for name in _OUTGOING)
_PARTIAL_SUMS_SCHEMA = "block int, sender int, values binary"


@dataclass(frozen=True)
class LinkBlocks:
    """A graph split into ``count`` blocks, cached in ``rows``. Its vectors hold one value per node per block."""

    rows: DataFrame
    count: int

    def ones(self) -> DataFrame:
        """Return a vector with every node's value set to 1."""

        def fill_ones(key: tuple, block: pa.Table) -> pa.Table:
            return vector_block(key, np.ones(block["nodes"][0].as_py()))

        return (
            self.rows.select("block", "nodes")
            .groupBy("block")
            .applyInArrow(fill_ones, VECTOR_SCHEMA)
        )

    def pass_on(self, vector: DataFrame, damping: float, iterations: int) -> DataFrame:
        """Propagate values along the links for the given number of ``iterations``.

        Each iteration splits every node's value evenly across its outgoing links, then sets each node to
        1 plus ``damping`` times the sum of its incoming contributions.
        """

        def scatter(key: tuple, values: pa.Table, block: pa.Table) -> pa.Table:
            return _scatter_contributions(key, unpack(values["values"]), block)

        def gather_scatter(
            key: tuple, partial_sums: pa.Table, block: pa.Table
        ) -> pa.Table:
            return _scatter_contributions(
                key, 1 + damping * _gather_contributions(partial_sums, block), block
            )

        def gather(key: tuple, partial_sums: pa.Table, block: pa.Table) -> pa.Table:
            return vector_block(
                key, 1 + damping * _gather_contributions(partial_sums, block)
            )

        blocks = self.rows.drop("ids").groupBy("block")
        for step, schema in [
            (scatter, _PARTIAL_SUMS_SCHEMA),
            *[(gather_scatter, _PARTIAL_SUMS_SCHEMA)] * (iterations - 1),
            (gather, VECTOR_SCHEMA),
        ]:
            vector = (
                _partition_by_block(vector, self.count)
                .groupBy("block")
                .cogroup(blocks)
                .applyInArrow(step, schema)
            )
        return vector

    def by_node(self, vector: DataFrame) -> DataFrame:
        """Convert a block vector to one row of ``id`` and ``value`` per node."""

        def attach_ids(values: pa.Table, block: pa.Table) -> pa.Table:
            return pa.table(
                {"id": block["ids"][0].values, "value": unpack(values["values"])}
            )

        ids = self.rows.select("block", "ids").groupBy("block")
        schema = f"id {self.rows.schema['ids'].dataType.elementType.simpleString()}, value double"
        replicas = (
            _partition_by_block(vector, self.count)
            .groupBy("block")
            .cogroup(ids)
            .applyInArrow(attach_ids, schema)
        )
        return replicas.groupBy("id").agg(F.max("value").alias("value"))


@contextmanager
def link_blocks(
    links: DataFrame, block_links: int = BLOCK_LINKS
) -> Iterator[LinkBlocks]:
    """Yield materialized ``source``-to-``target`` links as blocks averaging at most ``block_links`` links.

    The blocks are materialized before caching, so lost cache partitions are reread rather than recomputed.
    """
    num_blocks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / block_links),
    )
    id_type = links.select(F.coalesce("source", "target")).dtypes[0][1]
    # Cast to a common type, because equal numbers of different types hash differently.
    links = links.select(
        *(F.col(endpoint).cast(id_type) for endpoint in ("source", "target"))
    )
    fields = f"block int, ids array<{id_type}>, {_OUTGOING_FIELDS}"
    with TempTableStore() as temp_store, ExitStack() as cleanup:
        assigned_links = _assign_blocks(
            links, num_blocks, math.ceil(block_links / SPLITS_PER_TASK), temp_store
        )
        id_messages = (
            _partition_by_block(assigned_links, num_blocks)
            .groupBy("block")
            .applyInArrow(
                lambda key, group: _build_id_messages(key, group, num_blocks),
                f"{fields}, sender int",
            )
        )
        blocks = (
            _partition_by_block(id_messages, num_blocks)
            .groupBy("block")
            .applyInArrow(_index_nodes, f"{fields}, nodes int, arrivals binary")
        )
        cached_df = (
            _partition_by_block(temp_store.store(blocks), num_blocks)
            .sortWithinPartitions("block")
            .persist()
        )
        cleanup.callback(cached_df.unpersist)
        yield LinkBlocks(cached_df, num_blocks)


def _partition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Use the block id as the partition id. Hashing so few keys would distribute them unevenly across tasks."""
    return df.repartitionById(num_blocks, "block")


def _assign_blocks(
    links: DataFrame, num_blocks: int, links_per_split: int, temp_store: TempTableStore
) -> DataFrame:
    """Assign each link a ``block`` and locate its target: ``target_pieces`` blocks starting at ``target_block``."""
    degrees = links.groupBy("source").agg(F.count("*").alias("hub_degree"))
    num_splits = F.least(
        F.ceil(F.col("hub_degree") / links_per_split), F.lit(num_blocks)
    ).cast("int")
    hubs = temp_store.store(
        degrees.filter(F.col("hub_degree") > links_per_split).withColumn(
            "pieces", num_splits
        )
    )
    links_with_hubs = skew_join(links, hubs, ["source"], "left")
    target_hubs = hubs.selectExpr("source AS target", "pieces AS target_pieces")
    salt = F.pmod(F.xxhash64("source", "target"), F.coalesce("pieces", F.lit(1)))
    return skew_join(
        links_with_hubs, target_hubs, ["target"], "left", keys_like=links
    ).select(
        "source",
        "target",
        "hub_degree",
        ((F.pmod(F.xxhash64("source"), num_blocks) + salt) % num_blocks)
        .cast("int")
        .alias("block"),
        F.pmod(F.xxhash64("target"), num_blocks).cast("int").alias("target_block"),
        F.coalesce("target_pieces", F.lit(1)).alias("target_pieces"),
    )


def _build_id_messages(key: tuple, links: pa.Table, num_blocks: int) -> pa.Table:
    """Build the block's local row (source ``ids``, null ``sender``) and one row of target ids per receiving block."""
    # Sort so that a retried task emits the ids in the same order.
    links = links.sort_by([("target", "ascending"), ("source", "ascending")])
    source_ids, sources = _dictionary_encode(links["source"].combine_chunks())
    target_ids, targets = _dictionary_encode(links["target"].combine_chunks())
    degrees = np.bincount(sources)
    np.maximum.at(degrees, sources, links["hub_degree"].fill_null(0).to_numpy())
    routes, receivers, starts = _build_routing_table(
        links.take(np.unique(targets, return_index=True)[1]), num_blocks
    )
    index_arrays = zip(_OUTGOING[1:], (sources, targets, routes, receivers, starts))
    local_row = {
        "block": pa.array(key),
        "ids": pa.ListArray.from_arrays([0, len(source_ids)], source_ids),
        # An infinite degree makes links with a null source contribute zero.
        "degrees": pack([np.where(source_ids.is_null(), np.inf, degrees)]),
        **{name: pack([indices], np.int32) for name, indices in index_arrays},
    }
    messages = {
        "block": pa.array(receivers, pa.int32()),
        "ids": pa.ListArray.from_arrays(
            [*starts, len(routes)], target_ids.take(routes)
        ),
        "sender": pa.repeat(key[0], len(receivers)),
    }
    return pa.concat_tables(
        [pa.table(local_row), pa.table(messages)], promote_options="default"
    )


def _build_routing_table(
    targets: pa.Table, num_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target indices (one per replica, sorted by block), the receiving blocks and their start offsets."""
    num_splits = targets["target_pieces"].to_numpy()
    routes = np.repeat(np.arange(len(num_splits)), num_splits)
    split_indices = (
        np.arange(len(routes)) - (np.cumsum(num_splits) - num_splits)[routes]
    )
    blocks = (targets["target_block"].to_numpy()[routes] + split_indices) % num_blocks
    order = np.argsort(blocks, kind="stable")
    return routes[order], *np.unique(blocks[order], return_index=True)


def _index_nodes(key: tuple, announced: pa.Table) -> pa.Table:
    """Build a block's row, with node ``ids`` (sources first) and ``arrivals``, the node index of each incoming sum."""
    announced = announced.take(np.argsort(announced["sender"].fill_null(-1).to_numpy()))
    ids, indices = _dictionary_encode(announced["ids"].combine_chunks().flatten())
    return pa.table(
        {
            "block": pa.array(key),
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            **{name: announced[name][:1] for name in _OUTGOING},
            "nodes": pa.array([len(ids)], pa.int32()),
            "arrivals": pack([indices[len(unpack(announced["degrees"])) :]], np.int32),
        }
    )


def _dictionary_encode(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in order of first appearance, and each input id's index into them."""
    encoded = ids.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def _scatter_contributions(key: tuple, values: np.ndarray, block: pa.Table) -> pa.Table:
    """Split each node's value across its outgoing links and sum by target, returning one row per receiving block."""
    degrees = unpack(block["degrees"])
    sources, targets, routes, receivers, starts = (
        unpack(block[name], np.int32) for name in _OUTGOING[1:]
    )
    partial_sums = np.bincount(targets, (values[: len(degrees)] / degrees)[sources])
    payloads = np.split(partial_sums[routes], starts)[1:]
    return pa.table(
        {
            "block": receivers,
            "sender": pa.repeat(key[0], len(receivers)),
            "values": pack(payloads),
        }
    )


def _gather_contributions(partial_sums: pa.Table, block: pa.Table) -> np.ndarray:
    """Sum the incoming contributions for each node in the block."""
    contributions = unpack(partial_sums.sort_by("sender")["values"])
    return np.bincount(
        unpack(block["arrivals"], np.int32), contributions, block["nodes"][0].as_py()
    )
