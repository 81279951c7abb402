"""Near-duplicate clustering with SimHash fingerprints (Charikar, 2002), bucketed by Golay-code keys."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import golay
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    semi_join_docs,
    select_keyed_texts,
    read_corpus_table,
    text_key,
    anti_join_docs,
)
from starsift.llm.scratch import ScratchStorage, store
from starsift.llm.words import as_bytes
from starsift.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Maximum bucket size for pairwise fingerprint comparison.
BUCKET_LIMIT = 64

# Batch size for counting the bits of shingle hashes and for decoding bit-flipped fingerprints.
_BATCH_SIZE = 1 << 18


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Fingerprints within Hamming distance ``max_distance`` (0 to 4) are linked, with no false negatives. Each group
    is a connected component. Its first document is the one with the smallest id, which is the ``component_id``.

    Null and empty texts have fingerprint 0 and are linked like any other. Texts are never truncated. The output
    has one row per input row. Null ids sort last and ``text_key`` breaks ties between equal ids, so a group has
    multiple ``is_first`` rows only if they are exact duplicates. Other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 <= max_distance <= 4 or shingle_words < 1:
        raise ValueError(
            "max_distance must lie from 0 to 4, and a shingle needs at least one word"
        )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *DOC_KEY_COLUMNS)
    fingerprints = store(
        select_keyed_texts(docs).select(
            *DOC_KEY_COLUMNS, fingerprint(F.col("text"), shingle_words).alias("node")
        )
    )
    with ScratchStorage() as scratch:
        # Deduplicate fingerprints so that any number of identical documents becomes a single node.
        nodes = scratch.store(
            fingerprints.groupBy("node").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("rows")
            )
        )
        edges = scratch.store(
            _build_edges(nodes.select("node"), max_distance, bucket_limit, scratch)
        )
        grouped_nodes = scratch.store(
            nodes.join(connected_components(edges), "node", "left")
            .filter("component IS NOT NULL OR rows > 1")
            .withColumn("component", F.coalesce("component", "node"))
        )
        first_by_component = scratch.store(
            grouped_nodes.groupBy("component").agg(F.min("first").alias("first"))
        )
        first_by_fingerprint = store(
            grouped_nodes.drop("first")
            .join(first_by_component, "component")
            .select("node", "first")
        )
    first_key = F.coalesce("first", sort_key)
    return fingerprints.join(first_by_fingerprint, "node", "left").select(
        *DOC_KEY_COLUMNS,
        F.col("node").alias("fingerprint"),
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first row of each group from ``near_duplicate_groups``, preserving all columns.

    If several rows share that id and text, keep the one whose JSON representation sorts first.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = store(
        groups.groupBy(*DOC_KEY_COLUMNS, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = anti_join_docs(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = semi_join_docs(docs, tied_keys).select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("document")
    )
    deduplicated_docs = tied_docs.groupBy(*DOC_KEY_COLUMNS).agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return unique_docs.union(deduplicated_docs.select("document.*"))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes, with ties set to 0.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_words)
                for text in as_bytes(texts.fill_null(""))
            ],
            pa.int64(),
        )

    return simhash(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[offset : offset + _BATCH_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_edges(
    nodes: DataFrame, max_distance: int, bucket_limit: int, scratch: ScratchStorage
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as linking all pairs within ``max_distance``."""
    keyed_nodes = scratch.store(
        nodes.mapInArrow(partial(_with_keys, max_distance), "node long, key long")
    )
    shared_keys = scratch.store(keyed_nodes.groupBy("key").count().filter("count > 1"))
    members = scratch.store(keyed_nodes.join(shared_keys, "key"))
    small_buckets = members.filter(F.col("count") <= bucket_limit)
    oversized_buckets = members.filter(F.col("count") > bucket_limit)

    a, b = F.col("a"), F.col("b")
    candidate_pairs = small_buckets.select("key", F.col("node").alias("a")).join(
        small_buckets.select("key", F.col("node").alias("b")), "key"
    )
    verified_pairs = candidate_pairs.filter(
        (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).select(a, b)
    return verified_pairs.union(
        _build_midpoint_edges(oversized_buckets.select("node").distinct(), max_distance)
    ).distinct()


def _with_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = _BATCH_SIZE // len(
        golay.generate_flip_masks(64, (max_distance + 1) // 2)
    )
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            nodes, keys = golay.fuzzy_keys(
                batch["node"][offset : offset + chunk_size].to_numpy(), max_distance
            )
            yield pa.record_batch({"node": nodes, "key": keys})


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints in oversized buckets exactly, without a pairwise self-join.

    Fingerprints are grouped by their Hamming midpoints rather than by the midpoints' Golay keys. A fingerprint
    within ``max_distance // 2`` of a midpoint is within ``max_distance`` of the whole group, so the smallest such
    fingerprint is linked to all the others. Group size is bounded by the number of flip masks.
    """
    masks = ", ".join(
        f"{mask}L" for mask in golay.generate_flip_masks(64, (max_distance + 1) // 2)
    )
    node_flips = nodes.select(
        "node", F.explode(F.expr(f"array({masks})")).alias("flip")
    )
    midpoints = node_flips.groupBy(F.col("node").bitwiseXOR(F.col("flip"))).agg(
        F.min(F.when(F.bit_count("flip") <= max_distance // 2, F.col("node"))).alias(
            "a"
        ),
        F.collect_list("node").alias("visitors"),
    )
    return (
        midpoints.filter("size(visitors) > 1")
        .select("a", F.explode("visitors").alias("b"))
        .filter("a <> b")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")
