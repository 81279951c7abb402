"""Count corpus bigrams using 2D grid partitioning, with each cell sized to fit in one task.

Tokens get dense ids and are assigned round-robin to *bands*. A bigram belongs to the *cell* of its two bands, as in
a block matrix, which limits skew by spreading even the most frequent token over a full row and column. Documents are
processed in *blocks* that pre-aggregate tokens and bigrams before the shuffle, so a task receives at most one row
per block.

Tokens are identified by a 64-bit hash.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.packed import cogroup_records, map_chunks, map_records
from starsift.llm.records import Record
from starsift.llm.scratch import ScratchStorage
from starsift.llm.words import hash_words, split_words

# End-of-text marker, also used as the context of a text's first token. It cannot collide with a word.
END_TOKEN = " "

# Id shared by all out-of-vocabulary tokens, meaning those absent from the training texts.
UNKNOWN_ID = 0

_TOKENIZED_SCHEMA = """
    doc_id array<long>, held_out array<boolean>, lengths binary, tokens binary, hashes binary, counts binary,
    n_tokens long, n_distinct long, train_tokens long
"""
_ID_REQUEST_SCHEMA = "requests array<struct<shard: long, block: long, places: binary, hashes: binary, counts: binary>>"
_ID_REPLY_SCHEMA = "known long, replies array<struct<block: long, places: binary, numbers: binary, counts: binary>>"
_PAIR_BLOCK_SCHEMA = """
    block long, owners binary, repeats binary,
    documents array<struct<doc_id: long, held_out: boolean, n_tokens: long, n_known: long, base_score: double>>,
    requests array<struct<cell: long, block: long, gaps: binary, counts: binary>>
"""


class Grid(NamedTuple):
    """Partition layout: token ``n`` is at offset ``n // bands`` in band ``n % bands``, which has ``width`` slots.

    A bigram has the key ``context offset * width + token offset`` in cell ``context band * bands + token band``.
    """

    bands: int
    width: int
    known_tokens: int
    train_tokens: int


def count_pairs(
    texts: DataFrame, tokens_per_task: int, scratch: ScratchStorage
) -> tuple[DataFrame, Grid]:
    """From ``doc_id``, ``held_out`` and ``text``, return one materialized row per block, and the grid. Rows contain:

    ``documents``
        Each document's token counts and its log10 probability under a unigram model with add-one smoothing.
    ``requests``
        For each cell, in order, the block's sorted distinct bigram keys delta-encoded as ``gaps``, and their
        ``counts`` in training texts.
    ``repeats``, ``owners``
        Each bigram's frequency in the block, and the document index of each occurrence.
    """
    tokenized = map_chunks(texts, 3 * tokens_per_task, _tokenize, _TOKENIZED_SCHEMA)
    blocks = scratch.store(
        tokenized.withColumn("block", F.monotonically_increasing_id()), packed=True
    )
    totals = blocks.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("n_tokens", "train_tokens"))
    )
    n_tokens, train_tokens = totals.first()

    shards = n_tokens // tokens_per_task + 1
    id_requests = map_records(
        blocks.select("block", "hashes", "counts"),
        partial(_request_token_ids, shards),
        _ID_REQUEST_SCHEMA,
    )
    id_replies = cogroup_records(
        "shard",
        partial(_assign_token_ids, shards),
        _ID_REPLY_SCHEMA,
        requests=id_requests.select(F.inline("requests")),
    )
    id_replies = scratch.store(id_replies, packed=True)
    vocab_size, max_shard_size = id_replies.agg(
        F.zeroifnull(F.sum("known")), F.zeroifnull(F.max("known"))
    ).first()

    id_space_size = max_shard_size * shards + 1
    bands = max(math.isqrt(shards - 1) + 1, math.ceil(id_space_size / tokens_per_task))
    grid = Grid(bands, math.ceil(id_space_size / bands), vocab_size, train_tokens)
    block_tokens = blocks.select(
        "block", "doc_id", "held_out", "lengths", "tokens", "n_distinct"
    )
    pair_blocks = cogroup_records(
        "block",
        partial(_build_block_pairs, grid),
        _PAIR_BLOCK_SCHEMA,
        own=block_tokens,
        replies=id_replies.select(F.inline("replies")),
    )
    pair_blocks = scratch.store(pair_blocks, packed=True)
    scratch.release(blocks, id_replies)
    return pair_blocks, grid


def group_by_table(rows: Iterable[tuple[str, Record]]) -> dict[str, list[Record]]:
    """Collect a group's rows into lists keyed by table name. The group must fit in memory."""
    rows_by_table = defaultdict(list)
    for table, row in rows:
        rows_by_table[table].append(row)
    return rows_by_table


def merge_counts(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each input array's indices into those keys."""
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
    return (
        distinct,
        totals,
        np.split(
            inverse,
            np.cumsum([len(key_array) for key_array in keys[:-1]], dtype=np.int64),
        ),
    )


def _iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted array with the slice it occupies."""
    bounds = [
        *np.flatnonzero(np.diff(sorted_values, prepend=-1)).tolist(),
        len(sorted_values),
    ]
    return (
        (int(sorted_values[start]), slice(start, end))
        for start, end in zip(bounds, bounds[1:])
    )


def _tokenize(chunk: pa.RecordBatch) -> Record:
    words = split_words(pc.ascii_lower(chunk["text"]))
    hashes = np.append(hash_words(words.vocabulary), hash_words(pa.array([END_TOKEN])))
    tokens = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    lengths = words.lengths() + 1
    train_tokens = tokens[
        np.repeat(~chunk["held_out"].to_numpy(zero_copy_only=False), lengths)
    ]
    return chunk.drop_columns("text").to_pydict() | {
        "lengths": lengths,
        "tokens": tokens,
        "hashes": hashes,
        "counts": np.bincount(train_tokens, minlength=len(hashes)),
        "n_tokens": len(tokens),
        "n_distinct": len(hashes),
        "train_tokens": len(train_tokens),
    }


def _request_token_ids(shards: int, block: Record) -> Record:
    shard_ids = (block["hashes"] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    hashes = block["hashes"][order]
    counts = block["counts"][order]
    requests = [
        {
            "shard": shard,
            "block": block["block"],
            "places": order[run],
            "hashes": hashes[run],
            "counts": counts[run],
        }
        for shard, run in _iter_runs(shard_ids[order])
    ]
    return {"requests": requests}


def _assign_token_ids(
    shards: int, shard: int, rows: Iterator[tuple[str, Record]]
) -> Record:
    """Aggregate token counts and assign global ids for one vocabulary shard, with a reply per requesting block."""
    requests = group_by_table(rows)["requests"]
    _, counts, request_indices = merge_counts(
        [req["hashes"] for req in requests], [req["counts"] for req in requests]
    )
    global_ids = np.where(
        counts > 0, (np.cumsum(counts > 0) - 1) * shards + shard + 1, UNKNOWN_ID
    )
    replies = [
        {
            "block": req["block"],
            "places": req["places"],
            "numbers": global_ids[indices],
            "counts": counts[indices],
        }
        for req, indices in zip(requests, request_indices)
    ]
    return {"known": np.count_nonzero(counts), "replies": replies}


def _build_block_pairs(
    grid: Grid, block: int, rows: Iterator[tuple[str, Record]]
) -> Record:
    rows_by_table = group_by_table(rows)
    (block_row,) = rows_by_table["own"]
    global_ids, counts = np.zeros((2, block_row["n_distinct"]), np.int64)
    for reply in rows_by_table["replies"]:
        global_ids[reply["places"]], counts[reply["places"]] = (
            reply["numbers"],
            reply["counts"],
        )

    order, cells, pairs = _sorted_pairs(block_row["tokens"], global_ids, grid)
    doc_indices = np.repeat(
        np.arange(len(block_row["lengths"]), dtype=np.int32), block_row["lengths"]
    )[order]
    run_starts = np.flatnonzero(np.diff(cells, prepend=-1) | np.diff(pairs, prepend=-1))
    train_counts = np.add.reduceat(
        ~np.array(block_row["held_out"])[doc_indices], run_starts, dtype=np.int32
    )
    cells, pairs = cells[run_starts], pairs[run_starts]
    requests = [
        {
            "cell": cell,
            "block": block,
            "gaps": np.diff(pairs[run], prepend=0),
            "counts": train_counts[run],
        }
        for cell, run in _iter_runs(cells)
    ]
    pair_counts = np.diff(run_starts, append=len(doc_indices))
    documents = _unigram_scores(block_row, counts, grid)
    return {
        "block": block,
        "owners": doc_indices,
        "repeats": pair_counts,
        "documents": documents,
        "requests": requests,
    }


def _sorted_pairs(
    tokens: np.ndarray, global_ids: np.ndarray, grid: Grid
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's position, cell and bigram key, sorted by cell and key."""
    offsets, bands = np.divmod(global_ids, grid.bands)
    # Every text ends with END_TOKEN, so rolling by one makes it the context of each text's first token.
    contexts = np.roll(tokens, 1)
    pairs = offsets[contexts] * grid.width + offsets[tokens]
    cells = (bands[contexts] * grid.bands + bands[tokens]).astype(
        np.min_scalar_type(grid.bands**2)
    )
    order = np.argsort(pairs)
    order = order[np.argsort(cells[order], kind="stable")]
    return order, cells[order].astype(np.int64), pairs[order]


def _unigram_scores(block: Record, counts: np.ndarray, grid: Grid) -> list[Record]:
    starts = np.cumsum(block["lengths"]) - block["lengths"]
    log_probs = np.log10((counts + 1) / (grid.train_tokens + grid.known_tokens + 1))
    columns = {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_tokens": block["lengths"].tolist(),
        "n_known": np.add.reduceat(
            (counts > 0)[block["tokens"]], starts, dtype=np.int64
        ).tolist(),
        "base_score": np.add.reduceat(log_probs[block["tokens"]], starts).tolist(),
    }
    return [dict(zip(columns, values)) for values in zip(*columns.values())]
