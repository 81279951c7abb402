"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document rather than by term: each row is a *segment* holding the terms and postings for a
few megabytes of text. This avoids skew from hot terms and never shuffles postings during indexing or search. An index
can be reused across searches.

Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.documents import select_keyed_texts, empty_if_null
from starsift.llm.packed import map_chunks, unpack_records
from starsift.llm.postings import Postings
from starsift.llm.records import Record
from starsift.llm.scratch import write_step
from starsift.llm.words import TokenizedTexts, as_bytes, concat_ranges, split_words

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 1 << 20

_SEGMENT_SCHEMA = "doc_id array<long>, text_key array<long>, n_words array<long>, terms binary, gaps binary, bounds binary"
_MATCH_SCHEMA = "segment long, slot long, item_id string, start long, end long"

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


def build_index(
    docs: DataFrame, output_dir: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every document, write the index to a new Parquet directory, and return it."""
    return write_step(index_segments(docs, segment_bytes), output_dir, packed=True)


def index_segments(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the index segments. Materialize them before use so that segment ids are stable across searches."""
    segments = map_chunks(
        select_keyed_texts(docs), segment_bytes, _build_segment, _SEGMENT_SCHEMA
    )
    return segments.withColumn("segment", F.monotonically_increasing_id())


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``segment``, ``slot``, ``doc_id``, ``text_key`` and ``n_words`` of each indexed row."""
    exploded = index.select(
        "segment",
        F.posexplode(F.arrays_zip("doc_id", "text_key", "n_words")).alias(
            "slot", "row"
        ),
    )
    return exploded.select("segment", F.col("slot").cast("long"), "row.*")


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search for each item's ``text`` and return matches as ``segment``, ``slot``, ``item_id``, ``start``, ``end``.

    Each n-gram of ``window`` words in an item is a phrase. If the item is shorter or ``window`` is None, the whole
    item is one phrase. A phrase matches when its words appear in order with at most ``slop`` intervening words.
    Positions are zero-based word offsets within the document, and overlapping matches of an item may be merged into
    one span. Ids are returned as strings. Items without words match nothing, and items are deduplicated.

    Segments are cross-joined with item blocks of about ``block_bytes``, so neither side has to fit in memory.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError(
            "slop cannot be negative, and a window needs at least one word"
        )
    distinct_items = items.select(
        F.col("item_id").cast("string"), empty_if_null("text").alias("text")
    ).distinct()
    total_bytes = distinct_items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    block_id = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(math.ceil(total_bytes / block_bytes))
    )
    blocks = (
        distinct_items.groupBy(block_id)
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
        .select("items")
    )
    search_inputs = index.select("segment", "terms", "gaps", "bounds").crossJoin(blocks)
    return search_inputs.mapInArrow(partial(_search, window, slop), _MATCH_SCHEMA)


def _tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in as_bytes(texts)], pa.binary()
    )
    return split_words(normalized.view(pa.string()))


def _build_segment(chunk: pa.RecordBatch) -> Record:
    words = _tokenize_terms(chunk["text"])
    return chunk.drop_columns("text").to_pydict() | {
        "n_words": words.lengths().tolist(),
        "terms": np.frombuffer(b" ".join(as_bytes(words.vocabulary)), np.uint8),
        "gaps": Postings.of(words).gaps,
        "bounds": words.bounds,
    }


def _search(
    window: int | None, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record in unpack_records(batches):
        postings = Postings(record["gaps"], record["bounds"])
        terms = pc.split_pattern(pa.array([record["terms"].tobytes()]), " ").flatten()
        item_ids = pa.array([item["item_id"] for item in record["items"]], pa.string())
        items = _tokenize_terms(
            pa.array([item["text"] for item in record["items"]], pa.string())
        )
        segment_term_ids = (
            pc.index_in(items.vocabulary.view(pa.binary()), terms)
            .fill_null(-1)
            .to_numpy()
        )
        for item_indices, phrases in _extract_phrases(
            items, segment_term_ids[items.ids], window
        ):
            for phrase, slot, start, end in postings.find(phrases, slop):
                item, slot, start, end = _merge_overlaps(
                    item_indices[phrase], slot, start, end
                )
                yield pa.record_batch(
                    {
                        "segment": np.full(len(slot), record["segment"]),
                        "slot": slot,
                        "item_id": item_ids.take(item),
                        "start": start - postings.bounds[slot],
                        "end": end - postings.bounds[slot],
                    }
                )


def _extract_phrases(
    items: TokenizedTexts, term_ids: np.ndarray, window: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield item indices and term ids for each phrase length, skipping phrases with terms missing from the segment."""
    item_lengths = items.lengths()
    phrase_lengths = (
        item_lengths if window is None else np.minimum(item_lengths, window)
    )
    cumulative_missing = np.concatenate(([0], np.cumsum(term_ids < 0)))
    for length in np.unique(phrase_lengths[phrase_lengths > 0]):
        item_indices = np.flatnonzero(phrase_lengths == length)
        phrase_counts = item_lengths[item_indices] - length + 1
        starts = concat_ranges(items.bounds[item_indices], phrase_counts)
        has_all_terms = (
            cumulative_missing[starts] == cumulative_missing[starts + length]
        )
        if has_all_terms.any():
            yield np.repeat(item_indices, phrase_counts)[has_all_terms], term_ids[
                starts[has_all_terms, None] + np.arange(length)
            ]


def _merge_overlaps(
    item: np.ndarray, slot: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each item's overlapping spans. Spans that share a word position are always in the same document."""
    order = np.lexsort((start, item))
    item = item[order]
    slot = slot[order]
    start = start[order]
    end = end[order]
    item_offset = item << 32
    running_max_end = np.maximum.accumulate(item_offset + end)
    group_starts = np.flatnonzero(
        item_offset + start >= np.concatenate(([0], running_max_end))[:-1]
    )
    return (
        item[group_starts],
        slot[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )
