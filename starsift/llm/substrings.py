"""Substring deduplication: remove long passages found in earlier documents, using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is split into passages, and those with the same anchor form a *reference
block*; see ``anchors``. A document is factored against every block that contains one of its passages. No other block
can produce a factor as long as a window, so no match is missed, and text with no shared anchors is never parsed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.anchors import PASSAGE_SCHEMA, anchored_passages
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    read_corpus_table,
)
from starsift.llm.records import Record, map_stream
from starsift.llm.relative_lz import ReferenceBlock
from starsift.llm.scratch import ScratchStorage, store
from starsift.operators.sizing import spread_by

WINDOW_WORDS = 50

# Maximum number of passages that a task indexes in one reference block.
BLOCK_PASSAGES = 2048

_SPAN_SCHEMA = "doc_id long, text_key long, start int, end int"
_PASSAGE_WORDS_SCHEMA = "doc_id long, text_key long, anchor long, start int, is_crowded boolean, words binary"
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text binary"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    max_block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` and remaining ``text``.

    A word is removed if it is part of a sequence of ``window`` words that also occurs in the original text of a
    document with a smaller id. Spans use zero-based word offsets, and remaining words are joined by single spaces.

    Null and empty texts have no words, and texts are never truncated. Duplicates within a document or between
    rows with the same id are kept. Rows with a null id cannot be ordered, so they are excluded from matching. The
    output has one row per input row. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    with ScratchStorage() as scratch:
        spans = _find_duplicate_spans(
            texts.filter("doc_id IS NOT NULL"), window, max_block_passages, scratch
        )
        spans_by_doc = store(
            spans.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )
    texts_with_spans = _cast_text_to_binary(texts).join(
        spans_by_doc, list(DOC_KEY_COLUMNS), "left"
    )
    return map_stream(
        texts_with_spans, partial(map, _remove_spans), _CLEANED_SCHEMA
    ).withColumn("text", F.col("text").cast("string"))


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_block_passages: int, scratch: ScratchStorage
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the words to remove."""
    span_columns = (*DOC_KEY_COLUMNS, "start", "end")
    passages = scratch.store(
        texts.mapInArrow(partial(anchored_passages, window), PASSAGE_SCHEMA)
    )
    shared_passages = scratch.store(
        passages.join(_find_shared_blocks(passages, scratch), "anchor", "semi")
    )
    scratch.release(passages)

    # An exact duplicate passage is a single factor and adds nothing to the block, so parse only the first occurrence.
    flagged_passages = scratch.store(_flag_duplicates(shared_passages, scratch))
    originals = flagged_passages.filter("NOT is_copy")
    passage_struct = F.struct(
        "anchor",
        "start",
        "end",
        (F.col("passages") > max_block_passages).alias("is_crowded"),
    )
    candidates = originals.join(_find_shared_blocks(originals, scratch), "anchor")
    candidates_by_doc = scratch.store(
        candidates.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_set(passage_struct).alias("passages")
        )
    )
    passage_words = scratch.store(
        map_stream(
            _cast_text_to_binary(texts).join(candidates_by_doc, list(DOC_KEY_COLUMNS)),
            _with_words,
            _PASSAGE_WORDS_SCHEMA,
        )
    )

    blocks = spread_by(
        passage_words.filter("NOT is_crowded"), "anchor"
    ).sortWithinPartitions("anchor", "doc_id")
    spans = (
        flagged_passages.filter("is_copy")
        .select(*span_columns)
        .union(map_stream(blocks, partial(_find_long_factors, window), _SPAN_SCHEMA))
    )
    oversized_blocks = passage_words.filter("is_crowded")
    if oversized_blocks.isEmpty():
        return spans

    # Boilerplate that appears in many contexts creates a skewed block too large for one task. Split it into one
    # block per distinct window, where the only possible long factor is an exact duplicate.
    windows = scratch.store(
        map_stream(
            oversized_blocks,
            partial(_hash_windows, window),
            f"{_SPAN_SCHEMA}, digest binary",
        )
    )
    return spans.union(
        _flag_duplicates(windows, scratch).filter("is_copy").select(*span_columns)
    )


def _cast_text_to_binary(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.col("text").cast("binary"))


def _find_shared_blocks(passages: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return each ``anchor`` that occurs in multiple documents, with its ``passages`` count."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    blocks = passages.groupBy("anchor").agg(F.count("*").alias("passages"), is_shared)
    return scratch.store(blocks.filter("is_shared").drop("is_shared"))


def _flag_duplicates(passages: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Add an ``is_copy`` flag for passages whose digest also occurs in a document with a smaller id."""
    doc_id_ranges = passages.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = scratch.store(doc_id_ranges.filter("first < last").drop("last"))
    is_copy = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    return (
        passages.join(duplicate_digests, "digest", "left")
        .withColumn("is_copy", is_copy)
        .drop("digest", "first")
    )


def _with_words(documents: Iterator[Record]) -> Iterator[Record]:
    for document in documents:
        words = document["text"].split()
        doc_key = {name: document[name] for name in DOC_KEY_COLUMNS}
        for passage in document["passages"]:
            yield doc_key | passage | {
                "words": b" ".join(words[passage["start"] : passage["end"]])
            }


def _find_long_factors(window: int, passages: Iterator[Record]) -> Iterator[Record]:
    """Yield spans of at least ``window`` words that match an earlier document's passage in the same block."""
    for _, block_passages in groupby(passages, itemgetter("anchor")):
        block, unindexed = ReferenceBlock(), []
        for _, doc_passages in groupby(block_passages, itemgetter("doc_id")):
            while unindexed:
                block.add(unindexed.pop())
            for passage in doc_passages:
                unindexed.append(passage["words"].split())
                for start, end in block.factors(unindexed[-1]):
                    if end - start >= window:
                        yield passage | {
                            "start": passage["start"] + start,
                            "end": passage["start"] + end,
                        }


def _hash_windows(window: int, passages: Iterator[Record]) -> Iterator[Record]:
    for passage in passages:
        words = passage.pop("words").split()
        for start, offset in enumerate(
            range(len(words) - window + 1), passage["start"]
        ):
            digest = xxhash.xxh3_128_digest(b" ".join(words[offset : offset + window]))
            yield passage | {"start": start, "end": start + window, "digest": digest}


def _remove_spans(document: Record) -> Record:
    words, merged_spans = document["text"].split(), []
    for span in sorted(document["spans"] or (), key=itemgetter("start")):
        if merged_spans and span["start"] <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append(span)
    bounds = [
        0,
        *chain.from_iterable(map(itemgetter("start", "end"), merged_spans)),
        len(words),
    ]
    remaining_words = list(
        chain.from_iterable(
            words[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    )
    counts = {"n_words": len(words), "n_removed": len(words) - len(remaining_words)}
    return {
        "doc_id": document["doc_id"],
        **counts,
        "spans": merged_spans,
        "text": b" ".join(remaining_words),
    }


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and the SHA-256 digest of its remaining text."""
    cleaned_docs = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
