"""Detect and remove benchmark-contaminated documents using phrase search over a positional index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.documents import DOC_KEY_COLUMNS, read_corpus_table, anti_join_docs
from starsift.llm.expressions import sha256_of_list
from starsift.llm.phrase_index import (
    build_index,
    find_phrases,
    index_segments,
    indexed_documents,
)
from starsift.llm.scratch import ScratchStorage, store
from starsift.sources.workspace import generate_unique_path

WINDOW_WORDS = 10


def find_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and the matched ``items`` for each indexed row.

    ``n_hit`` counts the words covered by a match of any benchmark item window; see ``find_phrases``. ``items`` holds
    the distinct item ids, sorted as strings. An item with a null id counts towards ``n_hit`` but is not listed.

    In both inputs, null and empty texts have no words and long texts are not truncated. Every row gets a result,
    including duplicates and rows with a null id. Other columns are ignored. An empty benchmark matches nothing, and
    an empty index returns no rows.
    """
    hits = store(
        find_phrases(index, benchmark, window, slop)
        .groupBy("segment", "slot")
        .agg(
            _count_covered_positions(
                F.sort_array(F.collect_set(F.struct("start", "end")))
            ).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    joined = indexed_documents(index).join(hits, ["segment", "slot"], "left")
    items = F.coalesce("items", F.array())
    return joined.select(
        *DOC_KEY_COLUMNS,
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        items.alias("items")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns."""
    with ScratchStorage() as scratch:
        contamination = find_contamination(
            scratch.store(index_segments(docs), packed=True), benchmark, window, slop
        )
        return anti_join_docs(
            docs, store(contamination.filter("n_hit > 0").select(*DOC_KEY_COLUMNS))
        )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of the spans, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["count"] + newly_covered).alias("count"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("count"), zero.alias("reach")), merge_span
    )["count"]


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: the matched word count, and a count and digest of matched items."""
    index = build_index(
        read_corpus_table(spark, data_dir, "documents"),
        generate_unique_path(spark, "index"),
    )
    return find_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256_of_list(F.col("items"), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
