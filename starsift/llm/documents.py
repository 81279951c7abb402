"""Helpers for reading corpus tables and for building and joining on document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.sizing import repartition_if_small
from starsift.sources.filesystem import literal_pattern

# Ids may be null or duplicated, so results are joined back to documents on both id and text hash.
DOC_KEY_COLUMNS = ("doc_id", "text_key")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``conversations`` with its stored schema."""
    return spark.read.parquet(literal_pattern(f"{data_dir}/{name}.parquet"))


def empty_if_null(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key() -> Column:
    """Return the hash of a document's text."""
    return F.xxhash64(empty_if_null("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and a non-null ``text``, dropping all other columns."""
    return repartition_if_small(docs).select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        empty_if_null("text").alias("text"),
    )


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the materialized ``doc_keys``, preserving all columns."""
    return _join_on_doc_key(docs, doc_keys, "anti")


def semi_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the materialized ``doc_keys``, preserving all columns."""
    return _join_on_doc_key(docs, doc_keys, "semi")


def _join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on the document key. Texts are shuffled only if ``doc_keys`` is too large to broadcast."""
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
    )
    keyed_docs = docs.select(
        join_key.alias("identity"), F.struct("*").alias("document")
    )
    return keyed_docs.join(
        doc_keys.select(F.struct(*DOC_KEY_COLUMNS).alias("identity")), "identity", how
    ).select("document.*")
