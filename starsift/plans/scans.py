"""Read and write the standard tables as is, without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.archive import unpack_review_files
from starsift.sources.filesystem import literal_pattern
from starsift.sources.parquet import (
    read_folders,
    read_parquet,
    source_path,
    write_parquet,
)
from starsift.sources.tables import read_table_as_stored
from starsift.sources.workspace import generate_unique_path

# Glob patterns, relative to the landing directory, for the shop's own export shards and external providers' files.
EXPORT_PATTERN = "export/*/*.parquet"
INBOX_PATTERN = "inbox/*/*.parquet"

EXPORT_COLUMNS = """
    customer_id bigint, product_id string, review_id string, star_rating string, helpful_votes int,
    total_votes int, marketplace string, verified_purchase string, review_date date
"""


def exported_shards(spark: SparkSession, data_dir: str) -> str:
    """Unpack the landing directory and return the glob pattern for its export shards."""
    return f"{literal_pattern(unpack_review_files(spark, data_dir))}/{EXPORT_PATTERN}"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw review export using the schema stored in its file."""
    return read_table_as_stored(spark, data_dir, "reviews")


def parquet_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export shards using the schema of the first shard."""
    return read_parquet(spark, exported_shards(spark, data_dir))


def parquet_merged_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export shards with schema merging and add each row's source file ``path``."""
    root = unpack_review_files(spark, data_dir)
    shards = read_parquet(
        spark, f"{literal_pattern(root)}/{EXPORT_PATTERN}", merge_schema=True
    )
    with_path = shards.select(source_path(spark, root).alias("path"), "*")
    # Known columns come first in a fixed order, and are present even if no shard has them yet.
    return read_folders(spark, f"path string, {EXPORT_COLUMNS}").unionByName(
        with_path, allowMissingColumns=True
    )


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the catalog, including nested columns, and return a flattened view of the copy for verification."""
    output_dir = generate_unique_path(spark, "catalog")
    write_parquet(read_table_as_stored(spark, data_dir, "products"), output_dir)
    return read_parquet(spark, literal_pattern(output_dir)).select(
        "product_id",
        "product_title",
        "product_category",
        "merged_into",
        "list_price",
        "released_on",
        "in_print",
        F.array_size("tags").alias("tag_count"),
        F.array_join("tags", "|", "?").alias("tags_text"),
        F.isnotnull("dimensions").alias("has_dimensions"),
        "dimensions.page_count",
        "dimensions.weight_kg",
        F.hex("cover_digest").alias("cover_hex"),
        "updated_at",
    )


ALL_REVIEWS_SQL = "SELECT * FROM reviews"

FLAT_CATALOG_SQL = """
    SELECT product_id, product_title, product_category, merged_into, list_price, released_on, in_print,
           len(tags)::INTEGER AS tag_count,
           CASE WHEN len(tags) = 0 THEN ''
                ELSE array_to_string([coalesce(tag, '?') FOR tag IN tags], '|') END AS tags_text,
           dimensions IS NOT NULL AS has_dimensions,
           dimensions.page_count AS page_count,
           dimensions.weight_kg AS weight_kg,
           hex(cover_digest) AS cover_hex,
           updated_at
    FROM products
"""
