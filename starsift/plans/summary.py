"""The main job: one row per product with its votes, mean rating and mean helpfulness."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.reviews import COMMON_SCHEMA
from starsift.operators.fields import conform_to_schema
from starsift.operators.key_value import (
    flatten_key_value,
    group_by_fields,
    has_key_and_value,
)
from starsift.operators.reviews import clean_reviews, summary_measures
from starsift.operators.sizing import packing_small_files, skip_tiny_file_pruning
from starsift.plans.scans import exported_shards
from starsift.sources.parquet import read_parquet, write_parquet
from starsift.sources.tables import read_table, table_pattern
from starsift.sources.workspace import generate_unique_path
from starsift.sql_terms import METRICS_SQL, IS_VALID_REVIEW


def summarise_products(reviews: DataFrame) -> DataFrame:
    """Summarise raw reviews per product. Only valid reviews are counted, without deduplication.

    The plan is one scan of four columns, with the validation filters pushed down, and one shuffle of
    partial sums. Reviews with a null ``product_id`` form their own group.
    """
    return (
        reviews.transform(clean_reviews)
        .transform(group_by_fields, ["product_id"], summary_measures())
        .transform(flatten_key_value)
    )


def run_summary(
    spark: SparkSession, input_pattern: str, output_dir: str, mode: str = "error"
) -> DataFrame:
    """Summarise the reviews in the Parquet files matching a glob pattern, then write and return the result."""
    reviews = read_parquet(spark, input_pattern)
    with packing_small_files(reviews), skip_tiny_file_pruning(reviews):
        return write_parquet(summarise_products(reviews), output_dir, mode)


def combine_sources(*sources: DataFrame) -> DataFrame:
    """Union raw reviews from sources whose columns differ in order, type or number."""
    return reduce(
        DataFrame.union,
        (conform_to_schema(source, COMMON_SCHEMA) for source in sources),
    )


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary of the raw review export."""
    return run_summary(
        spark,
        table_pattern(data_dir, "reviews"),
        generate_unique_path(spark, "summary"),
    )


def product_summary_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary of the export shards in the landing directory."""
    return run_summary(
        spark, exported_shards(spark, data_dir), generate_unique_path(spark, "summary")
    )


def all_sources_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a combined summary of the flat export, the key/value log and the export shards."""
    reviews = combine_sources(
        read_table(spark, data_dir, "reviews"),
        flatten_key_value(
            read_table(spark, data_dir, "keyed_reviews").filter(has_key_and_value())
        ),
        read_parquet(spark, exported_shards(spark, data_dir)),
    )
    return write_parquet(
        summarise_products(reviews), generate_unique_path(spark, "summary")
    )


PRODUCT_SUMMARY_SQL = f"SELECT product_id, {METRICS_SQL} FROM reviews WHERE {IS_VALID_REVIEW} GROUP BY product_id"
