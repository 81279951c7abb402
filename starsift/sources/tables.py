"""Schemas and readers for the standard tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.filesystem import literal_pattern
from starsift.sources.parquet import read_folders, read_parquet, stored_columns

SCHEMAS = {
    # The raw review export. It has no primary key, and any value may be null or corrupt.
    "reviews": """
        review_id string, customer_id bigint, product_id string, star_rating string,
        helpful_votes int, total_votes int, marketplace string, verified_purchase string,
        review_headline string, review_body string, reviewed_at timestamp_ntz, received_at timestamp_ntz
    """,
    # A landing directory, one row per file.
    "review_files": "path string, content binary, modified_at timestamp_ntz",
    # Additional raw reviews, as key/value records from a log.
    "keyed_reviews": """
        record_id bigint,
        key struct<product_id: string, review_id: string>,
        value struct<customer_id: bigint, star_rating: string, helpful_votes: int, total_votes: int,
                     origin: struct<marketplace: string, verified_purchase: string>>,
        emitted_at timestamp_ntz
    """,
    # CDC inserts, updates and deletes not yet applied to the export. Duplicate IDs indicate redeliveries.
    "review_changes": """
        change_id bigint, change_type string, review_id string, customer_id bigint, product_id string,
        star_rating string, helpful_votes int, total_votes int,
        changed_at timestamp_ntz, received_at timestamp_ntz
    """,
    # Individual votes from the app, not included in the export's counts. Duplicate IDs indicate redeliveries.
    "review_votes": """
        vote_id bigint, review_id string, voter_id bigint, is_helpful boolean,
        voted_at timestamp_ntz, received_at timestamp_ntz
    """,
    # The catalog, one row per product.
    "products": """
        product_id string, product_title string, product_category string, merged_into string,
        list_price decimal(10,2), released_on date, in_print boolean, tags array<string>,
        dimensions struct<page_count: int, weight_kg: float>, cover_digest binary, updated_at timestamp_ntz
    """,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with its declared schema.

    Columns missing from its files are dropped, so a job that needs one fails instead of reading nulls.
    """
    df = read_folders(spark, SCHEMAS[table_name], _path(data_dir, table_name))
    missing_columns = set(df.columns).difference(stored_columns(df))
    return df.drop(*missing_columns) if missing_columns else df


def read_table_as_stored(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that must detect schema drift."""
    return read_parquet(spark, table_pattern(data_dir, table_name))


def table_pattern(data_dir: str, table_name: str) -> str:
    """Return a glob pattern that matches only this table."""
    return literal_pattern(_path(data_dir, table_name))


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
