"""Audit the files and schemas in a landing directory before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.archive import unpack_review_files
from starsift.sources.footers import READABLE, inspect_footers, stored_type
from starsift.sources.listing import list_files
from starsift.sources.workspace import materialize


def audit_files(spark: SparkSession, root: str) -> DataFrame:
    """Report the size, row count and corruption status of every file under ``root``, regardless of file name."""
    footers = inspect_footers(list_files(spark, root), root)
    return footers.select("path", "size_bytes", "footer_length", "num_rows", "status")


def catalog_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per top-level column of every readable file under ``root``."""
    columns = _file_schemas(spark, root).select("path", F.posexplode("columns"))
    return columns.select("path", (F.col("pos") + 1).alias("ordinal"), "col.*")


def find_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Report column differences between each readable file and the first, whose schema a read would infer.

    ``drift`` is ``missing``, ``added`` or ``retyped``. Column order and nullability are not compared.
    """
    schemas = materialize(_file_schemas(spark, root))
    baseline = schemas.agg(F.min_by("columns", "path")).scalar()
    comparison = schemas.withColumn("baseline", baseline).withColumn(
        "name", F.explode(F.array_union("baseline.name", "columns.name"))
    )
    expected = stored_type(F.col("name"), "baseline")
    actual = stored_type(F.col("name"))
    drift = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "added")
        .otherwise("retyped")
    )
    return comparison.filter(~expected.eqNullSafe(actual)).select(
        "path",
        "name",
        drift.alias("drift"),
        expected.alias("expected_type"),
        actual.alias("actual_type"),
    )


def _file_schemas(spark: SparkSession, root: str) -> DataFrame:
    footers = inspect_footers(list_files(spark, root), root)
    return footers.filter(F.col("status") == READABLE).select("path", "columns")


def parquet_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every file in the landing directory."""
    return audit_files(spark, unpack_review_files(spark, data_dir))


def parquet_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored columns of every readable file in the landing directory."""
    return catalog_schemas(spark, unpack_review_files(spark, data_dir))


def parquet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the landing directory, using the first file as the baseline."""
    return find_schema_drift(spark, unpack_review_files(spark, data_dir))
