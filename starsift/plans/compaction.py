"""Compact small shards into a few large files per landing month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.scalars import zero_if_null
from starsift.functions.times import start_of_month
from starsift.operators.sizing import packing_small_files, spread_by
from starsift.operators.skew import skew_join
from starsift.plans.scans import EXPORT_PATTERN
from starsift.sources.archive import unpack_files
from starsift.sources.filesystem import literal_pattern
from starsift.sources.listing import matched_files
from starsift.sources.parquet import read_parquet, source_path, write_parquet
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize, generate_unique_path

TARGET_FILE_BYTES = 64 * 1024 * 1024

# Shuffle adjacent rows of a shard together to preserve their order, and therefore their compression ratio.
BLOCK_ROWS = 4096

# Bytes per unit of weight when estimating skew from shard sizes.
_WEIGHT_BYTES = 4096


def compact_files(
    spark: SparkSession,
    root: str,
    pattern: str,
    output_dir: str,
    landing_times: DataFrame | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the matching shards into ``landing_month`` partitions, preserving all rows and columns.

    Each month gets at most one file per ``target_bytes`` of input, rounded up. A file's landing time is its
    modification time, unless ``landing_times`` overrides ``modified_at`` for its ``path``. The source shards
    are left unchanged. Returns a per-month report computed from the written files.
    """
    shards = read_parquet(
        spark, f"{literal_pattern(root)}/{pattern}", merge_schema=True
    )
    files = materialize(
        _size_weighted_paths(matched_files(spark, root, pattern), landing_times)
    )
    month_stats = files.groupBy("landing_month").agg(
        F.count("*").alias("files_in"),
        F.ceil(F.sum("size_bytes") / target_bytes).alias("_slots"),
    )
    targets = materialize(skew_join(files, month_stats, ["landing_month"])).select(
        "_path", "landing_month", "_slots"
    )

    block_id = F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)
    source_rows = shards.select(
        "*", source_path(spark, root).alias("_path"), block_id.alias("_block")
    )
    bucket_id = F.pmod(F.xxhash64("_path", "_block"), F.col("_slots"))
    repartitioned = (
        skew_join(
            source_rows, targets, ["_path"], "left", keys_like=_paths_by_size(files)
        )
        .transform(spread_by, "landing_month", bucket_id)
        .drop("_path", "_block", "_slots")
    )
    with packing_small_files(shards):
        compacted = write_parquet(
            repartitioned, output_dir, partition_by=["landing_month"]
        )
    return _build_compaction_report(month_stats, compacted)


def _size_weighted_paths(
    files: DataFrame, landing_times: DataFrame | None
) -> DataFrame:
    landed_at = F.col("modified_at")
    if landing_times is not None:
        files = files.join(
            landing_times.select("path", landed_at.alias("recorded_at")), "path", "left"
        )
        landed_at = F.coalesce("recorded_at", "modified_at")
    return files.select(
        F.col("path").alias("_path"),
        "size_bytes",
        start_of_month(landed_at).alias("landing_month"),
    )


def _paths_by_size(files: DataFrame) -> DataFrame:
    """Repeat each ``_path`` in proportion to its file size, so skew can be detected without opening any shards."""
    return files.select(
        "_path", F.explode(F.sequence(F.lit(0), "size_bytes", F.lit(_WEIGHT_BYTES)))
    )


def _build_compaction_report(month_stats: DataFrame, compacted: DataFrame) -> DataFrame:
    output_stats = compacted.groupBy("landing_month").agg(
        F.count("*").alias("row_count"),
        F.sum("total_votes").alias("total_votes_sum"),
        F.count_distinct("_metadata.file_path").alias("files_out"),
    )
    return month_stats.join(output_stats, "landing_month", "left").select(
        "landing_month",
        "files_in",
        zero_if_null("row_count").alias("row_count"),
        "total_votes_sum",
        zero_if_null("files_out").alias("files_out"),
    )


def review_files_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the exported shards by their recorded landing month."""
    archive = read_table(spark, data_dir, "review_files")
    return compact_files(
        spark,
        unpack_files(archive),
        EXPORT_PATTERN,
        generate_unique_path(spark, "compacted"),
        archive,
    )
