"""Bootstrap confidence intervals for each product's mean helpfulness."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.scalars import clamp, ratio
from starsift.operators.reviews import drop_nulls, usable_reviews
from starsift.operators.sizing import spread_by
from starsift.operators.skew import skew_join
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize

RESAMPLES = 500
BOUNDS = (0.025, 0.975)

# Target number of distinct helpfulness ratios per block. Splitting large products into blocks avoids task skew.
BLOCK_VALUES = 2000


def bootstrap_helpfulness(
    reviews: DataFrame, min_reviews: int = 30, seed: int = 1
) -> DataFrame:
    """Compute mean helpfulness and its 95% confidence interval for products with enough usable reviews.

    Uses the Poisson bootstrap: each review gets an independent Poisson(1) weight in each resample,
    so blocks of a product's reviews can be resampled separately. The n reviews with the same
    helpfulness ratio need only one Poisson(n) draw.
    """
    usable = usable_reviews(drop_nulls(reviews, "product_id"))
    histogram = materialize(
        usable.groupBy("product_id", "helpfulness").agg(F.count("*").alias("reviews"))
    )
    product_stats = histogram.groupBy("product_id").agg(
        F.sum("reviews").alias("review_count"),
        ratio(F.sum(F.col("helpfulness") * F.col("reviews")), F.sum("reviews")).alias(
            "mean_helpfulness"
        ),
        F.ceil(F.count("*") / BLOCK_VALUES).alias("blocks"),
    )
    eligible_products = product_stats.filter(F.col("review_count") >= min_reviews)

    block_hash = F.xxhash64(
        F.lit(seed), "product_id", F.pmod(F.xxhash64("helpfulness"), "blocks")
    )
    bounds = (
        skew_join(
            histogram, eligible_products.select("product_id", "blocks"), ["product_id"]
        )
        .select("product_id", block_hash.alias("block"), "helpfulness", "reviews")
        .transform(spread_by, "product_id", "block")
        .groupBy("product_id", "block")
        .applyInArrow(
            _resample_block,
            "product_id string, resample long, drawn long, total double",
        )
        .groupBy("product_id", "resample")
        .agg(ratio(F.sum("total"), F.sum("drawn")).alias("mean"))
        .groupBy("product_id")
        .agg(F.percentile("mean", list(BOUNDS)).alias("bounds"))
    )
    return eligible_products.join(bounds, "product_id").select(
        "product_id",
        "review_count",
        "mean_helpfulness",
        clamp(F.col("bounds")[0], 0.0, 1.0).alias("lower_bound"),
        clamp(F.col("bounds")[1], 0.0, 1.0).alias("upper_bound"),
    )


def _resample_block(block: pa.Table) -> pa.Table:
    """Return a block's sampled review count and helpfulness sum for each resample.

    Rows are sorted and the RNG is seeded with the block hash, so task retries are deterministic.
    """
    block = block.sort_by("helpfulness")
    rng = np.random.default_rng(block["block"][0].as_py() % 2**64)
    weights = rng.poisson(block["reviews"].to_numpy(), (RESAMPLES, len(block)))
    return pa.table(
        {
            "product_id": pa.repeat(block["product_id"][0], RESAMPLES),
            "resample": np.arange(RESAMPLES),
            "drawn": weights.sum(axis=1),
            "total": (weights * block["helpfulness"].to_numpy()).sum(axis=1),
        }
    )


def helpfulness_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a 95% confidence interval for mean helpfulness for each product in the export with enough reviews."""
    return bootstrap_helpfulness(read_table(spark, data_dir, "reviews"))
