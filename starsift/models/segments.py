"""Customer segmentation by review count, mean rating and mean helpfulness."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.reviews import drop_nulls, usable_reviews
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize_with_metrics

# Features that vary less than this are treated as constant; means of equal ratios can differ by rounding error.
_MIN_STDDEV = 1e-12


def segment_customers(
    reviews: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with a usable review by running k-means on three standardised features."""
    profiles = (
        usable_reviews(drop_nulls(reviews, "customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("star_rating").alias("mean_rating"),
            F.avg("helpfulness").alias("mean_helpfulness"),
        )
    )
    features = [F.log("review_count"), F.col("mean_rating"), F.col("mean_helpfulness")]
    profiles, metrics = materialize_with_metrics(
        profiles,
        customers=F.count("*"),
        means=F.array(*map(F.avg, features)),
        spreads=F.array(*map(F.stddev_pop, features)),
    )
    if metrics["customers"] == 0:
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *map(_standardise, features, metrics["means"], metrics["spreads"])
    )
    features_df = profiles.withColumn("point", array_to_vector(scaled_features))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        featuresCol="point",
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).drop("point")


def _standardise(trait: Column, mean: float, spread: float) -> Column:
    return (trait - mean) / spread if spread > _MIN_STDDEV else F.lit(0.0)


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table and cluster its customers into five segments."""
    return segment_customers(read_table(spark, data_dir, "reviews"))
