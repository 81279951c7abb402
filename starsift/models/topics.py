"""Topic modelling of review text, with review statistics per product and topic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import has_consistent_votes, helpfulness, review_text
from starsift.functions.scalars import ratio
from starsift.functions.text import tokenize_words
from starsift.models.allocation import fit_topics
from starsift.models.scoring import sum_per_list
from starsift.operators.ranking import top_per_group
from starsift.operators.reviews import rated_reviews
from starsift.operators.sizing import spread_by, repartition_if_small
from starsift.operators.skew import skew_join
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize, materialize_with_metrics

# Number of feature hashing buckets for topical words, regardless of vocabulary size.
FEATURES = 2**17

# Maximum document frequency. Words in a larger fraction of reviews are too common to indicate a topic.
MAX_WORD_SHARE = 0.2

# A word is topical if, given that it occurs in one review of a product, the product's other reviews contain it
# at least MIN_LIFT times as often as reviews overall, and it recurs within at least MIN_RECURRENCES products.
MIN_LIFT = 2.0
MIN_RECURRENCES = 3

LABEL_WORDS = 6


def summarise_topics(reviews: DataFrame, topics: int = 12, seed: int = 1) -> DataFrame:
    """Return the topic's top words, review count, mean rating and mean helpfulness per product and topic.

    Individual reviews are too short to train on, so latent Dirichlet allocation (LDA) is fitted on one pooled
    document per product; reviews with a null product form one group. Each rated review is then assigned to
    its dominant topic, or to a null topic if it has no topical words.
    """
    docs = repartition_if_small(rated_reviews(reviews)).select(
        F.monotonically_increasing_id().alias("review"),
        "product_id",
        "star_rating",
        F.when(has_consistent_votes(), helpfulness()).alias("helpfulness"),
        F.array_distinct(tokenize_words(review_text())).alias("words"),
    )
    docs, metrics = materialize_with_metrics(docs, reviews=F.count("*"))
    tokens = docs.select("review", "product_id", F.explode("words").alias("word"))
    word_counts = materialize(
        _drop_common_words(tokens, metrics["reviews"])
        .groupBy("product_id", "word")
        .count()
    )
    vocab = materialize(_select_topical_words(word_counts, docs, metrics["reviews"]))

    model = fit_topics(
        materialize(_build_bags_of_words(skew_join(word_counts, vocab, ["word"]))),
        FEATURES,
        topics,
        seed,
    )
    weights = model / np.maximum(model.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    features = (
        skew_join(tokens, vocab, ["word"])
        .groupBy("review")
        .agg(F.collect_list("feature").alias("own"))
    )
    assigned = docs.join(
        features.select(
            "review", _dominant_topic(F.col("own"), weights).alias("topic")
        ),
        "review",
        "left",
    )
    labelled = assigned.withColumn(
        "topic_words", F.get(F.lit(_build_topic_labels(vocab, weights)), "topic")
    )
    return labelled.groupBy("product_id", "topic", "topic_words").agg(
        F.count("*").alias("review_count"),
        F.avg("star_rating").alias("mean_rating"),
        F.avg("helpfulness").alias("mean_helpfulness"),
    )


def _drop_common_words(tokens: DataFrame, review_count: int) -> DataFrame:
    """Drop words above the maximum document frequency. They make up most of the text, so filter them early."""
    common_words = (
        tokens.groupBy("word")
        .count()
        .filter(F.col("count") > MAX_WORD_SHARE * review_count)
    )
    return skew_join(tokens, materialize(common_words.select("word")), ["word"], "anti")


def _select_topical_words(
    word_counts: DataFrame, docs: DataFrame, review_count: int
) -> DataFrame:
    """Select words with high within-product lift. This removes stop words in any language without a word list."""
    review_counts = docs.groupBy("product_id").agg(F.count("*").alias("reviews"))
    count = F.col("count")
    word_stats = (
        skew_join(word_counts, review_counts, ["product_id"], match_null=True)
        .groupBy("word")
        .agg(
            F.sum(count).alias("uses"),
            ratio(
                F.sum(count * ratio(count - 1, F.col("reviews") - 1)), F.sum(count)
            ).alias("rate_in_same_product"),
            F.count_if(count > 1).alias("recurrences"),
        )
    )
    meets_min_lift = F.col("rate_in_same_product") * review_count >= MIN_LIFT * F.col(
        "uses"
    )
    vocab = word_stats.filter(
        meets_min_lift & (F.col("recurrences") >= MIN_RECURRENCES)
    )
    return vocab.select(
        "word", "uses", F.pmod(F.xxhash64("word"), F.lit(FEATURES)).alias("feature")
    )


def _build_bags_of_words(word_counts: DataFrame) -> DataFrame:
    """Build one ``bag`` of log-scaled feature counts per product, with at most ``FEATURES`` entries."""
    weighted = word_counts.groupBy("product_id", "feature").agg(
        F.log2(2 * F.sum("count")).alias("weight")
    )
    bag = F.sort_array(F.collect_list(F.struct("feature", "weight"))).alias("bag")
    return spread_by(weighted, "product_id").groupBy("product_id").agg(bag)


def _topic_scores(features: Column, weights: np.ndarray) -> Column:
    """Return one score per topic by summing the normalised topic weights of the features in each array."""
    known_features = np.flatnonzero(weights.any(axis=1))
    known_weights = weights[known_features]

    @F.arrow_udf("array<double>")
    def sum_topic_weights(feature_lists: pa.Array) -> pa.Array:
        sums = sum_per_list(
            feature_lists,
            pa.array(np.searchsorted(known_features, feature_lists.flatten())),
            known_weights,
        )
        return pa.FixedSizeListArray.from_arrays(
            sums.ravel(), known_weights.shape[1]
        ).cast(pa.list_(pa.float64()))

    return sum_topic_weights(features)


def _dominant_topic(features: Column, weights: np.ndarray) -> Column:
    scores = _topic_scores(F.sort_array(features), weights)
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _build_topic_labels(vocab: DataFrame, weights: np.ndarray) -> list[str]:
    """Build a label for each topic from the words with the highest expected counts in that topic."""
    word_topics = vocab.select(
        "word",
        "uses",
        F.posexplode(_topic_scores(F.array("feature"), weights)).alias(
            "topic", "share"
        ),
    )
    order_by = [(F.col("uses") * F.col("share")).desc(), F.asc("word")]
    top_words = top_per_group(word_topics, ["topic"], order_by, LABEL_WORDS)
    rows = sorted(top_words.select("topic", "place", "word").collect())
    return [
        " ".join(row.word for row in rows if row.topic == topic)
        for topic in range(weights.shape[1])
    ]


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table and summarise ratings and helpfulness per product and discovered topic."""
    return summarise_topics(read_table(spark, data_dir, "reviews"))
