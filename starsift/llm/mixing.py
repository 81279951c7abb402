"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

A source whose target is 2.4 times its size contributes two full copies of every document. The remaining 0.4 is a
fixed-size sample, measured in words. Each document gets an inclusion probability ``p`` and a uniform draw ``u``,
and documents are selected in ascending order of ``(u / (1 - u)) / (p / (1 - p))`` until the sample size is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.documents import empty_if_null, read_corpus_table
from starsift.llm.scratch import ScratchStorage, store
from starsift.llm.words import WORD_PATTERN
from starsift.operators.sizing import repartition_if_small
from starsift.operators.skew import join_on

# Radix layout of a sampling rank: number of digits and bits per digit.
_RANK_DIGITS = 4
_DIGIT_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    ``weights`` maps sources to weights; missing sources get 0. A sequence is instead assigned round-robin to the
    sources in code point order, nulls last. A budget of ``total_share`` times the total word count is allocated by
    weight. Each source is capped at ``max_copies`` times its size, and the excess is redistributed to the others.

    Inclusion probabilities are proportional to the column named by ``preference``, such as a quality score, or by
    default to the square root of the document size. A null or non-positive preference gets the lowest priority.
    """

    weights: Mapping[str, float] | Sequence[float] = (1, 2, 3)
    total_share: float = 1.0
    max_copies: int = 3
    preference: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute the number of ``copies`` to include for each row of ``doc_id``, ``text`` and ``source``.

    Also returns the row's ``source``, ``size`` in words and words ``taken``, plus the per-source ``source_size`` and
    ``target``. A source deviates from its target by at most half the words at the boundary rank, which is usually a
    single document. Draws are hashes of the seed, id and text, so results are deterministic regardless of partitioning.

    Null is treated as a separate source. Null or empty text has size 0, and a source of size 0 contributes nothing.
    Long texts are not truncated. Rows with tied ranks, such as duplicates, are included or excluded together, and
    rows with a null id are sampled normally. Other columns are ignored, and empty input produces empty output.
    """
    candidates = store(_add_sampling_columns(docs, config, F.col("doc_id")))
    plan = _with_copy_counts(candidates, _compute_rank_cutoffs(candidates, config))
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", selected_words, "source", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row according to its ``plan_mix`` copy count, preserving all columns."""
    candidates = _add_sampling_columns(docs, config, F.struct("*").alias("document"))
    with ScratchStorage() as scratch:
        cutoffs = _compute_rank_cutoffs(
            scratch.store(candidates.drop("document")), config
        )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _with_copy_counts(candidates, cutoffs)
        .select("document", repeats)
        .select("document.*")
    )


def _add_sampling_columns(
    docs: DataFrame, config: MixConfig, passthrough_col: Column
) -> DataFrame:
    text = empty_if_null("text")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), F.col("doc_id").cast("long"), text), 12
    )
    candidates = repartition_if_small(docs).select(
        passthrough_col,
        F.col("source").cast("string"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
        (F.col(config.preference) if config.preference else F.lit(None)).alias(
            "preference"
        ),
    )
    # Cast to decimal so that sums do not depend on aggregation order.
    preference = (
        F.col("preference") if config.preference else F.sqrt("size")
    ).try_cast("decimal(15,6)")
    return candidates.withColumn(
        "preference", F.greatest(preference, F.lit(1e-6).cast("decimal(15,6)"))
    )


def _compute_source_targets(candidates: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, ``whole_copies``, remaining words to sample (``wanted``) and
    the ``scale`` from preferences to inclusion probabilities. The unpartitioned windows see only one row per source.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sources = candidates.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("preference") * F.col("size")).cast("double").alias("mass"),
    )
    capacity = config.max_copies * size

    # Water-filling: as the level (words per unit of weight) rises, sources reach capacity in this order. Assuming all
    # preceding sources are saturated gives a lower bound on the level, which is exact if only those are saturated.
    saturation_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = config.total_share * F.sum(size).over(full_window) - F.zeroifnull(
        F.sum(capacity).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    level = F.max(F.when(weight > 0, F.col("level"))).over(full_window)

    return (
        sources.withColumn("weight", _source_weight(config.weights))
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", F.least(capacity.cast("double"), weight * F.zeroifnull(level))
        )
        .withColumn("whole_copies", F.zeroifnull(F.floor(F.try_divide("target", size))))
        .withColumn("wanted", F.col("target") - F.col("whole_copies") * size)
        .withColumn("scale", F.zeroifnull(F.try_divide("wanted", "mass")))
        .drop("weight", "level", "mass")
    )


def _source_weight(weights: Mapping[str, float] | Sequence[float]) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        weight_by_source = F.create_map(
            *map(F.lit, chain.from_iterable(zip(weights, values)))
        )
        return F.zeroifnull(F.try_element_at(weight_by_source, F.col("source")))
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit(values)[source_idx % len(values)]


def _sampling_rank() -> Column:
    """Encode the odds ratio ``q`` as the leading bits of ``q / (1 + q)``. An inclusion probability of 1 gives rank 0."""
    draw = F.col("draw")
    inclusion_prob = F.least(F.col("preference") * F.col("scale"), F.lit(1.0))
    q_numerator = draw * (1 - inclusion_prob)
    q_denominator = inclusion_prob * (1 - draw)
    return F.ceil(
        q_numerator
        / (q_numerator + q_denominator)
        * ((1 << _RANK_DIGITS * _DIGIT_BITS) - 1)
    )


def _compute_rank_cutoffs(candidates: DataFrame, config: MixConfig) -> DataFrame:
    """Return the targets from ``_compute_source_targets``, each with the ``cutoff`` below which ranks are sampled.

    Uses radix selection instead of sorting, since a skewed source may hold much of the corpus. The cutoff is found
    digit by digit from word counts that are pre-aggregated before the shuffle, so each window partition holds at
    most one row per digit value.
    """
    with ScratchStorage() as scratch:
        sources = scratch.store(
            _compute_source_targets(candidates, config).withColumn(
                "prefix", F.lit(0).cast("long")
            )
        )
        passthrough_cols = sources.drop("prefix").columns
        digit_window = Window.partitionBy("source").orderBy("prefix")
        for shift in range((_RANK_DIGITS - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS):
            ranked = join_on(
                candidates, sources, ["source"], "inner", match_null=True
            ).withColumn("rank", _sampling_rank())
            histogram = (
                ranked.filter(
                    F.shiftright("rank", shift + _DIGIT_BITS) == F.col("prefix")
                )
                .groupBy(*passthrough_cols, F.shiftright("rank", shift).alias("prefix"))
                .agg(F.sum("size").alias("words"))
                .withColumn(
                    "wanted",
                    F.col("wanted")
                    - (F.sum("words").over(digit_window) - F.col("words")),
                )
                .withColumn("is_last", F.lead("prefix").over(digit_window).isNull())
            )
            sources = scratch.store(
                histogram.filter("wanted >= 0 AND (wanted < words OR is_last)")
            )
        cutoff = F.col("prefix") + (2 * F.col("wanted") > F.col("words")).cast("long")
        return store(
            sources.select(
                "source",
                "source_size",
                "target",
                "whole_copies",
                "scale",
                cutoff.alias("cutoff"),
            )
        )


def _with_copy_counts(candidates: DataFrame, cutoffs: DataFrame) -> DataFrame:
    joined = join_on(candidates, cutoffs, ["source"], "inner", match_null=True)
    return joined.withColumn(
        "copies",
        F.col("whole_copies") + (_sampling_rank() < F.col("cutoff")).cast("long"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mix plan for all documents using the default config."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"))
