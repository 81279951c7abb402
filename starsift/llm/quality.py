"""Document quality filtering based on character and common-word distributions.

Tables, all-caps text, symbol noise and keyword lists are distributed differently from prose. Each document's
character-class and common-word histograms are compared to its language's profile by Jensen-Shannon distance.
"""

import json
import math
import string
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.documents import empty_if_null, read_corpus_table
from starsift.llm.scratch import ScratchStorage, store, use_small_batches
from starsift.llm.words import TokenizedTexts, as_bytes, split_words, text_chunks
from starsift.operators.sizing import repartition_if_small

# The most common words of each language, in roughly descending order of frequency.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was as with be by are this at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur il",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "it": "di e il la che a per in un è del non una i si le con della da al",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais",
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er om ook als",
}

# Fallback for languages without a common-word list. Only the character distance is meaningful for these.
OTHER_LANGUAGE = "other"

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"

# Base rules: the minimum word count and the maximum percentage of words in repeated trigrams.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Fixed-point scale for relative frequencies. Summing integers makes the result independent of row order.
_SHARE_UNITS = 10_000_000

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "n_chars"))
_METRICS_SCHEMA += ", language string, char_counts array<long>, word_counts array<long>"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 for identical histograms to 1 for disjoint ones.

    Histograms with fewer than ``min_chars`` characters or ``min_words`` words are too noisy to test. For the
    rest, the threshold is relaxed by the divergence expected from sampling noise at that sample size.
    """

    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars: int = 200
    min_words: int = 100
    common_words: Mapping[str, str] = field(default_factory=COMMON_WORDS.copy)


class LanguageProfile(NamedTuple):
    """A language's character-class and common-word distributions. The last word bin covers all other words."""

    characters: Sequence[float]
    words: Sequence[float]


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] | None = None,
) -> DataFrame:
    """Return counts, distances and a ``kept`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    Pass ``profiles`` from ``fit_language_profiles`` on a trusted corpus; by default they are fitted on ``docs``.
    Each document is compared to the language whose word list matches the most words, so a null or incorrect
    ``lang`` is tolerated. Ties are broken by ``lang``, then by list order. A ``lang`` without a word list maps to
    ``OTHER_LANGUAGE``.

    Null and empty texts fail the base rules. If a text is too short or its language has no profile, the distance
    is null and does not cause rejection. Texts are never truncated. The output has one row per input row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    metrics_df = store(_compute_metrics(docs, rules))
    scored_df = _apply_quality_rules(
        metrics_df,
        _fit_profiles(metrics_df, rules) if profiles is None else profiles,
        rules,
    )
    return scored_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "language",
        "char_distance",
        "word_distance",
    )


def keep_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns.

    Text is never shuffled or materialized. It does pass through Python, so this calls ``use_small_batches`` on
    the session.
    """
    profiles = fit_language_profiles(docs, rules) if profiles is None else profiles
    use_small_batches(docs.sparkSession)
    metrics_df = repartition_if_small(docs).select(
        F.struct("*").alias("document"), _metrics_column(rules).alias("measures")
    )
    return (
        _apply_quality_rules(
            metrics_df.select("document", "measures.*"), profiles, rules
        )
        .filter("kept")
        .select("document.*")
    )


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageProfile]:
    """Return each language's mean histograms over all its documents that pass the rules."""
    with ScratchStorage() as scratch:
        return _fit_profiles(scratch.store(_compute_metrics(docs, rules)), rules)


def _fit_profiles(
    metrics_df: DataFrame, rules: QualityRules
) -> dict[str, LanguageProfile]:
    """Fit profiles on deduplicated metrics, then refit without the outliers from the first pass."""
    with ScratchStorage() as scratch:
        candidates = scratch.store(
            metrics_df.filter(~_fails_base_rules()).drop("doc_id").distinct()
        )
        initial_profiles = _mean_histograms(candidates)
        return initial_profiles | _mean_histograms(
            _apply_quality_rules(candidates, initial_profiles, rules).filter("kept")
        )


def _mean_histograms(metrics_df: DataFrame) -> dict[str, LanguageProfile]:
    """Average the normalized histograms by language. Every document must contain at least one word.

    Only one row per language and bin is collected to the driver.
    """

    def to_fixed_point(counts_col: str, total_col: str) -> Column:
        return F.transform(
            counts_col,
            lambda count: F.rint(count / F.col(total_col) * _SHARE_UNITS).cast("long"),
        )

    bins = F.concat(
        to_fixed_point("char_counts", "n_chars"),
        to_fixed_point("word_counts", "n_words"),
    )
    means = (
        metrics_df.select("language", F.posexplode(bins).alias("bin", "units"))
        .groupBy("language", "bin")
        .agg(F.sum("units") / F.count("*") / _SHARE_UNITS)
    )
    histograms = defaultdict(list)
    for language, _, freq in sorted(means.collect()):
        histograms[language].append(freq)
    n_classes = len(CHARACTER_CLASSES)
    return {
        language: LanguageProfile(freqs[:n_classes], freqs[n_classes:])
        for language, freqs in histograms.items()
    }


def _apply_quality_rules(
    metrics_df: DataFrame, profiles: Mapping[str, LanguageProfile], rules: QualityRules
) -> DataFrame:
    def compute_distance(
        attribute: str, counts_col: str, total_col: str, min_total: int
    ) -> Column:
        distributions = {
            language: list(map(float, getattr(profile, attribute)))
            for language, profile in profiles.items()
        }
        by_language = F.from_json(
            F.lit(json.dumps(distributions)), "map<string, array<double>>"
        )
        reference = F.try_element_at(by_language, F.col("language"))
        return F.when(
            F.col(total_col) >= max(min_total, 1),
            jensen_shannon(F.col(counts_col), F.col(total_col), reference),
        )

    def is_within_threshold(
        distance_col: str, threshold: float, total_col: str, n_bins: int
    ) -> Column:
        sampling_bias = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), total_col)
        return F.coalesce(
            F.col(distance_col) ** 2 <= threshold**2 + sampling_bias, F.lit(True)
        )

    passes_char_check = is_within_threshold(
        "char_distance", rules.max_char_distance, "n_chars", len(CHARACTER_CLASSES)
    )
    passes_word_check = is_within_threshold(
        "word_distance", rules.max_word_distance, "n_words", _count_word_bins(rules)
    )
    return metrics_df.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "char_distance": compute_distance(
                "characters", "char_counts", "n_chars", rules.min_chars
            ),
            "word_distance": compute_distance(
                "words", "word_counts", "n_words", rules.min_words
            ),
        }
    ).withColumn("kept", ~F.col("base_failed") & passes_char_check & passes_word_check)


def jensen_shannon(counts: Column, total: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between ``counts / total`` and the ``reference`` distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        counts,
        reference,
        lambda count, freq: kl_term(count / total, freq) + kl_term(freq, count / total),
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)) / 2)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _count_word_bins(rules: QualityRules) -> int:
    return max(len(words.split()) for words in rules.common_words.values()) + 1


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    return (
        repartition_if_small(docs)
        .select("doc_id", _metrics_column(rules).alias("measures"))
        .select("doc_id", "measures.*")
    )


def _metrics_column(rules: QualityRules) -> Column:
    class_lookup = _character_classes()

    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_batch_metrics(texts: pa.Array, languages: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts, "lang": languages})])
        return pa.concat_arrays(
            [_compute_chunk_metrics(chunk, class_lookup, rules) for chunk in chunks]
        )

    return compute_batch_metrics(empty_if_null("text"), empty_if_null("lang"))


def _compute_chunk_metrics(
    chunk: pa.RecordBatch, class_lookup: np.ndarray, rules: QualityRules
) -> pa.StructArray:
    texts = as_bytes(chunk["text"])
    tokenized = split_words(chunk["text"])
    char_counts = np.array([_count_classes(text, class_lookup) for text in texts])
    counts_by_class = dict(zip(CHARACTER_CLASSES, char_counts.T))
    languages, word_counts = _count_common_words(
        tokenized, chunk["lang"].to_pylist(), rules
    )
    metrics = {
        "n_words": tokenized.lengths(),
        "word_chars": char_counts.sum(axis=1) - counts_by_class["space"],
        "n_symbols": counts_by_class["symbol"],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(tokenized),
        "n_chars": char_counts.sum(axis=1),
        "language": languages,
        "char_counts": list(char_counts),
        "word_counts": list(word_counts),
    }
    return pa.record_batch(metrics).to_struct_array()


def _character_classes() -> np.ndarray:
    """Build a character-class lookup table up to U+FFFF. Higher code points, mostly emoji, use the last entry."""
    by_category = {
        "Lu": "capital",
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "P": "punctuation",
    }
    categories = map(unicodedata.category, map(chr, range(1 << 16)))
    class_names = [
        by_category.get(category) or by_category.get(category[0], "other")
        for category in categories
    ]
    for characters, name in (
        (string.whitespace, "space"),
        ("!?¡¿", "exclamation"),
        (SYMBOLS, "symbol"),
    ):
        for character in characters:
            class_names[ord(character)] = name
    return np.array([CHARACTER_CLASSES.index(name) for name in class_names], np.uint8)


def _count_classes(text: bytes, class_lookup: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    return np.bincount(
        class_lookup.take(code_points, mode="clip"), minlength=len(CHARACTER_CLASSES)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(tokenized: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    repeat_counts = np.zeros(len(tokenized.bounds) - 1, np.int64)
    radix = len(tokenized.vocabulary)
    for text_idx, ids in enumerate(
        np.split(tokenized.ids.astype(np.int64), tokenized.bounds[1:-1])
    ):
        bigrams = ids[:-2] * radix + ids[1:-1]
        if radix**3 >= 1 << 63:
            bigrams = np.unique(bigrams, return_inverse=True)[1]
        trigrams = bigrams * radix + ids[2:]
        sorted_trigrams = np.sort(trigrams)
        duplicates = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
        if len(duplicates):
            is_repeat_start = (
                duplicates.take(np.searchsorted(duplicates, trigrams), mode="clip")
                == trigrams
            )
            repeat_counts[text_idx] = np.count_nonzero(
                np.convolve(is_repeat_start, np.ones(3, bool))
            )
    return repeat_counts


def _count_common_words(
    tokenized: TokenizedTexts, declared_langs: list[str], rules: QualityRules
) -> tuple[list[str], np.ndarray]:
    """Return each text's detected language and common-word counts, with all other words in the last bin."""
    word_lists = {
        language: words.split() for language, words in rules.common_words.items()
    } | {OTHER_LANGUAGE: []}
    common_vocab = sorted(set().union(*word_lists.values()))
    normalized_vocab = pc.utf8_trim(
        pc.utf8_lower(tokenized.vocabulary), string.punctuation
    )
    bin_indices = (
        pc.index_in(normalized_vocab, pa.array(common_vocab))
        .fill_null(len(common_vocab))
        .to_numpy()
    )
    shape = (len(declared_langs), len(common_vocab) + 1)
    term_counts = np.bincount(
        tokenized.owners() * shape[1] + bin_indices[tokenized.ids],
        minlength=math.prod(shape),
    ).reshape(shape)

    counts = np.zeros(
        (len(declared_langs), len(word_lists), _count_word_bins(rules)), np.int64
    )
    for lang_idx, words in enumerate(word_lists.values()):
        counts[:, lang_idx, : len(words)] = term_counts[
            :, [common_vocab.index(word) for word in words]
        ]
    lang_codes = np.array(list(word_lists))
    is_declared = np.array(
        [[language == code for code in word_lists] for language in declared_langs]
    )
    detected_idx = np.argmax(2 * counts.sum(axis=2) + is_declared, axis=1)
    detected_idx[
        [
            bool(language) and language not in rules.common_words
            for language in declared_langs
        ]
    ] = (len(word_lists) - 1)
    counts = counts[np.arange(len(declared_langs)), detected_idx]
    counts[:, -1] = tokenized.lengths() - counts.sum(axis=1)
    return lang_codes[detected_idx].tolist(), counts


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, distances and pass/fail result for every document in the corpus."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))
