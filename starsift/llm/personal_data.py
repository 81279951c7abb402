"""Detect personal data (PII) by format and by bootstrapped context patterns, using only DataFrame functions.

Addresses and numbers whose format can be validated are the *seeds*. The surrounding words form *patterns*, such as
``contact : _``. A pattern is trusted if most of the values it matches are, and its other values are then flagged too.
Their confidence propagates to further patterns in the next pass (Agichtein and Gravano, 2000).
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.documents import empty_if_null, read_corpus_table
from starsift.llm.expressions import bind, sha256_of_list
from starsift.llm.scratch import ScratchStorage, store
from starsift.operators.sizing import repartition_if_small


class PiiDetector(NamedTuple):
    """A regex ``pattern`` whose matches are validated by ``check``. Texts without the substring ``hint`` are skipped."""

    pattern: str
    hint: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Lookbehinds and possessive quantifiers keep time linear and stack depth constant, even on megabytes of digits or letters.
SEED_DETECTORS = {
    "email": PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": PiiDetector(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        ".",
        lambda value: value.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"),
    ),
    "card": PiiDetector(
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        "",
        _passes_luhn,
    ),
    "phone": PiiDetector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidates for context-based detection: tokens with at least six characters, including at least four digits.
DISCOVERED_KIND = "identifier"
_CANDIDATE_DETECTOR = PiiDetector(
    r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]++(?:[./:@][\w-]++)*+",
    "",
    lambda value: (F.length(value) >= 6) & (F.length(_extract_digits(value)) >= 4),
)

# Dates, times, year ranges and decimal numbers. These are not PII, and they lower the confidence of their patterns.
_NON_PII_PATTERN = r"\A(?:\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{2,4}|\d\d?:\d\d:\d\d|[12]\d{3}-[12]\d{3}|\d++\.\d++)\z"

_DETECTORS = SEED_DETECTORS | {DISCOVERED_KIND: _CANDIDATE_DETECTOR}
_CONTEXT_CHARS = 64
_CONTEXT_TOKEN_PATTERN = r"\p{L}+|[:=#]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern bootstrapping settings.

    A pattern's confidence is ``sum(confidence) / (count + 1)`` over its values, where seeds have confidence 1. It is
    trusted if it reaches ``min_confidence`` and has at least ``min_support`` trusted values. A discovered value gets
    the confidence of its highest-scoring pattern and is at most ``passes`` pattern hops from the seeds.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    passes: int = 3


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, as structs of ``kind``, ``start``, ``end`` and ``confidence``.

    Offsets are zero-based code point positions. Spans are sorted by kind, in ``SEED_DETECTORS`` order, then by start.
    Matches of each kind are leftmost and non-overlapping, and those that fail validation are dropped. Every occurrence
    of a discovered value is flagged unless it overlaps a seed. Values are deduplicated per pattern, so duplicate
    documents do not inflate confidence.

    Null or empty text has no spans, and long texts are not truncated. Every row gets a result, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    return _with_spans(docs, F.struct("doc_id"), bootstrap).select(
        "document.doc_id", "spans"
    )


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder, preserving all rows and columns.

    Placeholders name the kind, e.g. ``[EMAIL]``. Overlapping spans are merged and use the placeholder of the earliest
    span, with ties going to the longest. All other text is unchanged, and null text stays null.
    """
    masked_document = F.col("document").withField(
        "text", _mask_spans(F.col("document.text"), F.col("spans"))
    )
    return (
        _with_spans(docs, F.struct("*"), bootstrap)
        .select(masked_document.alias("document"))
        .select("document.*")
    )


def _with_spans(
    docs: DataFrame, passthrough_col: Column, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each row's ``spans`` along with the ``passthrough_col`` struct, aliased as ``document``."""
    text = empty_if_null("text")
    matches = F.flatten(
        F.array(
            *(
                _find_matches(text, kind, detector)
                for kind, detector in _DETECTORS.items()
            )
        )
    )
    scanned_docs = store(
        repartition_if_small(docs).select(
            passthrough_col.alias("document"),
            F.monotonically_increasing_id().alias("row"),
            F.when(text.rlike("[0-9@]"), matches).alias("found"),
        )
    )
    with ScratchStorage() as scratch:
        mentions = scratch.store(
            _extract_mentions(scanned_docs.select("row", F.inline("found")))
        )
        seeds = mentions.filter(F.col("kind") != DISCOVERED_KIND)
        candidates = mentions.filter(F.col("kind") == DISCOVERED_KIND)
        discovered = candidates.join(
            _discover_identifiers(mentions, bootstrap, scratch), "value"
        )
        sortable_span = F.struct(
            F.array_position(F.lit(list(_DETECTORS)), F.col("kind")).alias("place"),
            F.struct(
                "kind",
                "start",
                "end",
                F.col("confidence").cast("double").alias("confidence"),
            ).alias("span"),
        )
        pii_mentions = seeds.withColumn("confidence", F.lit(1)).unionByName(discovered)
        spans = store(
            pii_mentions.groupBy("row").agg(
                F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
            )
        )
    return scanned_docs.join(spans, "row", "left").select(
        "document", F.coalesce("spans", F.array()).alias("spans")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    Starts and ends are sorted independently. Text is kept from each end to the next start, unless that start is earlier.
    Slicing uses fixed-width UTF-32 for constant-time offset lookups, so runtime is linear for any number of spans.
    """

    def build_masked_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = F.substr(parts["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), utf32_slice), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            previous_end = parts["ends"][i]
            return F.when(
                previous_end <= span["start"],
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(parts["ends"], -1), F.length(text))
        return F.concat_ws("", F.transform(parts["starts"], mask_span), suffix)

    starts = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span["kind"])
    )
    parts = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.sort_array(
            starts.cast("array<struct<start: long, reach: long, kind: string>>")
        ).alias("starts"),
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")).alias(
            "ends"
        ),
    )
    return F.when(F.size(spans) > 0, bind(parts, build_masked_text)).otherwise(text)


def _find_matches(text: Column, kind: str, detector: PiiDetector) -> Column:
    """Return the detector's matches, each with its surrounding context and ``gap`` length since the previous match."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("at"),
                value.alias("value"),
                detector.check(value).alias("passes"),
                F.length(gaps[i]).alias("gap"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_if_matched(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind(
                F.split(text, detector.pattern),
                lambda gaps: build_match_structs(values, gaps),
            ),
        )

    matches = F.when(
        text.contains(detector.hint),
        bind(F.regexp_extract_all(text, F.lit(detector.pattern), 0), build_if_matched),
    )
    return F.coalesce(matches, F.array())


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """Return seeds and the candidates that overlap no seed, with offsets and patterns. Windows are per document."""
    start = F.col("start")
    end = F.col("end")
    is_seed = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy("row")
    kind_window = Window.partitionBy("row", "kind")
    valid_matches = (
        matches.repartition("row")
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(kind_window.orderBy("at")),
        )
        .withColumn("start", end - F.length("value"))
        .filter("passes")
        .withColumn(
            "seeds_until", F.max(F.when(is_seed, end)).over(doc_window.orderBy(start))
        )
        .withColumn(
            "seeds_from",
            F.min(F.when(is_seed, start)).over(doc_window.orderBy(start.desc())),
        )
    )
    no_seed_overlap = (F.coalesce("seeds_until", start) <= start) & (
        F.coalesce("seeds_from", end) >= end
    )
    patterns = _context_patterns().alias("patterns")
    return valid_matches.filter(is_seed | no_seed_overlap).select(
        "row", "kind", "start", "end", "value", patterns
    )


def _context_patterns() -> Column:
    """Build patterns from the two tokens before, around and after a value, omitting any with missing tokens."""

    def context_token(side: str, position: int) -> Column:
        return F.try_element_at(
            F.regexp_extract_all(F.lower(side), F.lit(_CONTEXT_TOKEN_PATTERN), 0),
            F.lit(position),
        )

    tokens = [
        context_token("before", -2),
        context_token("before", -1),
        F.lit("_"),
        context_token("after", 1),
        context_token("after", 2),
    ]
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            *(
                F.concat(a, space, b, space, c)
                for a, b, c in zip(tokens, tokens[1:], tokens[2:])
            )
        )
    )


def _discover_identifiers(
    mentions: DataFrame, bootstrap: BootstrapConfig, scratch: ScratchStorage
) -> DataFrame:
    """Return each candidate ``value`` matched by a trusted pattern, with its ``confidence``."""
    # Use decimals so that confidence sums do not depend on aggregation order.
    decimal_type = "decimal(7,6)"
    edges = scratch.store(
        mentions.select(F.explode("patterns").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(F.bool_or(F.col("kind") != DISCOVERED_KIND).alias("is_seed"))
    )
    candidate_edges = edges.filter(
        ~F.col("is_seed") & ~F.col("value").rlike(_NON_PII_PATTERN)
    )
    confidence = F.when(F.col("is_seed"), F.lit(1).cast(decimal_type)).otherwise(
        F.col("confidence")
    )
    score = (F.sum(confidence) / (F.count("*") + 1)).cast(decimal_type)

    values = edges.select(
        "value", F.lit(0).cast(decimal_type).alias("confidence")
    ).filter(F.lit(False))
    total = None
    for _ in range(bootstrap.passes):
        trusted_patterns = scratch.store(
            edges.join(values, "value", "left")
            .groupBy("pattern")
            .agg(score.alias("score"), F.count(confidence).alias("known"))
            .filter(
                (F.col("score") >= bootstrap.min_confidence)
                & (F.col("known") >= bootstrap.min_support)
            )
        )
        discovered = (
            candidate_edges.join(trusted_patterns, "pattern")
            .groupBy("value")
            .agg(F.max("score").alias("confidence"))
        )
        values = scratch.store(discovered)
        # Confidences never decrease, so an unchanged sum means the iteration has converged.
        previous_total = total
        total = values.agg(F.sum("confidence")).first()[0]
        if total == previous_total:
            break
    return values


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a SHA-256 digest of its seed spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_DETECTORS),
        sha256_of_list(format_spans(seed_spans), ",").alias("base_sha256"),
        F.concat_ws(",", format_spans(F.col("spans"))).alias("spans"),
    )
