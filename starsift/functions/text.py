"""Tokenization and length helpers for review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.scalars import field, zero_if_null

_NON_LETTER_OR_SPACE_PATTERN = r"[^\p{L} ]+"


def text_length(text: Column | str) -> Column:
    """Return the number of Unicode code points, or 0 for null."""
    return zero_if_null(F.length(field(text)))


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters, in order. Null returns an empty array."""
    cleaned = F.regexp_replace(
        F.coalesce(field(text), F.lit("")), _NON_LETTER_OR_SPACE_PATTERN, " "
    )
    # The UNICODE collation makes case conversion independent of the machine's locale.
    lowercased = F.collate(F.lower(F.collate(cleaned, "UNICODE")), "UTF8_BINARY")
    return F.array_remove(F.split(lowercased, " "), "")
