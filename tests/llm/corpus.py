"""Synthetic documents for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.quality import COMMON_WORDS
from tests.tables import LONG, TEXT, make_arrow_table

DOCUMENT_COLUMNS = {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    document identity text_key measures kept n_words size rank draw copies target count node key row spans start end
    anchor digest block held_out score segment slot frame task part host path rule verdict a.b
""".split()

# Null and blank texts, every kind of whitespace, non-ASCII characters, and null, duplicate and negative IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "ÉCOLE École a\u00a0b \x1c\x85 \U0001f600 語\x00語"),
    (9005, "One"),
    (9005, "One"),
    (9005, "two Words"),
    (None, "three short words"),
    (-(2**63), "  padded\ttext \n"),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], columns=DOCUMENT_COLUMNS
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing trailing values with null."""
    return spark.createDataFrame(
        make_arrow_table([dict(zip(columns, row)) for row in rows], columns)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal column names or need quoting."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate random text with the common words and punctuation of a language."""
    common_words = COMMON_WORDS[language].split()
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(common_words, weights)[0]
        random_word = "".join(rng.choices("bdfgklmnprstvaeiou", k=rng.randint(4, 8)))
        return random_word.capitalize() + "." if rng.random() < 0.1 else random_word

    return " ".join(generate_word() for _ in range(num_words))


def generate_random_text(
    rng: random.Random, vocabulary: Sequence[str], max_words: int, separator: str = " "
) -> str:
    return separator.join(rng.choices(vocabulary, k=rng.randint(0, max_words)))
