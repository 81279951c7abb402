"""Tests for PII detection: seed matches against reference regexes, and bootstrapping on synthetic contexts.

Every address, number and identifier in this file is synthetic test data.
"""

import hashlib
import random
import re

import pytest

from starsift.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    document_personal_data,
    find_personal_data,
    mask_personal_data,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan
from tests.tables import read_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    ]


def test_seed_spans_match_reference_regexes_without_python_udfs(spark, stored_plans):
    rng = random.Random(1)
    fragments = [
        *"0 1 255 256 007 . . - + +1 @ _ a b.c ( ) é \U0001f600 ٤".split(),
        " ",
        " ",
        "\n",
    ]
    fragments += [
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "0000000000000",
        "+1 (555) 555-0100",
    ]
    rows = [
        (doc_id, generate_random_text(rng, fragments, 25, "")) for doc_id in range(3000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "a@b.c_d@e.f"),
        *[(7, "1.2.3.4.5.6.7.8 and 999.1.2.3.4")] * 2,
    ]
    result = find_personal_data(with_conflicting_columns(table(spark, rows))).collect()
    spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != DISCOVERED_KIND])
        for row in result
    ]
    assert_same_rows(spans, [(doc_id, find_pii_spans(text)) for doc_id, text in rows])
    assert stored_plans and not re.search("Python|Arrow|Pandas", "".join(stored_plans))


def test_detects_pii_after_long_character_runs_without_hanging(spark):
    runs = [
        "7" * 300_000,
        "x" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "a-" * 150_000,
    ]
    rows = [(doc_id, f"{run} me@example.org") for doc_id, run in enumerate(runs)] + [
        (9, "1.2.3.4, " * 20_000)
    ]
    spans_by_doc = dict(find_personal_data(table(spark, rows)).collect())
    assert [span[:3] for span in spans_by_doc.pop(9)] == [
        ("ip", start, start + 7) for start in range(0, 180_000, 9)
    ]
    assert list(spans_by_doc.values()) == [[("email", 300_001, 300_015, 1.0)]] * len(
        runs
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("passes", "far"), [(1, []), (3, ["ZZ-909090"])])
def test_bootstrapping_discovers_identifiers_transitively_from_seeds(
    spark, passes, far
):
    first_pass_ids = [f"QX-{4000 + i}" for i in range(14)]
    texts = [f"Reach me at +1 555 555 {i:04d}" for i in range(200)]
    texts += [
        f"{context} {value}"
        for value in first_pass_ids
        for context in ("reach me at", "member no")
    ]
    texts += [
        "member no ZZ-909090",
        "reach me at 2024-05-06",
        "reach me at home",
        "part number AB-123456",
    ]
    texts += ["part number 1.2.3.4"] * 50
    result = find_personal_data(
        table(spark, enumerate(texts)), BootstrapConfig(passes=passes)
    ).collect()
    spans = [
        (texts[row.doc_id], span)
        for row in result
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    ]
    assert sorted(text[span.start : span.end] for text, span in spans) == sorted(
        first_pass_ids * 2 + far
    )
    assert all(0.7 <= span.confidence < 1 for _, span in spans)


def mask_pii_reference(text):
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_pii_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_masking_replaces_only_pii_spans_and_preserves_rows_and_schema(
    spark, stored_plans
):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "0000000000000",
        "+1 555 555 0100",
        "+",
        " ",
        "é",
        "\ufeff",
        "\U0001f600",
        "\x00",
    ]
    rows = [
        (doc_id, generate_random_text(rng, fragments, 12, "")) for doc_id in range(500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(None, "\ufeffto a@b.c\ufeff")] * 2,
        (999, "é 1.2.3.4, " * 20_000),
    ]
    masked_df = mask_personal_data(
        with_conflicting_columns(table(spark, rows)), BootstrapConfig(passes=0)
    )
    expected_df = with_conflicting_columns(
        table(spark, [(doc_id, mask_pii_reference(text)) for doc_id, text in rows])
    )
    assert masked_df.dtypes == expected_df.dtypes
    assert_same_rows(masked_df, expected_df.collect())
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, get_physical_plan(masked_df)])
    )


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, [])).collect() == []


def test_counts_and_digests_match_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        spans = find_pii_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows(document_personal_data(spark, sample_dir).drop("spans"), expected)
