"""Tests for the wildcard automaton against equivalent regexes, and for URL rules on synthetic URLs."""

import random
import re

import pytest

from starsift.llm.urls import SITE_RULES, Rule, classify_urls, page_verdicts
from starsift.llm.wildcards import WildcardAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_random_text, table, with_conflicting_columns
from tests.plans import get_physical_plan
from tests.tables import LONG, TEXT, read_rows

PAGE_COLUMNS = {"page_id": LONG, "url": TEXT}


def pattern_to_regex(pattern):
    wildcard_regexes = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\\.|\*\*|.", pattern, re.DOTALL)
    return re.compile(
        "".join(
            wildcard_regexes.get(token) or re.escape(token[-1]) for token in tokens
        ),
        re.DOTALL,
    )


@pytest.mark.parametrize("count", [0, 1, 12, 400])
def test_automaton_finds_first_matching_pattern(count):
    rng = random.Random(count)
    fragments = ["a", "a", "b", "/", "é", "語", "*", "**", "?", r"\*"]
    patterns = sorted(
        (generate_random_text(rng, fragments, 9, "") for _ in range(count)),
        key=lambda text: text.count("*"),
    )
    strings = [generate_random_text(rng, "aab/é語*\n", 7, "") for _ in range(3000)]
    regexes = [pattern_to_regex(pattern) for pattern in patterns]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in strings
    ]
    assert (
        WildcardAutomaton(patterns)
        .first_match([text.encode() for text in strings])
        .tolist()
        == expected
    )


def test_pattern_can_span_multiple_words_of_state_bitset():
    automaton = WildcardAutomaton(["ab" * 100 + "*c", "**"])
    assert automaton.first_match([b"ab" * 150 + b"c", b"ab" * 99 + b"c"]).tolist() == [
        0,
        1,
    ]


def test_applies_longest_matching_rule_with_canonical_url_fallback(spark):
    long_path = "/es/" + "x" * 30_000
    cases = [
        (
            "https://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
            None,
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
            None,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow", None),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow", None),
        ("http://É.org/a.net/es/", "É.org", "/a.net/es/", None, "allow", None),
        ("http://a.com?to=http://b.net/es/", "a.com", "", None, "allow", "com/"),
        (
            "http://me@a.net.:80//%66r/",
            "me@a.net.:80",
            "//%66r/",
            None,
            "block",
            "net/fr/",
        ),
        (
            "http://big-casino.org/%zz",
            "big-casino.org",
            "/%zz",
            None,
            "block",
            "*casino*/",
        ),
        ("://net" + long_path, "net", long_path, "net/es/", "block", None),
        ("example.com/en/", "", "", None, "allow", None),
        ("", "", "", None, "allow", None),
        *[(None, "", "", None, "allow", None)] * 2,
    ]
    pages = with_conflicting_columns(
        table(spark, [(None, url) for url, *_ in cases], PAGE_COLUMNS)
    )
    assert_same_rows(
        classify_urls(pages, SITE_RULES), [(None, *expected) for _, *expected in cases]
    )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [Rule("allow", "a.org", "/x"), Rule("block", "org", "/xyz")]
    assert (
        classify_urls(table(spark, [(1, "http://a.org/xyz")], PAGE_COLUMNS), rules)
        .first()
        .verdict
        == "block"
    )


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            table(spark, [(1, "http://a.org/")], PAGE_COLUMNS), [], [], "block"
        )
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(table(spark, [], PAGE_COLUMNS), SITE_RULES).collect() == []


def test_rejects_malformed_rules(spark):
    with pytest.raises(ValueError, match="needs a verdict"):
        classify_urls(table(spark, [], PAGE_COLUMNS), [Rule("block", "a.org/x", "")])


def test_classification_matches_reference_on_sample_data_without_shuffle(
    spark, sample_dir
):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            r
            for r in SITE_RULES
            if f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        expected.append(
            (
                page["page_id"],
                host.lower(),
                path,
                max(map(Rule.name, matching_rules), key=len, default=None),
            )
        )
    classified_df = page_verdicts(spark, sample_dir)
    assert_same_rows(classified_df.select("page_id", "host", "path", "rule"), expected)
    assert "Exchange" not in get_physical_plan(
        classified_df
    ) and "html" not in get_physical_plan(classified_df)
