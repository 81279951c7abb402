"""Classify pages using URL allowlist and blocklist rules."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.documents import empty_if_null, read_corpus_table
from starsift.llm.wildcards import WildcardAutomaton
from starsift.llm.words import as_bytes

Verdict = Literal["allow", "block"]

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches the parts to strip from a host: leading credentials, trailing dots and the port.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|(?<!\.)\.++(?::[0-9]*+)?\z|:[0-9]*+\z"


class Rule(NamedTuple):
    """Matches ``host`` and its subdomains under the prefix ``path``. Both support ``*``, ``**`` and ``?``."""

    verdict: Verdict
    host: str
    path: str = "/"

    def name(self) -> str:
        """Return the rule name used in the output."""
        return self.host + self.path

    def pattern(self) -> str:
        """Return the glob pattern for URLs formatted as ``.<host><path>``."""
        return f"*.{self.host}{self.path}**"


SITE_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Block gambling and adult hosts, plus non-content pages on any site.
GENERAL_RULES = (
    Rule("block", "*casino*"),
    Rule("block", "*porn*"),
    Rule("block", "xxx"),
    Rule("block", "*", "/wp-admin/"),
    Rule("block", "*", "/wp-login.php"),
    Rule("block", "*", "/**checkout/"),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    general_rules: Sequence[Rule] = GENERAL_RULES,
    default: Verdict = "allow",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``fallback_rule`` for each ``url``.

    The host follows the first ``://`` and is lowercased; the path excludes any query or fragment. The longest
    matching rule in ``rules`` takes precedence, with ties broken in favor of block rules, then by name. If none
    matches, both rule sets are applied to the canonical URL, which has no credentials, port, trailing dot, percent
    encoding or repeated slashes, and whose path defaults to ``/``. If there is still no match, ``default`` applies.

    A URL that is null or lacks ``://`` gets an empty host and path and the ``default`` verdict. Long URLs are not
    truncated. Rows are classified independently without a shuffle, so duplicates and null ids are handled like any
    other row. Other columns are ignored, and empty input produces empty output.
    """
    url = empty_if_null("url")
    parsed = pages.select(
        "page_id",
        F.translate(
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            _ASCII_UPPERCASE,
            _ASCII_UPPERCASE.lower(),
        ).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host, path = F.col("host"), F.col("path")
    matched = parsed.withColumns(
        {
            "as_written": _best_rule(host, path, rules),
            "canonical": _best_rule(
                *_canonicalize(host, path), [*rules, *general_rules]
            ),
        }
    )
    return matched.select(
        *parsed.columns,
        F.col("as_written.name").alias("rule"),
        F.coalesce("as_written.verdict", "canonical.verdict", F.lit(default)).alias(
            "verdict"
        ),
        F.when(F.col("as_written.name").isNull(), F.col("canonical.name")).alias(
            "fallback_rule"
        ),
    )


def _canonicalize(host: Column, path: Column) -> tuple[Column, Column]:
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), decoded_path), "//++", "/")
    return F.regexp_replace(host, _HOST_STRIP_PATTERN, ""), F.when(
        host != "", normalized_path
    ).otherwise("")


def _best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority matching rule, both null if none matches."""
    for rule in rules:
        if (
            rule.verdict not in ("allow", "block")
            or "/" in rule.host
            or not rule.path.startswith("/")
        ):
            raise ValueError(
                f"{rule} needs a verdict of allow or block, a host without a slash and a path with one"
            )
    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.name()), rule.verdict != "block", rule.name()),
    )
    automaton = WildcardAutomaton([rule.pattern() for rule in ranked])
    rule_verdicts = pa.array(
        [(rule.name(), rule.verdict) for rule in ranked],
        pa.struct({"name": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("name string, verdict string")
    def match_rule(urls: pa.Array) -> pa.Array:
        rule_indices = automaton.first_match(as_bytes(urls))
        return rule_verdicts.take(pa.array(rule_indices, mask=rule_indices < 0))

    return match_rule(F.concat(F.lit("."), host, path))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked using ``SITE_RULES``."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
