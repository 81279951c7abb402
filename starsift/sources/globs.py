"""Parsing of Spark glob patterns: ``*``, ``?``, ``[...]``, ``{a,b}`` and backslash escapes."""

import glob
import re

_WILDCARD = re.compile(r"\\.|([*?\[{])")
_INNERMOST_BRACE_GROUP = re.compile(r"\\.|\{((?:\\.|[^\\{}])*)\}")
_COMMA = re.compile(r"\\.|(,)")


def split_pattern(pattern: str) -> tuple[str, str]:
    """Split a glob into the unescaped base directory before the first wildcard and the remaining pattern.

    If there is no wildcard, return the whole unescaped path and an empty pattern.
    """
    wildcards = _find_unescaped(_WILDCARD, pattern)
    if not wildcards:
        return _unescape(pattern), ""
    split_index = pattern.rfind("/", 0, wildcards[0].start()) + 1
    return _unescape(pattern[:split_index]) or ".", pattern[split_index:]


def name_patterns(pattern: str) -> list[list[str]]:
    """Expand brace groups and return each expansion as a list of ``fnmatch`` patterns, one per path segment."""
    brace_groups = _find_unescaped(_INNERMOST_BRACE_GROUP, pattern)
    if not brace_groups:
        translated = re.sub(
            r"\\(.)|\[\^",
            lambda match: glob.escape(match[1]) if match[1] else "[!",
            pattern,
        )
        return [[segment for segment in translated.split("/") if segment]]
    options = brace_groups[0][1]
    prefix = pattern[: brace_groups[0].start()]
    suffix = pattern[brace_groups[0].end() :]
    bounds = [
        -1,
        *(comma.start() for comma in _find_unescaped(_COMMA, options)),
        len(options),
    ]
    return [
        parts
        for a, b in zip(bounds, bounds[1:])
        for parts in name_patterns(prefix + options[a + 1 : b] + suffix)
    ]


def _find_unescaped(regex: re.Pattern, text: str) -> list[re.Match]:
    return [match for match in regex.finditer(text) if match[1] is not None]


def _unescape(pattern: str) -> str:
    return re.sub(r"\\(.)", r"\1", pattern)
