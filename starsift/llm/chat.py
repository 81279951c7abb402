r"""Format conversations for training with a lossless round trip, using only DataFrame functions.

The grammar, in which roles and texts contain no unescaped delimiters::

    conversation = { "### " role ": " text "</turn>" newline }

A backslash escapes a following ``\``, ``#``, ``/`` or space; any other backslash is literal.
So ``#\##`` and ``<\/turn>`` are the escaped forms of the delimiters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.documents import empty_if_null
from starsift.llm.expressions import bind, sha256_of_list
from starsift.llm.scratch import store
from starsift.operators.skew import join_on

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"

TURNS_PER_PART = 1024

_DELIMITER_PATTERN = "###|</turn>"
_DELIMITER_PREFIX_PATTERN = "#(?=##)|<(?=/turn>)"
_ROLE_END_PREFIX_PATTERN = ":(?= )"
_ESCAPE_PATTERN = r"\\([\\#/ ])"


def format_chats(
    conversations: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Each turn is rendered, parsed and compared with its source. Escaping is added until it round-trips: first for
    delimiters, then for backslashes too. Text that needs no escaping is unchanged. The concatenated turns get a
    second round-trip check, and a mismatch fails the job.

    ``loss_spans`` holds the zero-based ``start`` and ``end`` code point offsets of each ``loss_role`` text. A new
    ``part`` starts every ``turns_per_part`` turn numbers, so that no task holds an unbounded conversation.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are all rendered. A null role or
    text is treated as empty, long texts are not truncated, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    source_turns = conversations.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )
    # Render after the single shuffle so that only the source columns are shuffled.
    role, text = F.col("role"), F.col("text")
    turns = (
        source_turns.repartition("conv_id", "part")
        .withColumns(
            {
                "source_hash": F.xxhash64(role, text),
                "rendered": _render_reversibly(role, text),
            }
        )
        .select("*", "rendered.*")
    )

    sort_keys = (F.col("turn").asc_nulls_last(), role, text)
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(
        cumulative_window
    ) - len(TURN_END)
    turn_struct = F.struct(
        "body_end",
        "head",
        "body",
        "source_hash",
        (F.col("role") == loss_role).alias("has_loss"),
    )
    grouped_turns = turns.withColumn("body_end", body_end).groupBy("conv_id", "part")
    parts = grouped_turns.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))

    def to_span(turn: Column) -> Column:
        return F.struct(
            (turn["body_end"] - F.length(turn["body"])).alias("start"),
            turn["body_end"].alias("end"),
        )

    rendered = F.concat_ws("", F.transform("turns", _concat_turn))
    return parts.select(
        "conv_id",
        "part",
        bind(
            rendered,
            lambda part_text: _validate_round_trip(
                part_text, F.col("turns.source_hash")
            ),
        ).alias("text"),
        F.transform(F.filter("turns", lambda turn: turn["has_loss"]), to_span).alias(
            "loss_spans"
        ),
    )


def parse_turns(rendered: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn. Malformed or unterminated turns become null."""

    def parse_segment(segment: Column, is_terminated: Column) -> Column:
        content = F.substr(segment, F.lit(len(TURN_START) + 1))
        role_end = F.instr(content, ROLE_END)
        is_valid = (
            is_terminated
            & segment.startswith(TURN_START)
            & (role_end > 0)
            & ~content.rlike(_DELIMITER_PATTERN)
        )
        role = F.left(content, role_end - 1)
        text = F.substr(content, role_end + len(ROLE_END))
        return F.when(
            is_valid,
            F.struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    def parse_segments(segments: Column) -> Column:
        num_terminated = F.size(segments) - 1
        raw_turns = F.filter(
            segments, lambda segment, i: (i < num_terminated) | (segment != "")
        )
        return F.transform(
            raw_turns, lambda segment, i: parse_segment(segment, i < num_terminated)
        )

    return bind(F.split(rendered, TURN_END), parse_segments)


def unescape(text: Column) -> Column:
    """Remove backslash escapes from a rendered role or text."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, "$1")


def extract_loss_texts(rendered: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(rendered, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _render_reversibly(role: Column, text: Column) -> Column:
    """Render a turn's ``head`` and ``body`` with the lowest level of escaping that round-trips."""

    def escape(content: Column, prefix_pattern: str) -> Column:
        return F.regexp_replace(content, prefix_pattern, r"$0\\")

    def escape_delimiters(role: Column, text: Column) -> tuple[Column, Column]:
        return escape(
            role, f"{_DELIMITER_PREFIX_PATTERN}|{_ROLE_END_PREFIX_PATTERN}"
        ), escape(text, _DELIMITER_PREFIX_PATTERN)

    def try_render(escaped_role: Column, body: Column) -> Column:
        candidate = F.struct(
            F.concat(F.lit(TURN_START), escaped_role, F.lit(ROLE_END)).alias("head"),
            body.alias("body"),
        )
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))
        return bind(
            candidate,
            lambda turn: F.when(parse_turns(_concat_turn(turn)) == expected, turn),
        )

    return F.coalesce(
        try_render(role, text),
        try_render(*escape_delimiters(role, text)),
        try_render(*escape_delimiters(escape(role, r"\\"), escape(text, r"\\"))),
        F.raise_error("a turn does not parse back however it is escaped"),
    )


def _concat_turn(turn: Column) -> Column:
    return F.concat(turn["head"], turn["body"], F.lit(TURN_END))


def _validate_round_trip(rendered: Column, source_hashes: Column) -> Column:
    parsed_hashes = F.transform(
        parse_turns(rendered), lambda turn: F.xxhash64(turn["role"], turn["text"])
    )
    return F.when(parsed_hashes == source_hashes, rendered).otherwise(
        F.raise_error("joined turns do not parse back")
    )


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and return each conversation's sizes and SHA-256 digests.

    ``turns_sha256`` covers the role, newline, text and newline of every turn, and ``loss_sha256`` covers the texts in
    the loss mask. Parts are parsed, and single-part conversations hashed, without regrouping. Only multi-part
    conversations are aggregated, because a digest cannot be computed from per-part digests.
    """
    newline = F.lit("\n")
    lines = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.concat(turn["role"], newline, turn["text"], newline),
    )
    parts = formatted.select(
        "conv_id",
        "part",
        lines.alias("turns"),
        F.concat_ws("", extract_loss_texts(F.col("text"), F.col("loss_spans"))).alias(
            "loss"
        ),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    multi_part_ids = store(
        formatted.groupBy("conv_id").count().filter("count > 1").select("conv_id")
    )
    single_part, multi_part = (
        join_on(parts, multi_part_ids, ["conv_id"], how, match_null=True)
        for how in ("anti", "semi")
    )
    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("part").alias("is_last"), "part", "turns", "loss")
        )
    )
    merged = multi_part.groupBy("conv_id").agg(
        F.flatten(sorted_parts["turns"]).alias("turns"),
        F.concat_ws("", sorted_parts["loss"]).alias("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return merged.unionByName(single_part.drop("part")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256_of_list(F.col("turns"), "").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
