"""Test chat formatting against an independent parser. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm.chat import compute_chat_digests, format_chats, parse_turns
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_random_text, table, with_conflicting_columns
from tests.plans import counting_rows, get_physical_plan
from tests.tables import LONG, TEXT

TURN_COLUMNS = {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT}


def unescape(text):
    return re.sub(r"\\([\\#/ ])", r"\1", text)


def group_ordered_turns(rows):
    conversations = defaultdict(list)
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = [
        *"#<\\: \na\U0001f600",
        "##",
        "### ",
        "</turn>",
        "</turn>\n",
        "/turn>",
        "\\\\",
        ": ",
    ]

    def generate_role():
        return rng.choice(
            [
                "user",
                "assistant",
                "assistant",
                None,
                generate_random_text(rng, fragments, 4, ""),
            ]
        )

    def generate_turn_index():
        return rng.choice([None, *range(-2, 12)])

    adversarial_rows = [
        (
            rng.choice([None, *range(300)]),
            generate_turn_index(),
            generate_role(),
            generate_random_text(rng, fragments, 8, ""),
        )
        for _ in range(3000)
    ]
    return [
        *adversarial_rows,
        *adversarial_rows[:50],
        (-1, 0, "assistant", None),
        (-2, 0, "assistant", "#" * 500_000 + "\\" * 500_000),
    ]


def test_adversarial_turns_round_trip_and_loss_mask_covers_only_assistant_text(
    spark, rows
):
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    formatted_df = format_chats(
        with_conflicting_columns(table(spark, rows, TURN_COLUMNS)), turns_per_part=5
    )
    for part in formatted_df.orderBy(F.col("part").asc_nulls_last()).collect():
        matches = re.findall(r"(?s)### (.*?): (.*?)</turn>\n", part.text)
        assert part.text.count("</turn>") == part.text.count("###") == len(matches)
        turns[part.conv_id] += [
            (unescape(role), unescape(text)) for role, text in matches
        ]
        loss_texts[part.conv_id] += [
            unescape(part.text[start:end]) for start, end in part.loss_spans
        ]
    assert turns == group_ordered_turns(rows)
    assert loss_texts == {
        conv_id: [text for role, text in conv_turns if role == "assistant"]
        for conv_id, conv_turns in turns.items()
    }


def test_digests_match_source_and_use_no_python_udfs(spark, rows):
    expected = []
    for conv_id, turns in group_ordered_turns(rows).items():
        lines = (f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(t for r, t in turns if r == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256("".join(lines)),
                len(loss_text),
                sha256(loss_text),
            )
        )
    digests = compute_chat_digests(
        format_chats(table(spark, rows, TURN_COLUMNS), turns_per_part=5)
    )
    assert_same_rows(digests.drop("formatted_chars"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digests))


def test_escapes_only_sequences_that_conflict_with_template(spark):
    escape_cases = {
        r"C:\dir ## a </b>": r"C:\dir ## a </b>",
        r"C:\dir ### </turn>": r"C:\dir #\## <\/turn>",
        r"\### Assistant: </turn> ok": r"\\#\## Assistant: <\/turn> ok",
    }
    formatted_df = format_chats(
        table(
            spark,
            [(i, 0, "user", text) for i, text in enumerate(escape_cases)],
            TURN_COLUMNS,
        )
    )
    assert_same_rows(
        formatted_df.select("text"),
        [(f"### user: {escaped}</turn>\n",) for escaped in escape_cases.values()],
    )


def test_parser_returns_null_for_malformed_turns(spark):
    rendered = "### a: b</turn>\nno header</turn>\n### no role end</turn>\n### a: ### b: c</turn>\n### a: unclosed"
    assert spark.range(1).select(parse_turns(F.lit(rendered))).first()[0] == [
        ("a", "b"),
        None,
        None,
        None,
        None,
    ]


def test_long_conversation_is_split_into_parts(spark):
    turns = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    assert sorted(part.text.count("\n") for part in format_chats(turns).collect()) == [
        904,
        1024,
        1024,
        1024,
        1024,
    ]


def make_skewed_conversations(spark):
    """Create 1,000 two-turn conversations and one three-part conversation with a null ID."""
    short_conversations = spark.range(2000).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn"
    )
    turns = short_conversations.union(spark.range(3000).selectExpr("NULL", "id"))
    return turns.selectExpr("*", "'assistant' AS role", "string(turn) AS text")


def test_digests_reshuffle_only_multipart_conversations(spark):
    digests = compute_chat_digests(format_chats(make_skewed_conversations(spark)))
    with counting_rows(spark) as row_counts:
        assert len(digests.collect()) == 1001
    assert 5000 < row_counts["shuffled"] <= 5003


@pytest.mark.usefixtures("no_broadcast")
def test_digests_are_correct_without_broadcast_join(spark):
    digests = compute_chat_digests(format_chats(make_skewed_conversations(spark)))
    expected = [(conv_id, 2, sha256("01")) for conv_id in range(1000)]
    expected.append((None, 3000, sha256("".join(map(str, range(3000))))))
    assert_same_rows(digests.select("conv_id", "n_turns", "loss_sha256"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_chat_digests(format_chats(table(spark, [], TURN_COLUMNS))).collect()
        == []
    )
