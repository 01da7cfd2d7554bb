"""Exact round-trip tests for chat formatting. All turns defined here are synthetic."""

import hashlib
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import read_rows
from tests.records import create_df
from tidelog.llm.chat import (
    ChatTemplate,
    Turn,
    format_conversations,
    audit_conversations,
)
from tidelog.llm.queries import read_table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "[/ROLE]"]
FRAGMENTS = [*CONTROL_TOKENS, "<", "[", "\\", "/s>", "INST]", "ok", "\n"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.builds(Turn, st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS)


def summary(conv_id: int | None, turns: list[tuple]) -> tuple:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256_hex(transcript),
        len(assistant_text),
        sha256_hex(assistant_text),
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(TURNS, max_size=4))
def test_turns_round_trip_and_spans_contain_no_control_tokens(turns):
    text, _ = ChatTemplate().render(turns)
    parsed = ChatTemplate().parse(text)
    assert parsed.turns == turns
    for start, end in parsed.spans:
        assert not any(token in text[start:end] for token in CONTROL_TOKENS)


def test_only_conflicting_turns_are_escaped():
    turns = [
        Turn("user", r"a \ <b> [c]"),
        Turn("assistant", r"</s> <\/s>"),
        Turn("tool", ""),
    ]
    text, _ = ChatTemplate().render(turns)
    assert (
        text
        == r"<s>[INST]a \ <b> [c][/INST][REPLY]<\/s> <\\/s></s>[ROLE]tool[/ROLE]</s>"
    )


@pytest.mark.parametrize(
    "text", ["x", "[INST]a", "[INST]a</s>", "[INST]a[/INST]b", "<s><s>"]
)
def test_parser_rejects_malformed_input(text):
    assert ChatTemplate().parse(text) is None


@pytest.mark.parametrize("marks", [("<s>", "</s>"), ("<<u>", "</s>"), ("", "</s>")])
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate(marks={"user": marks})


def test_handles_edge_cases_and_duplicate_rows(spark):
    control_text = "</s>[INST] 🙂 [/INST]"
    long_text = "<s>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", control_text)] * 2 + [
        (None, 0, "assistant", long_text),
        (None, 1, "x", ""),
    ]
    turns_df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS turns", "3 AS place"
    )
    expected_turns = [("user", "a"), ("user", "b"), ("", "")]
    expected_turns += [
        ("assistant", control_text),
        ("assistant", control_text),
        ("user", "last"),
    ]
    assert_same_rows(
        audit_conversations(format_conversations(turns_df)).drop("formatted_chars"),
        [
            summary(1, expected_turns),
            summary(None, [("assistant", long_text), ("x", "")]),
        ],
    )
    assert audit_conversations(format_conversations(turns_df.limit(0))).collect() == []


@pytest.mark.usefixtures("either_plan")
def test_long_conversation_is_rendered_in_bounded_parts(spark):
    turns = [Turn(("user", "assistant")[i % 2], f"{i} </s>") for i in range(400)]
    turns_df = create_df(
        spark, [(7, i, *turn) for i, turn in enumerate(turns)][::-1], SCHEMA
    )
    formatted_df = format_conversations(turns_df, part_chars=300)
    parts = [row.text for row in formatted_df.orderBy("part").collect()]

    full_text, _ = ChatTemplate().render(turns)
    assert "".join(parts) == full_text and max(map(len, parts)) < 400
    assert_same_rows(
        audit_conversations(formatted_df), [(*summary(7, turns), len(full_text))]
    )


def test_sample_conversations_round_trip(spark, larger_sample_dir):
    rows = sorted(
        read_rows(larger_sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = [
        summary(conv_id, [row[2:] for row in conv_rows])
        for conv_id, conv_rows in itertools.groupby(rows, lambda row: row[0])
    ]
    formatted_df = format_conversations(
        read_table(spark, larger_sample_dir, "conversations")
    )
    assert_same_rows(
        audit_conversations(formatted_df).drop("formatted_chars"), expected
    )
