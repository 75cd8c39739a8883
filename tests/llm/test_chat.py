"""Tests for locating turn spans in the output of arbitrary chat templates. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import chat, plans
from logweir.llm.chat import Message
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEXT_FRAGMENTS = [
    "a",
    "z",
    " ",
    "\n",
    "\\",
    '"',
    "😀",
    "&",
    "&lt;",
    "&amp;",
    "<turn>",
    "</turn>\n",
    "</role>",
    "### user: ",
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map("".join)
conversations = st.lists(st.builds(Message, texts, texts), max_size=5)


def numbered(messages):
    return "BEGIN\n" + "".join(
        f"{n}. ### {role}: {text.strip()}\n" for n, (role, text) in enumerate(messages)
    )


def forgetful(messages):
    """Render messages, stripping the reasoning prefix (up to the last `|`) from all but the final turn."""
    contents = [
        text if i == len(messages) - 1 else text.rpartition("|")[2]
        for i, (_, text) in enumerate(messages)
    ]
    return "".join(
        f"[{message.role}]{text}[end]"
        for message, text in zip(messages, contents, strict=True)
    )


def extract_span_contents(output, spans):
    return [output[span.content_start : span.content_end] for span in spans]


@settings(deadline=None, database=None, max_examples=300)
@given(conversations)
def test_default_template_prevents_turn_injection(messages):
    output, spans, rewrites_history = chat.locate_turns(chat.render_tagged, messages)
    assert chat.parse_tagged(output) == messages and not rewrites_history
    assert [output[span.start : span.end] for span in spans] == [
        chat.render_tagged([message]) for message in messages
    ]
    assert list(map(chat.unescape, extract_span_contents(output, spans))) == [
        text for _, text in messages
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(conversations)
def test_locates_content_in_templates_with_numbering_trimming_or_closing_delimiters(
    messages,
):
    output, spans, rewrites_history = chat.locate_turns(numbered, messages)
    assert (
        extract_span_contents(output, spans) == [text.strip() for _, text in messages]
        and not rewrites_history
    )
    output, spans, rewrites_history = chat.locate_turns(json.dumps, messages)
    assert extract_span_contents(output, spans) == [
        json.dumps(text)[1:-1] for _, text in messages
    ]
    assert rewrites_history == (len(messages) > 1)


def test_flags_history_rewrites_only_in_affected_conversations(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "hmm|hello"),
        ("user", "bye"),
        ("assistant", "well|farewell"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (2, 0, *messages[0]),
        (2, 1, *messages[1]),
    ]
    long_conv, short_conv = sorted(
        chat.format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA), forgetful
        ).collect()
    )
    assert long_conv.rewrites_history and not short_conv.rewrites_history
    assert extract_span_contents(
        long_conv.formatted, [turn for turn in long_conv.turns if turn.loss]
    ) == ["hello", "well|farewell"]
    assert (
        "".join(long_conv.formatted[turn.start : turn.end] for turn in long_conv.turns)
        == long_conv.formatted
    )


def test_long_and_sparsely_numbered_conversations_match_unsplit_rendering(spark):
    turn_numbers = {
        1: range(300),
        2: [-1, 0, 1000, 2000, None],
        None: [*range(0, 12_800, 100), None],
    }
    rows = [
        (conv_id, turn, "user", f"text {turn}")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    for template in (numbered, chat.render_tagged):
        formatted = chat.format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA), template
        ).collect()
        for conv_id, sizes in {1: [128, 128, 44], 2: [5], None: [128, 1]}.items():
            conv_rows = sorted(
                (row for row in formatted if row.conv_id == conv_id),
                key=lambda row: (row.block, row.part),
            )
            contents = [f"text {turn}" for turn in turn_numbers[conv_id]]
            assert "".join(row.formatted for row in conv_rows) == template(
                [Message("user", text) for text in contents]
            )
            assert [
                text
                for row in conv_rows
                for text in extract_span_contents(row.formatted, row.turns)
            ] == contents
            assert [(len(row.turns), row.rewrites_history) for row in conv_rows] == [
                (size, False) for size in sizes
            ]


def test_detects_history_rewritten_or_reordered_across_blocks(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "assistant", "hmm|hello"), (1, 1, "user", "bye")], TURNS_SCHEMA
    )
    rows = sorted(chat.format_conversations(turns_df, forgetful, max_turns=1).collect())
    assert [extract_span_contents(row.formatted, row.turns) for row in rows] == [
        ["hello"],
        ["bye"],
    ]
    assert all(row.rewrites_history for row in rows)
    (row,) = chat.format_conversations(
        turns_df, lambda messages: chat.render_tagged(messages[::-1]), max_turns=1
    ).collect()
    assert row.rewrites_history and extract_span_contents(row.formatted, row.turns) == [
        "hmm|hello",
        "bye",
    ]


def test_edge_case_and_long_conversations_round_trip_in_order(spark):
    long_rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"<{turn}>")
        for turn in range(-5, 700)
    ]
    tied_rows = [(2, 0, "assistant", "again")] * 300 + [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
    ]
    edge_case_rows = [
        (3, 0, None, None),
        (3, 10**15, "assistant", "😀" * 999_999),
        (3, None, "assistant", "last"),
    ]
    expected, all_rows = [], []
    for rows in (long_rows, tied_rows, edge_case_rows, [(None, 0, "user", "</turn>")]):
        messages = [Message(role or "", text or "") for _, _, role, text in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        length_and_rewrite_flag = len(chat.render_tagged(messages)), False
        expected.append(
            (
                rows[0][0],
                len(rows),
                turns_digest,
                len(loss_text),
                loss_digest,
                *length_and_rewrite_flag,
            )
        )
        all_rows += rows[::-1]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(all_rows, TURNS_SCHEMA), "block", "part", "formatted"
    )
    assert_rows_equal(plans.conversation_digests(turns_df), expected)
    assert (
        chat.format_conversations(turns_df).selectExpr("max(size(turns))").first()[0]
        == 128
    )
    assert plans.conversation_digests(turns_df.limit(0)).collect() == []
