"""Tests for chat formatting. All turns are synthetic, including those that mimic a template's control strings."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm.chat import format_conversations, audit_conversations
from tallydesk.llm.chat_template import (
    BRACKETS_TEMPLATE,
    CHATML_TEMPLATE,
    ChatTemplate,
    Turn,
)
from tests.llm.samples import to_multiset, prose, table, with_colliding_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

FRAGMENTS = [
    *BRACKETS_TEMPLATE.controls,
    *CHATML_TEMPLATE.controls,
    *"<[&#;\n|/s> é",
    "&#60;",
    "&#38;",
    "&#999;",
    "INST]",
    "<|im_",
]
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
CONVERSATIONS = st.lists(
    st.builds(Turn, st.sampled_from(["user", "assistant", "system"]) | CONTENT, CONTENT)
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=300)
@given(st.sampled_from([BRACKETS_TEMPLATE, CHATML_TEMPLATE]), CONVERSATIONS)
def test_turns_round_trip_with_control_strings_escaped(template, turns):
    text = template.render(turns).text
    parsed = template.parse(text)
    assert [parsed_turn.turn for parsed_turn in parsed] == turns
    assert not any(
        control in text[start:end]
        for _, start, end in parsed
        for control in template.controls
    )


def test_escaping_is_minimal_and_limited_to_conflicting_turns():
    rendered = BRACKETS_TEMPLATE.render(
        [Turn("user", "a < b & [c]"), Turn("assistant", "<b></s>[INST] &#60;")]
    )
    assert (
        rendered.text
        == "[INST]a < b & [c][/INST][REPLY]<b>&#60;/s>&#91;INST] &#38;#60;</s>"
    )
    assert rendered.n_escaped == 1
    assert (
        CHATML_TEMPLATE.render([Turn("q\ny", "z")]).text
        == "<|im_start|>q&#10;y\nz<|im_end|>\n"
    )


def test_rejects_ambiguous_template_and_malformed_text():
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate(
            {"a": ("(", ")"), "b": ("(", ")")}, ("[", ":", "]"), "()[]"
        ).render([Turn("a", "x")])
    for text in ("stray", "[INST]open", "[INST]a</s>[/INST]"):
        with pytest.raises(ValueError):
            BRACKETS_TEMPLATE.parse(text)


def test_edge_case_conversations_round_trip_and_long_ones_are_split(spark):
    conversations = {
        1: [
            (0, "system", None),
            (5, "user", "hi 😀"),
            (10**12, "assistant", "😀</s>"),
            (None, "assistant", "late"),
        ],
        2: [
            (0, None, "no role"),
            (0, "tool", "a"),
            (0, "tool", "b"),
            *[(1, "assistant", "again")] * 2,
        ],
        3: [(0, "assistant", prose(200_000))],
        4: [(i - 9, ("user", "assistant")[i % 2], f"[INST]{i}") for i in range(40)],
        None: [*[(0, "assistant", "same")] * 20, (None, "user", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    formatted_df = format_conversations(
        with_colliding_columns(table(spark, rows[::-1], TURN_SCHEMA)), turns_per_part=8
    )

    texts, expected = {}, []
    for conv_id, raw_turns in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in raw_turns]
        texts[conv_id] = BRACKETS_TEMPLATE.render(turns).text
        loss_text = "".join(text for role, text in turns if role == "assistant")
        joined = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(joined),
                len(loss_text),
                sha256(loss_text),
                len(texts[conv_id]),
            )
        )
    assert to_multiset(audit_conversations(formatted_df)) == to_multiset(expected)

    parts = sorted(formatted_df.collect(), key=lambda row: (str(row.conv_id), row.part))
    assert {
        key: "".join(row.text for row in group)
        for key, group in groupby(parts, lambda row: row.conv_id)
    } == texts
    assert [row.conv_id for row in parts if row.is_whole] == [1, 2, 3] and max(
        row.n_turns for row in parts
    ) == 8


def test_splits_by_turn_position_and_bytes_regardless_of_length_or_turn_gaps(strained):
    lengths = {1: 8, 2: 9, 3: 41}
    rows = [
        (conv_id, 5000 * turn, "user", "hi")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    rows += [(4, turn, "user", "é" * 30) for turn in range(3)]
    formatted_df = format_conversations(
        table(strained, rows, TURN_SCHEMA), turns_per_part=8, bytes_per_part=100
    )
    expected = [
        (1, 0, 0, 8, True),
        (2, 0, 0, 8, False),
        (2, 1, 0, 1, False),
        (4, 0, 0, 2, False),
        (4, 0, 1, 1, False),
    ]
    expected += [(3, block, 0, 8 if block < 5 else 1, False) for block in range(6)]
    assert to_multiset(
        formatted_df.select("conv_id", "part.*", "n_turns", "is_whole")
    ) == to_multiset(expected)
