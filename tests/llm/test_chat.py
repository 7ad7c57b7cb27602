"""Tests for chat formatting and lossless round trips. All turns are synthetic test data."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from refrain.llm import chat
from refrain.llm.queries import chat_digests
from tests.llm.corpus import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip_preserves_turns_and_loss_mask(spark):
    rng = random.Random(1)
    template = chat.INSTRUCTION_TEMPLATE
    escapes = [template.escape + code for code in ("", "0", "a")]
    fragments = [*template.controls, *escapes, *"<[/s>]0a\n😷", "[INST", "é "]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "[INST]",
        "critic",
        "",
        None,
    ]
    turn_numbers = [
        None,
        -1,
        0,
        1,
        1,
        2,
        chat.TURNS_PER_SLICE - 1,
        chat.TURNS_PER_SLICE,
        10**12,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [
        *rows[:9],
        (1, 5, "assistant", None),
        (40, 0, "assistant", "long </s>" * 100_000),
    ]

    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected[conv_id] = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    assert {
        row.conv_id: row[1:5]
        for row in chat_digests(table(spark, rows, TURN_SCHEMA)).collect()
    } == expected


def test_state_machine_validates_role_order_across_slices(spark):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    expected = {
        "suatta": (True, True),
        "uau": (True, False),
        "a": (False, True),
        "uua": (False, True),
        "uasua": (False, True),
        "uax": (False, False),
    }
    rows = [
        (conv_id, 700 * turn, role_names[role], "hi")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    conversations = chat.assemble_conversations(
        chat.format_segments(table(spark, rows, TURN_SCHEMA))
    ).orderBy("conv_id")
    assert [(row.valid, row.complete) for row in conversations.collect()] == list(
        expected.values()
    )


def test_custom_template_defines_markers_and_loss_mask(spark):
    roles = {
        "q": chat.Role("<q>", "</q>", then=("a",), opens=True),
        "a": chat.Role("<a>", "</a>", closes=True, loss=True, suffix_loss=True),
    }
    turns = table(spark, [(1, 9, "a", "yes</a>"), (1, 2, "q", "so?")], TURN_SCHEMA)
    segments = (
        chat.format_segments(turns, chat.ChatTemplate("<b>", roles, escape="~"))
        .orderBy("segment")
        .collect()
    )
    assert [(row.segment, row.text, row.loss) for row in segments] == [
        (0, "<b><q>", False),
        (1, "so?", False),
        (2, "</q>", False),
        (3, "<a>", False),
        (4, "yes~e", True),
        (5, "</a>", True),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"escape": "["},
        {"escape": "ab"},
        {"begin": "[INST]]"},
        {"begin": "##"},
        {"begin": ""},
    ],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCTION_TEMPLATE, **change)


def test_empty_table(spark):
    assert chat_digests(table(spark, [], TURN_SCHEMA)).collect() == []
