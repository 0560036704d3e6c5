"""Tests for chat formatting against a plain Python reference, using synthetic conversations."""

from __future__ import annotations

import hashlib
import random
from dataclasses import replace

import pytest

from almoner.llm.chat import INSTRUCT, RoleFormat, format_chats, assemble_conversations
from almoner.llm.queries import chat_digests
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.tables import row_multiset, rows

SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, records):
    return with_colliding_columns(spark.createDataFrame(records, SCHEMA))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def walk(roles: list[str]) -> tuple[str, int | None]:
    state = "start"
    for turn, role in enumerate(roles):
        if role not in INSTRUCT.transitions[state]:
            return "out_of_order", turn
        state = INSTRUCT.transitions[state][role]
    return "valid" if state in INSTRUCT.accepting else "unfinished", None


def test_loss_applies_only_to_assistant_text(spark):
    chat = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "a\\b"),
    ]
    (row,) = assemble_conversations(format_chats(make_turns_df(spark, chat))).collect()
    assert (
        row.text == r"<s>[SYS]Be brief[/SYS][INST]a\0;b[/INST][REPLY]Hi \2;[/REPLY]</s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [r"Hi \2;"]
    assert row.status == "valid"


def test_turns_with_arbitrary_content_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "\\0;",
        "\\3;",
        "[",
        "<",
        "/s>",
        "\n",
        " ",
        "é😀",
        "$1",
        "ok",
    ]
    roles = ["system", "user", "assistant", "tool", "[/ROLE]", "", None]
    records = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in [None, *range(40)]
        for turn in rng.sample([None, -3, 0, 1, 2, 5_000, 2**62], rng.randint(1, 6))
    ]
    records += [
        (50, 0, "assistant", None),
        (50, 1, "assistant", generate_text(100_000, 1)),
        *records[:9],
    ]

    expected = []
    for conv_id in {row[0] for row in records}:
        turns = sorted(
            (t is None, t or 0, r or "", x or "")
            for c, t, r, x in records
            if c == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digest = sha256("".join(f"{role}\n{text}\n" for *_, role, text in turns))
        expected.append(
            (conv_id, len(turns), digest, len(assistant_text), sha256(assistant_text))
        )
    digests_df = chat_digests(make_turns_df(spark, records))
    assert row_multiset(digests_df, *digests_df.columns[:5]) == dict.fromkeys(
        expected, 1
    )


def test_role_order_validation_is_independent_of_part_size(spark):
    rng = random.Random(2)
    role_sequences = [
        ["system"],
        ["assistant"],
        ["user", "assistant"] * 9,
        ["system", "user", "assistant"],
    ]
    for _ in range(30):
        roles = (["user", "assistant"] * 6)[: rng.randint(1, 12)]
        roles[rng.randrange(len(roles))] = rng.choice(
            ["system", "user", "assistant", "tool"]
        )
        role_sequences.append(roles)
    records = [
        (c, t, role, str(t))
        for c, sequence in enumerate(role_sequences)
        for t, role in enumerate(sequence)
    ]
    turns_df = make_turns_df(spark, records)

    parts_df = format_chats(turns_df, part_bits=1)
    assert max(rows(parts_df, "n_parts")) == (9,)
    conversations = sorted(assemble_conversations(parts_df).collect())
    assert [(row.status, row.rejected_turn) for row in conversations] == list(
        map(walk, role_sequences)
    )
    assert conversations == sorted(
        assemble_conversations(format_chats(turns_df)).collect()
    )


def test_part_size_is_bounded_with_duplicate_and_null_turn_numbers(spark, as_if_large):
    duplicate_turns = [
        (None, n % 2, ("user", "assistant")[n % 2], generate_text(2, n % 90))
        for n in range(300)
    ]
    null_turns = [(1, 0, "user", "first"), *[(1, None, "assistant", "again")] * 200]
    turns_df = make_turns_df(
        spark,
        [*duplicate_turns, *null_turns, (2, 0, "user", "a"), (2, 1, "assistant", "b")],
    )

    parts_df = format_chats(turns_df, part_bits=4)
    segments_per_turn, outer_markers = 3, 1
    max_segments = max(len(segments) for (segments,) in rows(parts_df, "segments"))
    assert max_segments <= 16 * segments_per_turn + outer_markers
    actual_df, expected_df = (
        assemble_conversations(df) for df in (parts_df, format_chats(turns_df))
    )
    assert rows(actual_df.orderBy("conv_id")) == rows(expected_df.orderBy("conv_id"))


def test_custom_template_defines_roles_transitions_and_loss_mask(spark):
    template = replace(
        INSTRUCT,
        roles={"ask": RoleFormat("Q:", "|"), "tell": RoleFormat("A:", "|", True, True)},
        transitions={"open": {"ask": "asked"}, "asked": {"tell": "done"}, "done": {}},
        accepting=frozenset({"done"}),
    )
    chat = [(1, 0, "ask", "a|b"), (1, 1, "tell", "c"), (1, 2, "ask", "d")]
    (row,) = format_chats(make_turns_df(spark, chat), template).collect()
    assert (row.status, row.rejected_turn) == ("out_of_order", 2)
    assert [segment.text for segment in row.segments if segment.loss] == ["c", "|"]


@pytest.mark.parametrize(
    "change",
    [
        {"end": "[INST]!"},
        {"end": "]x"},
        {"end": "a\\"},
        {"end": ""},
        {"accepting": {"nowhere"}},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_turns_df(spark, [])).isEmpty()
