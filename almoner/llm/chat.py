"""Chat formatting: validate role order with a state machine and render turns with a template.

All logic uses native Spark expressions. Each conversation is split into parts with a bounded number
of turns. Each part is rendered independently and evaluates the state machine from every state. Only
these small transition tables are aggregated per conversation, so long ones remain distributed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from almoner.llm.documents import staged, text_or_empty
from almoner.operators.ranking import rank_rows
from almoner.operators.skew import lookup_join

PART_BITS = 10
_NULL_TURN_SPAN = 2**63 - 1


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, and which segments the loss mask includes."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The serialization format and valid role transitions for conversations.

    ``transitions`` maps each state to its allowed roles and their next states; the first state is
    the initial state. ``other_role`` holds the markers before the name, before the text and after
    the text for roles not in ``roles``. Within texts and role names, the ``escape`` character and
    every marker are encoded as ``escape``, a number and a semicolon.
    """

    begin: str
    end: str
    roles: Mapping[str, RoleFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    escape: str = "\\"

    def __post_init__(self) -> None:
        targets = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        if unknown := (targets | self.accepting) - set(self.transitions):
            raise ValueError(f"states without transitions: {sorted(unknown)}")
        openings = [role.opening for role in self.roles.values()] + [self.other_role[0]]
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs an opening marker of its own")
        if not re.fullmatch(r"[^\d;]", self.escape):
            raise ValueError(
                "the escape must be one character, and no digit or semicolon"
            )
        for marker in self.markers:
            if not re.match(r"[^\d;]", marker) or self.escape in marker:
                raise ValueError(f"{marker!r} could be mistaken for escaped text")
            if any(_markers_overlap(marker, other) for other in self.markers):
                raise ValueError(f"{marker!r} overlaps another marker")

    @property
    def markers(self) -> list[str]:
        role_markers = (
            m for role in self.roles.values() for m in (role.opening, role.closing)
        )
        return list(
            dict.fromkeys([self.begin, self.end, *role_markers, *self.other_role])
        )

    def escaped(self, text: Column) -> Column:
        for literal, code in self._codes():
            text = replace(text, lit(literal), lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        for literal, code in reversed(self._codes()):
            text = replace(text, lit(code), lit(literal))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        reserved = [self.escape, *self.markers]
        return [
            (literal, f"{self.escape}{index};")
            for index, literal in enumerate(reserved)
        ]


def _markers_overlap(first: str, second: str) -> bool:
    """Return whether ``second`` can start inside ``first``, making the output ambiguous."""
    is_substring = first != second and second in first
    return is_substring or any(
        second.startswith(first[i:]) for i in range(1, len(first))
    )


INSTRUCT = ChatTemplate(
    begin="<s>",
    end="</s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "[/REPLY]", learn_text=True),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, part_bits: int = PART_BITS
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) in parts of at most 2**``part_bits`` rows.

    Returns conv_id, part (zero-based), n_parts, segments (text, loss), and the conversation-level
    status and rejected_turn. The status is 'valid', 'unfinished' if the final state is not
    accepting, or 'out_of_order' if a role is not allowed, first occurring at rejected_turn.

    All rows, including duplicates, are rendered regardless of status. Rows are ordered by turn
    (nulls last), role and text. A null role or text is treated as empty, and rows with a null
    conv_id form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = _split_into_parts(turns, part_bits)
    rendered = transform(
        _collect_sorted("turn", "role", "text"),
        lambda row: _build_turn_segments(row, template),
    )
    parts_df = keyed_df.groupBy("part_key").agg(flatten(rendered).alias("segments"))

    def emit_marker_if(condition: Column, marker: str) -> Column:
        return when(condition, array(_build_segment(lit(marker)))).otherwise(array())

    return parts_df.join(
        _validate_conversations(keyed_df, template), "part_key"
    ).select(
        "part_key.conv_id",
        "part",
        "n_parts",
        concat(
            emit_marker_if(col("part") == 0, template.begin),
            "segments",
            emit_marker_if(col("part") == col("n_parts") - 1, template.end),
        ).alias("segments"),
        "status",
        "rejected_turn",
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Return one row per conversation: conv_id, status, rejected_turn, segments and full text.

    Each row must fit in a task's memory, so write the parts directly if a conversation may be too
    large. Only multi-part conversations are shuffled again.
    """
    group_cols = ["conv_id", "status", "rejected_turn"]
    single_df = parts.filter(col("n_parts") == 1).select(*group_cols, "segments")
    merged_df = (
        parts.filter(col("n_parts") > 1)
        .groupBy(*group_cols)
        .agg(flatten(_collect_sorted("part", "segments")["segments"]).alias("segments"))
    )
    return single_df.unionByName(merged_df).withColumn(
        "text", array_join("segments.text", "")
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs, one per turn."""
    name_prefix, name_suffix, other_closing = map(re.escape, template.other_role)
    openings = "|".join(re.escape(role.opening) for role in template.roles.values())
    closings = "|".join(re.escape(role.closing) for role in template.roles.values())
    pattern = f"(?s)(?:({openings})|{name_prefix}(.*?){name_suffix})(.*?)(?:{closings}|{other_closing})"
    groups = [
        regexp_extract_all(text, lit(pattern), index).alias(name)
        for index, name in enumerate(("opening", "name", "said"), 1)
    ]

    def parse_match(match: Column) -> Column:
        role_cases = (
            when(match["opening"] == role.opening, name)
            for name, role in template.roles.items()
        )
        return struct(
            coalesce(*role_cases, template.unescaped(match["name"])).alias("role"),
            template.unescaped(match["said"]).alias("text"),
        )

    return transform(arrays_zip(*groups), parse_match)


def extract_loss_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Return the unescaped text of all loss segments, joined in order without a separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(array_join(loss_segments["text"], ""))


def _split_into_parts(turns: DataFrame, part_bits: int) -> DataFrame:
    """Return (part_key, turn, role, text), with keys in turn order within each conversation.

    A part covers a span of turn numbers. Duplicate or null turn numbers can make a span oversized,
    in which case its rows are split further using a distributed sort.
    """
    turn = col("turn").cast("long")
    span_index = coalesce(shiftright(turn, part_bits), lit(_NULL_TURN_SPAN))
    rows = turns.select(
        struct("conv_id", span_index.alias("number")).alias("span"),
        turn.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )

    def add_part_key(df: DataFrame, split_index: Column) -> DataFrame:
        key = col("span").withField("piece", split_index.cast("long"))
        return df.select(key.alias("part_key"), "turn", "role", "text")

    hot_spans = staged(rows.groupBy("span").count().filter(col("count") > 2**part_bits))
    if hot_spans.isEmpty():
        return add_part_key(rows, lit(0))
    unsplit_df = add_part_key(
        lookup_join(rows, hot_spans, ["span"], "left_anti"), lit(0)
    )
    ranked_df = rank_rows(
        lookup_join(rows, hot_spans, ["span"], "left_semi"), rows.columns
    ).rows
    return unsplit_df.union(add_part_key(ranked_df, shiftright("position", part_bits)))


def _collect_sorted(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _build_segment(text: Column, loss: bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _build_turn_segments(row: Column, template: ChatTemplate) -> Column:
    """Build the opening marker, text and closing marker segments for a turn."""
    text = template.escaped(row["text"])
    role_cases = (
        when(
            row["role"] == name,
            array(
                _build_segment(lit(role.opening)),
                _build_segment(text, role.learn_text),
                _build_segment(lit(role.closing), role.learn_closing),
            ),
        )
        for name, role in template.roles.items()
    )
    name_prefix, name_suffix, closing = map(lit, template.other_role)
    opening = concat(name_prefix, template.escaped(row["role"]), name_suffix)
    return coalesce(
        *role_cases,
        array(_build_segment(opening), _build_segment(text), _build_segment(closing)),
    )


def _validate_conversations(keyed_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's position in its conversation and the conversation's validation result.

    The accumulator holds the state machine's current state and the last turn processed. Once a
    turn is rejected, the state becomes null and the accumulator stops changing.
    """
    states = list(template.transitions)

    def make_acc(state: Column, turn: Column) -> Column:
        return struct(state, turn).cast("struct<state: string, turn: long>")

    def apply_turn(acc: Column, row: Column) -> Column:
        transition_cases = (
            when((acc["state"] == state) & (row["role"] == role), next_state)
            for state in states
            for role, next_state in template.transitions[state].items()
        )
        next_acc = make_acc(coalesce(*transition_cases), row["turn"])
        return when(acc["state"].isNull(), acc).otherwise(next_acc)

    def apply_part(acc: Column, part: Column) -> Column:
        state_position = array_position(lit(states), acc["state"]).cast("int")
        return coalesce(get(part["runs"], state_position - 1), acc)

    transition_table = transform(
        lit(states),
        lambda state: aggregate("turns", make_acc(state, lit(None)), apply_turn),
    )
    is_rejected = col("end.state").isNull()
    return (
        keyed_df.groupBy("part_key")
        .agg(_collect_sorted("turn", "role").alias("turns"))
        .select("part_key", transition_table.alias("runs"))
        .groupBy("part_key.conv_id")
        .agg(_collect_sorted("part_key", "runs").alias("parts"))
        .withColumn(
            "end", aggregate("parts", make_acc(lit(states[0]), lit(None)), apply_part)
        )
        .select(
            posexplode("parts.part_key").alias("part", "part_key"),
            size("parts").alias("n_parts"),
            when(is_rejected, "out_of_order")
            .when(col("end.state").isin(*template.accepting), "valid")
            .otherwise("unfinished")
            .alias("status"),
            when(is_rejected, col("end.turn")).alias("rejected_turn"),
        )
    )
