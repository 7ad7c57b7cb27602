"""Format conversations for training as ordered text segments, each with a loss flag."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Conversations are sorted in slices of this many turn numbers, so a very long one is spread across many tasks.
TURNS_PER_SLICE = 1024


@dataclass(frozen=True)
class Role:
    """A role's formatting and its transitions in the state machine that validates turn order.

    ``then`` lists the roles allowed next. ``opens`` and ``closes`` specify whether a conversation may start
    or end with this role. ``loss`` includes its text in the loss mask, and ``suffix_loss`` includes its suffix.
    """

    prefix: str
    suffix: str
    then: tuple[str, ...] = ()
    opens: bool = False
    closes: bool = False
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. A turn with an undeclared role is rendered as ``other[0] role other[1] text other[2]``.

    Control strings in the text are replaced by ``escape`` plus a letter, and ``escape`` itself by ``escape`` plus 0.
    """

    begin: str
    roles: Mapping[str, Role]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len({role.prefix for role in self.roles.values()} | {self.other[0]}) <= len(
            self.roles
        ):
            raise ValueError("every role needs a prefix of its own")
        if (
            len(self.escape) != 1
            or self.escape.isalnum()
            or any(self.escape in control for control in self.controls)
        ):
            raise ValueError("the escape must be one sign that no control string has")
        for control in self.controls:
            others = [other for other in self.controls if other != control]
            overlaps = any(
                other.startswith(control[i:])
                for other in self.controls
                for i in range(1, len(control))
            )
            if (
                not control
                or control[0].isalnum()
                or overlaps
                or any(control in other for other in others)
            ):
                raise ValueError(
                    f"the control string {control!r} could be confused with a text or another one"
                )

    @property
    def controls(self) -> list[str]:
        delimiters = (
            delimiter
            for role in self.roles.values()
            for delimiter in (role.prefix, role.suffix)
        )
        return list(dict.fromkeys([self.begin, *delimiters, *self.other]))

    def escaped(self, text: Column) -> Column:
        """Return ``text`` with all control strings escaped."""
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), self._codes(), text
        )

    def unescaped(self, text: Column) -> Column:
        """Return ``text`` with control strings restored. Inverse of ``escaped``."""
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair[::-1])),
            self._codes()[::-1],
            text,
        )

    def _codes(self) -> list[tuple[str, str]]:
        replacements = [
            (control, self.escape + ascii_letters[i])
            for i, control in enumerate(self.controls)
        ]
        return [(self.escape, f"{self.escape}0"), *replacements]

    def lookup(self, role: Column, setting: str) -> Column:
        """Look up a role's setting, returning null if the role is not declared."""
        pairs = (
            F.lit(value)
            for name, config in self.roles.items()
            for value in (name, getattr(config, setting))
        )
        return F.try_element_at(F.create_map(*pairs), role)

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``state``, which is the previous role or null on the first turn."""
        allowed = F.when(
            state.isNull(),
            role.isin([name for name, config in self.roles.items() if config.opens]),
        )
        for name, config in self.roles.items():
            allowed = allowed.when(state == name, role.isin(list(config.then)))
        return allowed.otherwise(False)


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", then=("user",), opens=True),
        "user": Role("[INST]", "[/INST]", then=("assistant",), opens=True),
        "assistant": Role(
            "[REPLY]", "</s>", then=("user", "tool"), closes=True, loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", then=("assistant", "tool")),
    },
)


def format_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Render each ``(conv_id, turn, role, text)`` row as three segments: prefix, escaped text and suffix.

    Returns ``conv_id``, ``segment`` (zero-based position in the conversation), ``role``, ``text``, ``loss``, and
    two validation flags: ``in_order`` (the role is allowed at this position) and ``may_end`` (the conversation
    may end after this turn). Out-of-order turns are flagged but still rendered.

    Rows are ordered by turn (nulls last), then by role and text; duplicates are kept. A null text or role is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, state = F.col("role"), F.col("state")
    prefix = template.lookup(role, "prefix")
    suffix = template.lookup(role, "suffix")
    before_role, before_text, after_text = map(F.lit, template.other)
    fallback_prefix = F.concat(before_role, template.escaped(role), before_text)
    bos = F.when(state.isNull(), template.begin).otherwise("")

    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(
            text.alias("text"), F.coalesce(loss, F.lit(False)).alias("loss")
        )

    segments = F.array(
        make_segment(F.concat(bos, F.coalesce(prefix, fallback_prefix)), F.lit(False)),
        make_segment(template.escaped(F.col("text")), template.lookup(role, "loss")),
        make_segment(
            F.coalesce(suffix, after_text), template.lookup(role, "suffix_loss")
        ),
    )
    return (
        _with_state(turns)
        .select("*", F.posexplode(segments).alias("part", "written"))
        .select(
            "conv_id",
            (3 * F.col("position") + F.col("part")).alias("segment"),
            "role",
            "written.*",
            template.allows(state, role).alias("in_order"),
            F.coalesce(template.lookup(role, "closes"), F.lit(False)).alias("may_end"),
        )
    )


def assemble_conversations(segments: DataFrame) -> DataFrame:
    """Aggregate each conversation, which must fit in one row, into sorted ``segments`` and ``formatted`` text.

    A conversation is ``valid`` if every turn is in order, and ``complete`` if its last turn is allowed to end it.
    """
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "text", "loss"))).alias(
            "segments"
        ),
        F.bool_and("in_order").alias("valid"),
        F.max_by("may_end", "segment").alias("complete"),
    )
    return conversations.withColumn("formatted", F.array_join("segments.text", ""))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse a formatted conversation's text back into an array of ``(role, text)`` turns."""
    prefix_to_role = {role.prefix: name for name, role in template.roles.items()}
    prefix_pattern = "|".join(map(re.escape, [*prefix_to_role, template.other[0]]))
    control_pattern = "|".join(map(re.escape, template.controls))

    def parse_turn(turn: Column) -> Column:
        fields = F.split(turn, control_pattern)
        role_matches = (
            F.when(turn.startswith(prefix), name)
            for prefix, name in prefix_to_role.items()
        )
        role = F.coalesce(*role_matches, template.unescaped(fields[1]))
        return F.struct(
            role.alias("role"),
            template.unescaped(F.element_at(fields, -2)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, f"(?={prefix_pattern})"), lambda _, i: i > 0),
        parse_turn,
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Return the unescaped text of all segments that contribute to the loss, concatenated without a separator."""
    return template.unescaped(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _with_state(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation and its ``state``, the role of the previous turn."""
    sliced_turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct(
            "conv_id", F.floor(F.col("turn") / TURNS_PER_SLICE).alias("number")
        ).alias("slice"),
    )
    slice_stats = sliced_turns.groupBy("slice").agg(
        F.count("*").alias("size"), F.max(F.struct("turn", "role")).alias("last")
    )
    conversation_window = Window.partitionBy("slice.conv_id").orderBy(
        F.asc_nulls_last("slice.number")
    )
    slice_offsets = slice_stats.select(
        "slice",
        (F.sum("size").over(conversation_window) - F.col("size")).alias("turns_before"),
        F.lag("last.role").over(conversation_window).alias("state_before"),
    )
    slice_window = Window.partitionBy("slice").orderBy("turn", "role", "text")
    return sliced_turns.join(slice_offsets, "slice").select(
        "conv_id",
        "role",
        "text",
        (F.col("turns_before") + F.row_number().over(slice_window) - 1).alias(
            "position"
        ),
        F.coalesce(F.lag("role").over(slice_window), "state_before").alias("state"),
    )
