"""Format conversations for supervised fine-tuning using only built-in Spark functions.

A chat template defines a finite-state machine with a start state and one state per role. Each turn
transitions to the state for its role. The template specifies the allowed transitions, the final
states, and the segments each state emits, with a flag for those included in the training loss.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Turns are ordered by `turn`,
nulls first, then by role and text. A null role or text is treated as empty, and rows with a null
`conv_id` form one conversation. Duplicate rows are kept. Other columns are ignored.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.texts import text_or_empty
from reelmill.operators.ordered import with_lag_and_lead

_ESCAPE = "\\"


@dataclass(frozen=True)
class RoleState:
    """Formatting, loss masking and transition rules for one role.

    Attributes:
        opening: The marker emitted before the text.
        closing: The marker emitted after the text.
        then: The roles allowed in the next turn.
        loss: Whether the text is included in the training loss.
        closing_loss: Whether the closing marker is included too, so the model learns to stop.
        final: Whether a conversation may end with this role.
    """

    opening: str
    closing: str
    then: tuple[str, ...]
    loss: bool = False
    closing_loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined as a finite-state machine over roles.

    Attributes:
        states: The state for each role.
        first: The roles allowed in the first turn.
        begin: The marker that opens a conversation.
        unknown: Markers for an unknown role: before its name, before its text and after its text.
    """

    states: Mapping[str, RoleState]
    first: tuple[str, ...]
    begin: str = "<s>"
    unknown: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        for marker, other in product(self.markers, repeat=2):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or _ESCAPE in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"the markers {marker!r} and {other!r} cannot be told from text"
                )

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (
            marker
            for state in self.states.values()
            for marker in (state.opening, state.closing)
        )
        return sorted({self.begin, *self.unknown, *role_markers})

    def by_state(
        self, role: Column, getter: Callable[[RoleState], object], default: object
    ) -> Column:
        """Apply `getter` to the state for `role`, falling back to `default` for unknown roles."""
        cases = (
            F.when(role == name, getter(state)) for name, state in self.states.items()
        )
        return F.coalesce(*cases, F.lit(default))


INSTRUCTION_TEMPLATE = ChatTemplate(
    first=("system", "user"),
    states={
        "system": RoleState("[SYS]", "[/SYS]", then=("user",)),
        "user": RoleState("[INST]", "[/INST]", then=("assistant",)),
        "assistant": RoleState(
            "[REPLY]", "</s>", then=("user", "tool"), loss=True, final=True
        ),
        "tool": RoleState("[TOOL]", "[/TOOL]", then=("tool", "assistant")),
    },
)


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double each backslash, then insert a backslash after the first character of each marker."""
    text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
    for marker in template.markers:
        text = F.replace(text, F.lit(marker), F.lit(marker[0] + _ESCAPE + marker[1:]))
    return text


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def build_turn_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return `conv_id`, `turn`, `role` and an array of (text, loss) `segments` for each turn.

    Requires no shuffle or aggregation, so it works for conversations of any length.
    """
    role, body = F.col("role"), F.col("body")
    escaped = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        escape(text_or_empty(), template).alias("body"),
    )
    before_role, before_text, after_text = template.unknown
    unknown_opening = F.concat(
        F.lit(before_role), escape(role, template), F.lit(before_text)
    )

    def get_state_value(
        getter: Callable[[RoleState], object], default: object
    ) -> Column:
        return template.by_state(role, getter, default)

    segments = F.array(
        _segment(
            get_state_value(lambda state: state.opening, unknown_opening), F.lit(False)
        ),
        _segment(body, get_state_value(lambda state: state.loss, False)),
        _segment(
            get_state_value(lambda state: state.closing, after_text),
            get_state_value(lambda state: state.closing_loss, False),
        ),
    )
    return escaped.select("conv_id", "turn", "role", segments.alias("segments"))


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Validate role transitions. Long conversations are checked in slices, without their text.

    Returns one row per `conv_id` with a `valid` flag and, if invalid, the first `fault` and its
    `fault_turn`. The fault is 'bad_turn_number' (null or duplicate), 'unknown_role',
    'out_of_order' or 'unfinished'.
    """
    turn_counts = turns.groupBy(
        "conv_id", "turn", text_or_empty("role").alias("role")
    ).count()
    transitions = with_lag_and_lead(
        turn_counts, ["conv_id"], ["turn", "role"], F.struct("turn", "role")
    )
    turn = F.col("turn")
    role = F.col("role")
    previous_role = F.col("previous.role")
    is_allowed = F.when(previous_role.isNull(), role.isin(*template.first)).otherwise(
        template.by_state(previous_role, lambda state: role.isin(*state.then), False)
    )
    is_final = template.by_state(role, lambda state: state.final, False)
    is_duplicate = (F.col("count") > 1) | (turn == F.col("next.turn"))
    fault = (
        F.when(turn.isNull() | is_duplicate, "bad_turn_number")
        .when(~role.isin(*template.states), "unknown_role")
        .when(~is_allowed, "out_of_order")
        .when(F.col("next").isNull() & ~is_final, "unfinished")
    )
    first_fault = F.min(F.when(fault.isNotNull(), F.struct(turn, fault.alias("fault"))))
    return transitions.groupBy("conv_id").agg(
        first_fault.isNull().alias("valid"),
        first_fault.fault.alias("fault"),
        first_fault.turn.alias("fault_turn"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return each conversation's `segments`, concatenated `text` and `validate_turn_order` result.

    Invalid conversations are formatted too, so the caller can decide how to handle them. Each
    conversation becomes a single value, which Spark limits to 2 GB; for larger conversations, use
    `build_turn_segments`.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "segments")))
    opening = F.array(_segment(F.lit(template.begin), F.lit(False)))
    # A struct join key is null-safe and lets the join reuse the groupBy partitioning.
    join_key = F.struct("conv_id").alias("key")
    grouped = build_turn_segments(turns, template).select("*", join_key).groupBy("key")
    formatted = grouped.agg(
        F.concat(opening, F.flatten(sorted_turns.segments)).alias("segments")
    )
    return formatted.join(
        validate_turn_order(turns, template).select("*", join_key), "key"
    ).select(
        "conv_id",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        *("valid", "fault", "fault_turn"),
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""
    before_role, before_text, after_text = template.unknown
    closing_markers = {
        after_text,
        *(state.closing for state in template.states.values()),
    }
    body = F.substr(text, F.lit(len(template.begin) + 1))
    parts = F.array_remove(
        F.split(body, "|".join(map(re.escape, sorted(closing_markers)))), ""
    )

    def build_turn(role: Column, escaped: Column) -> Column:
        return F.struct(role.alias("role"), unescape(escaped).alias("text"))

    def parse_turn(part: Column) -> Column:
        def strip_prefix(marker: str) -> Column:
            return F.substr(part, F.lit(len(marker) + 1))

        known_role_cases = (
            F.when(
                part.startswith(state.opening),
                build_turn(F.lit(role), strip_prefix(state.opening)),
            )
            for role, state in template.states.items()
        )
        unknown_role = unescape(
            F.substring_index(strip_prefix(before_role), before_text, 1)
        )
        return F.coalesce(
            *known_role_cases,
            build_turn(unknown_role, F.substring_index(part, before_text, -1)),
        )

    return F.transform(parts, parse_turn)


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the segments included in the training loss."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment.loss).text, "")
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))
