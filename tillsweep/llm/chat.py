"""Format conversations as training text with a loss mask, using a chat template.

The template defines a finite-state machine over roles. Long conversations are processed in parts:
each part's roles are composed into one transition, and a prefix scan over those gives every part's
entry state. The text is therefore shuffled only once, and no task needs a whole conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    left,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillsweep.llm.expressions import (
    array_literal,
    evaluate_once,
    coalesce_empty,
    make_struct,
    prefix_scan,
)
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import OrderedGroups, row_position
from tillsweep.sources.scratch import materialize

REJECTED = "rejected"
_PREFIX_CHARS = 64


@dataclass(frozen=True)
class Role:
    """A role's delimiters, and whether its text and closing delimiter count toward the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role delimiters and a state machine that validates turn order.

    `moves[state][role]` is the next state; any other turn leads to the absorbing `REJECTED` state.
    Undeclared roles use the `named_role` delimiters: opening, name, separator, text, closing.
    Within a text, `&` is escaped as `&amp;` and the nth control string as `&n;`.
    """

    begin: str
    roles: Mapping[str, Role]
    named_role: tuple[str, str, str]
    start: str
    moves: Mapping[str, Mapping[str, str]]
    complete: frozenset[str]

    def __post_init__(self):
        controls = self.controls
        openings = [
            self.begin,
            self.named_role[0],
            *(r.opening for r in self.roles.values()),
        ]
        target_states = {
            state
            for transitions in self.moves.values()
            for state in transitions.values()
        }
        suffixes = [control[i:] for control in controls for i in range(1, len(control))]
        if not {self.start, *self.complete, *target_states} <= self.moves.keys():
            raise ValueError("every state needs an entry in `moves`")
        if (
            len(set(openings)) < len(openings)
            or any(re.search(r"^\w*$|[&;]", control) for control in controls)
            or any(a in b for a, b in permutations(controls, 2))
            or any(
                control.startswith(suffix)
                for control, suffix in product(controls, suffixes)
            )
        ):
            raise ValueError(
                "control strings could be mistaken for each other or for an escape"
            )

    @property
    def controls(self) -> list[str]:
        delimiters = (
            delimiter
            for role in self.roles.values()
            for delimiter in (role.opening, role.closing)
        )
        return list(dict.fromkeys([self.begin, *delimiters, *self.named_role]))

    @property
    def states(self) -> list[str]:
        return [*self.moves, REJECTED]

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._escapes():
            text = F.replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, lit(escaped), lit(raw))
        return text

    def transition(self, role: Column) -> Column:
        """Return an array that maps each state index to the next state index for `role`."""

        def next_state_indices(name: str | None) -> Column:
            next_states = (
                self.moves.get(state, {}).get(name, REJECTED) for state in self.states
            )
            return array_literal(map(self.states.index, next_states), "int")

        role_names = sorted(
            {name for transitions in self.moves.values() for name in transitions}
        )
        return coalesce(
            *(when(role == name, next_state_indices(name)) for name in role_names),
            next_state_indices(None),
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Return the (text, loss) segments of one turn."""

        def build_segments(escaped: Column) -> Column:
            declared_cases = (
                when(
                    role == name,
                    array(
                        _make_segment(spec.opening),
                        _make_segment(escaped, spec.learn_text),
                        _make_segment(spec.closing, spec.learn_closing),
                    ),
                )
                for name, spec in self.roles.items()
            )
            opening, separator, closing = self.named_role
            fallback = map(
                _make_segment, (opening, self.escape(role), separator, escaped, closing)
            )
            return coalesce(*declared_cases, array(*fallback))

        return evaluate_once(self.escape(text), build_segments)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (role, text) turns."""
        opening, separator, _ = self.named_role
        role_by_opening = {spec.opening: name for name, spec in self.roles.items()}
        openings = _regex_alternation([*role_by_opening, opening])
        closings = _regex_alternation(self.controls)
        first_chars = re.escape("".join(control[0] for control in self.controls))
        content_pattern = f"((?:[^{first_chars}]++|(?!{closings}).)*+)"
        name_pattern = (
            f"(?<={re.escape(opening)}){content_pattern}{re.escape(separator)}"
        )
        pattern = f"(?s)({openings})(?:{name_pattern})?{content_pattern}(?:{closings})"

        def parse_turn(match: Column) -> Column:
            delimiter, name, text = (
                regexp_extract(match, pattern, group) for group in (1, 2, 3)
            )
            declared_cases = (
                when(delimiter == role_opening, role)
                for role_opening, role in role_by_opening.items()
            )
            return make_struct(
                role=coalesce(*declared_cases, self.unescape(name)),
                text=self.unescape(text),
            )

        return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((control, f"&{n};") for n, control in enumerate(self.controls)),
        ]


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", learn_text=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    named_role=("[ROLE]", "[TEXT]", "[/TEXT]"),
    start="empty",
    moves={
        "empty": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    complete=frozenset({"answered"}),
)


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format conversations in parts of at most `turns_per_part` turns.

    Returns (conv_id, part, n_parts, segments, state, n_accepted). `state` is the machine's state
    after the part, and `n_accepted` counts the part's turns before the first rejected one.

    Turns are sorted by `turn` with nulls last, then by role and text. Every row counts as a turn,
    including duplicates and out-of-order rows, and the size limit holds for any turn numbering.
    A null role or text is treated as empty, rows with a null conv_id form one conversation, and
    other columns are ignored.
    """
    rows = _split_into_parts(turns, turns_per_part)
    # Union the entry states in as extra rows so that they share the text's shuffle.
    parts = (
        rows.unionByName(
            _compute_entry_states(rows, template), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("said")).alias("turns"),
            coalesce(F.max("entry"), lit(template.states.index(template.start))).alias(
                "entry"
            ),
            coalesce(F.max("position"), lit(0)).alias("position"),
            coalesce(F.max("n_parts"), lit(1)).alias("n_parts"),
        )
    )
    transitions = transform("turns", lambda turn: template.transition(turn["role"]))
    state_indices = transform(
        prefix_scan(transitions, _compose_transitions),
        lambda composed: composed[col("entry")],
    )
    begin_segment = when(
        col("position") == 0, array(_make_segment(template.begin))
    ).otherwise(array())
    turn_segments = transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    states = transform(
        state_indices, lambda index: array_literal(template.states, "string")[index]
    )
    return parts.withColumn("states", states).select(
        "conv_id",
        col("position").alias("part"),
        "n_parts",
        concat(begin_segment, flatten(turn_segments)).alias("segments"),
        element_at("states", -1).alias("state"),
        size(array_remove("states", REJECTED)).cast("bigint").alias("n_accepted"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format each conversation as one row by concatenating the output of `format_parts`.

    Returns (conv_id, formatted, segments, in_order, complete, n_accepted). A conversation is
    `in_order` if the state machine accepts every turn, and `complete` if it also ends in a complete
    state. Conversations that fail these checks are still formatted. Empty input gives empty output.
    Use `format_parts` for conversations that are too long for one row.
    """
    parts = format_parts(turns, template, turns_per_part)
    sorted_parts = sort_array(collect_list(struct("part", "segments")))
    multi_part = (
        parts.where("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            flatten(sorted_parts["segments"]).alias("segments"),
            max_by("state", "part").alias("state"),
            F.sum("n_accepted").alias("n_accepted"),
        )
    )
    conversations = (
        parts.where("n_parts = 1").select(*multi_part.columns).union(multi_part)
    )
    return conversations.select(
        "conv_id",
        array_join("segments.text", "").alias("formatted"),
        "segments",
        *validation_flags(template),
        "n_accepted",
    )


def validation_flags(template: ChatTemplate) -> tuple[Column, Column]:
    """Derive the `in_order` and `complete` columns from a conversation's final `state`."""
    in_order = (col("state") != REJECTED).alias("in_order")
    return in_order, col("state").isin(sorted(template.complete)).alias("complete")


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Concatenate and unescape the segments that count toward the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescape(array_join(loss_segments["text"], ""))


def _split_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn to a part, returning (conv_id, part, said).

    Turns are bucketed by turn number, and buckets over `max_turns` rows are split by row position.
    """
    max_long = lit(2**63 - 1)
    bucket_key = ["conv_id", "numbers"]
    turn_fields = {
        "turn": coalesce("turn", max_long),
        "role": coalesce_empty("role"),
        "text": coalesce_empty("text"),
    }
    bucket = coalesce(expr(f"turn DIV {max_turns}"), max_long).alias("numbers")
    rows = turns.select(
        "conv_id", bucket, *(value.alias(name) for name, value in turn_fields.items())
    )

    def assign_part(df: DataFrame, split_index: Column) -> DataFrame:
        part = make_struct(numbers=col("numbers"), cut=split_index.cast("bigint"))
        return df.select(
            "conv_id", part.alias("part"), struct(*turn_fields).alias("said")
        )

    oversized_buckets = materialize(
        rows.groupBy(bucket_key).count().where(col("count") > max_turns)
    )
    if oversized_buckets.isEmpty():
        return assign_part(rows, lit(0))
    regular_rows = lookup_join(
        rows, oversized_buckets, bucket_key, "left_anti", nulls_match=True
    )
    skewed_rows = lookup_join(
        rows, oversized_buckets, bucket_key, "left_semi", nulls_match=True
    )
    # A text prefix is enough to assign rows to slices; within a slice, the full text is compared.
    skewed_rows = materialize(
        skewed_rows.withColumn("opening", left("text", lit(_PREFIX_CHARS)))
    )
    position = replace(
        row_position(),
        within=lambda window: row_number().over(window.orderBy(*turn_fields)),
    )
    numbered_rows = (
        OrderedGroups.of(skewed_rows, bucket_key, ["turn", "role", "opening"])
        .measure(place=position)
        .rows
    )
    return assign_part(regular_rows, lit(0)).union(
        assign_part(numbered_rows, expr(f"(place - 1) DIV {max_turns}"))
    )


def _compute_entry_states(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return (conv_id, part, position, n_parts, entry) for multi-part conversations."""
    roles = sort_array(collect_list(struct("said.turn", "said.role")))["role"]
    identity = array_literal(range(len(template.states)), "int")
    part_transition = aggregate(
        roles,
        identity,
        lambda acc, role: _compose_transitions(acc, template.transition(role)),
    )
    start_index = template.states.index(template.start)
    exit_states = transform(
        prefix_scan(col("parts.step"), _compose_transitions),
        lambda composed: composed[start_index],
    )
    entry_states = F.slice(
        concat(array(lit(start_index)), exit_states), 1, size("parts")
    ).alias("entry")
    return (
        rows.groupBy("conv_id", "part")
        .agg(part_transition.alias("step"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct("part", "step"))).alias("parts"))
        .where(size("parts") > 1)
        .select(
            "conv_id",
            size("parts").alias("n_parts"),
            arrays_zip(col("parts.part").alias("part"), entry_states).alias("starts"),
        )
        .select("conv_id", "n_parts", posexplode("starts").alias("position", "start"))
        .select("conv_id", "n_parts", "position", "start.*")
    )


def _compose_transitions(first: Column, second: Column) -> Column:
    """Return the transition equivalent to applying `first` and then `second`."""
    return transform(first, lambda state: second[state])


def _make_segment(text: Column | str, loss: bool = False) -> Column:
    return make_struct(text=lit(text), loss=lit(loss))


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
