"""Repair the roles of logged conversations at minimum cost, and render them with a chat template.

Conversations of any size are repaired optimally without being loaded into a single task. Each is split into
*parts*, and each part computes a matrix of transition costs between all pairs of states. The minimum-cost path
through these small matrices determines the boundary states. Each part is then repaired and rendered independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from haulsight.llm.arrays import map_to_tuples, iter_rows
from haulsight.llm.staging import stage
from haulsight.llm.turn_automaton import START_STATE, TurnAutomaton
from haulsight.operators.joins import broadcast_if_small, join_null_safe
from haulsight.operators.sequence import with_running_sums
from haulsight.operators.slices import Slicing

PART_BYTES = 2**20

# Role names used by other log formats.
ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}

_BYTES_PER_TURN = 256
_OUTPUT_BATCH_ROWS = 32
_RESULT_SCHEMA = """
    conv_id bigint, part int, text string, roles array<string>, assistant_spans array<struct<start: int, end: int>>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, cost bigint"""


@dataclass(frozen=True)
class ChatTemplate:
    """The format used to render messages. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    # Replacements that prevent a turn's text from injecting template markers.
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "<\\|im_"),)

    def escaped(self, text: str) -> str:
        for marker, replacement in self.escapes:
            text = text.replace(marker, replacement)
        return text


def format_conversations(
    turns: DataFrame,
    automaton: TurnAutomaton | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text`` columns, as valid conversations.

    Returns one row per ``conv_id`` and ``part``. Only conversations larger than ``part_bytes`` have parts beyond
    part 0; concatenate their ``text`` in ``part`` order to get the full conversation. Each row also has the
    ``roles`` of the messages that start in it, ``assistant_spans`` (code point ranges of assistant text, for a
    loss mask), the counts ``n_turns``, ``n_merged``, ``n_relabelled`` and ``n_inserted``, and the repair ``cost``.

    Duplicate rows are removed; no other text is dropped. Turns with a null number sort last, and ties are broken
    by a content hash. Role matching ignores case and surrounding whitespace; null or unknown roles are inferred.
    Null text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    automaton = automaton or TurnAutomaton()
    turns = turns.selectExpr(
        "bigint(conv_id)",
        f"nvl(bigint(turn), {2**63 - 1}) AS turn",
        "xxhash64(nvl(string(role), ''), nvl(string(text), '')) AS tie_break",
        "nvl(string(role), '') AS role",
        "nvl(string(text), '') AS text",
    )
    conv_sizes = turns.groupBy("conv_id").agg(
        F.sum(_estimate_turn_bytes()).alias("weight")
    )
    long_ids = stage(conv_sizes.filter(col("weight") > part_bytes).select("conv_id"))
    if long_ids.isEmpty():
        parts = _group_short_conversations(turns)
    else:
        long_ids = broadcast_if_small(long_ids)
        long_parts = _split_long_conversations(
            join_null_safe(turns, long_ids, "conv_id", "left_semi"),
            automaton,
            part_bytes,
        )
        parts = _group_short_conversations(
            join_null_safe(turns, long_ids, "conv_id", "left_anti")
        ).unionByName(long_parts)
    render = partial(_render_parts, automaton=automaton, template=template)
    parts = parts.select("conv_id", "part", "first", "last", "turns")
    return map_to_tuples(parts, render, _RESULT_SCHEMA, _OUTPUT_BATCH_ROWS)


def _estimate_turn_bytes() -> Column:
    return (octet_length("text") + octet_length("role") + _BYTES_PER_TURN).cast(
        "bigint"
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct("turn", "tie_break", "role", "text"))).alias(
        "turns"
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group each conversation into a single part.

    ``first`` and ``last`` are a part's start and end states. A null ``last`` marks the end of the conversation.
    """
    conversations = (
        turns.repartition("conv_id").groupBy("conv_id").agg(_collect_sorted_turns())
    )
    return conversations.withColumns(
        {"part": lit(0), "first": lit(START_STATE), "last": lit(None).cast("string")}
    )


def _split_long_conversations(
    turns: DataFrame, automaton: TurnAutomaton, part_bytes: int
) -> DataFrame:
    turns = stage(turns.distinct())
    order_cols = ("turn", "tie_break")
    sized_turns = with_running_sums(
        Slicing.plan(turns, "conv_id", order_cols).assign(turns),
        "conv_id",
        order_cols,
        upto=_estimate_turn_bytes(),
    )
    part_key = struct(
        "conv_id",
        floor((col("upto") - _estimate_turn_bytes()) / part_bytes).alias("stretch"),
    ).alias("place")
    parts = stage(sized_turns.groupBy(part_key).agg(_collect_sorted_turns()))

    transition_costs = map_to_tuples(
        parts.select("place.*", "turns.role"),
        partial(_compute_transition_costs, automaton=automaton),
        "conv_id bigint, stretch bigint, costs array<array<double>>",
    )
    boundary_states = map_to_tuples(
        transition_costs.repartition("conv_id").sortWithinPartitions(
            "conv_id", "stretch"
        ),
        partial(_resolve_boundary_states, automaton=automaton),
        "place struct<conv_id: bigint, stretch: bigint>, part int, first string, last string",
    )
    return parts.join(boundary_states, "place").select(
        "place.conv_id", "part", "first", "last", "turns"
    )


def _resolve_role(name: str, automaton: TurnAutomaton) -> str | None:
    name = name.strip().lower()
    return next(
        (role for role in (name, ROLE_ALIASES.get(name)) if role in automaton.roles),
        None,
    )


def _compute_transition_costs(batches, automaton: TurnAutomaton) -> Iterator[tuple]:
    for conv_id, bucket, role_names in iter_rows(batches):
        input_roles = [_resolve_role(name, automaton) for name in role_names]
        yield conv_id, bucket, [
            automaton.costs_from(state, input_roles) for state in automaton.states
        ]


def _resolve_boundary_states(batches, automaton: TurnAutomaton) -> Iterator[tuple]:
    """Find each part's start and end states from the transition costs alone, without reading any text.

    Applies the same dynamic programming to a conversation's parts as the repair applies to a part's turns.
    """
    states = automaton.states
    for conv_id, cost_rows in groupby(iter_rows(batches), itemgetter(0)):
        min_costs = np.where(np.array(states) == START_STATE, 0, np.inf)
        backpointers = []
        for _, bucket, costs in cost_rows:
            path_costs = min_costs[:, None] + np.array(costs)
            min_costs = path_costs.min(axis=0)
            backpointers.append((bucket, bytes(path_costs.argmin(axis=0).tolist())))
        state_index = int(
            np.argmin(min_costs + [automaton.ending_cost(state) for state in states])
        )
        end_state = None
        for part in reversed(range(len(backpointers))):
            bucket, predecessors = backpointers[part]
            state_index = predecessors[state_index]
            yield (conv_id, bucket), part, states[state_index], end_state
            end_state = states[state_index]


def _render_parts(
    batches, automaton: TurnAutomaton, template: ChatTemplate
) -> Iterator[tuple]:
    for conv_id, part, start_state, end_state, turns in iter_rows(batches):
        input_roles = [_resolve_role(turn["role"], automaton) for turn in turns]
        steps = automaton.repair(input_roles, start_state, end_state)
        trailing_roles = () if end_state else automaton.endings[steps[-1].role]

        buffer = _PartBuffer(template, is_open=start_state != START_STATE)
        for step, turn in zip(steps, turns):
            if step.merged:
                buffer.write(template.between_merged)
            else:
                buffer.open(*step.inserted, step.role)
            buffer.write(
                template.escaped(turn["text"]), by_assistant=step.role == "assistant"
            )
        if not end_state:
            buffer.open(*trailing_roles)
            buffer.write(template.closing)

        repair_stats = (
            sum(step.merged for step in steps),
            sum(
                step.role != input_role for step, input_role in zip(steps, input_roles)
            ),
            sum(len(step.inserted) for step in steps) + len(trailing_roles),
            sum(step.cost for step in steps)
            + (0 if end_state else automaton.ending_cost(steps[-1].role)),
        )
        yield conv_id, part, "".join(
            buffer.pieces
        ), buffer.roles, buffer.assistant_spans, len(turns), *repair_stats


class _PartBuffer:
    """Accumulates the rendered text of one part."""

    def __init__(self, template: ChatTemplate, is_open: bool) -> None:
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.assistant_spans: list[tuple[int, int]] = []
        self._template = template
        self._is_open = is_open
        self._length = 0

    def open(self, *roles: str) -> None:
        """Start a message for each role in order, closing any open message first."""
        for role in roles:
            self.write(
                (self._template.closing if self._is_open else "")
                + self._template.opening.format(role=role)
            )
            self.roles.append(role)
            self._is_open = True

    def write(self, text: str, by_assistant: bool = False) -> None:
        if by_assistant and text:
            self.assistant_spans.append((self._length, self._length + len(text)))
        self.pieces.append(text)
        self._length += len(text)
