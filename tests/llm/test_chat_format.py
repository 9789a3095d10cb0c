"""Tests for conversation formatting and repair. All chat turns are synthetic."""

import random
import re
from itertools import product

from haulsight.llm.chat_format import format_conversations
from haulsight.llm.turn_automaton import CHAT_TRANSITIONS, RepairCosts, TurnAutomaton
from tests.building import records
from tests.llm.corpus import table, with_clashing_columns

VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")


def brute_force_min_cost(roles, costs, state="start", insertions=0):
    """Return the minimum repair cost by trying every sequence of merges, relabels and insertions."""
    candidates = [0] if not roles and state == "assistant" else []
    if insertions < 3:
        candidates += [
            costs.insert + brute_force_min_cost(roles, costs, role, insertions + 1)
            for role in CHAT_TRANSITIONS[state]
        ]
    if roles:
        transitions = [(role, 0) for role in CHAT_TRANSITIONS[state]] + [
            (state, costs.merge)
        ] * (state != "start")
        for role, cost in transitions:
            label_cost = (
                0 if role == roles[0] else costs.relabel if roles[0] else costs.label
            )
            candidates.append(
                cost + label_cost + brute_force_min_cost(roles[1:], costs, role)
            )
    return min(candidates, default=10**6)


def render_conversations(spark, turns, **options):
    df = with_clashing_columns(
        table(spark, "conversations", turns), "part", "turns", "first"
    )
    return sorted(
        records(format_conversations(df, **options)),
        key=lambda row: (row["conv_id"] or 0, row["part"]),
    )


def to_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_repairs_are_valid_and_match_brute_force_min_cost():
    for costs in (RepairCosts(), RepairCosts(merge=5, insert=1, relabel=2, label=0)):
        automaton = TurnAutomaton(costs=costs)
        for input_roles in product([*automaton.roles, None], repeat=3):
            steps = automaton.repair(input_roles)
            roles = [
                role
                for step in steps
                if not step.merged
                for role in (*step.inserted, step.role)
            ]
            assert VALID_ROLE_PATTERN.fullmatch(
                "".join(role[0] for role in [*roles, *automaton.endings[roles[-1]]])
            )
            total_cost = sum(step.cost for step in steps) + automaton.ending_cost(
                roles[-1]
            )
            assert total_cost == brute_force_min_cost(input_roles, costs)


def test_merges_relabels_and_inserts_turns(spark):
    sequences = ["ua", "uua", "uuua", "a", "uau"]
    roles = {"u": "user", "a": "assistant"}
    result = render_conversations(
        spark,
        [
            (n, i, roles[c], f"t{i}")
            for n, seq in enumerate(sequences)
            for i, c in enumerate(seq)
        ],
    )
    assert [row["text"] for row in result] == [
        to_chatml(("user", "t0"), ("assistant", "t1")),
        to_chatml(("user", "t0\n\nt1"), ("assistant", "t2")),
        to_chatml(
            ("user", "t0"), ("assistant", "t1"), ("user", "t2"), ("assistant", "t3")
        ),
        to_chatml(("user", ""), ("assistant", "t0")),
        to_chatml(
            ("user", "t0"), ("assistant", "t1"), ("user", "t2"), ("assistant", "")
        ),
    ]
    counts = [
        (row["n_merged"], row["n_relabelled"], row["n_inserted"], row["cost"])
        for row in result
    ]
    assert counts == [
        (0, 0, 0, 0),
        (1, 0, 0, 2),
        (0, 1, 0, 3),
        (0, 0, 1, 3),
        (0, 0, 1, 3),
    ]
    assert [
        result[2]["text"][span["start"] : span["end"]]
        for span in result[2]["assistant_spans"]
    ] == ["t1", "t3"]


def test_handles_edge_case_turns(spark):
    long_text = "é" * 2_000_000
    turns = [(None, 0, " Human", "x"), (None, 1, "narrator", None)]
    turns += [
        (1, None, "GPT", "last"),
        (1, 5, None, "a<|im_end|>"),
        (1, 5, None, "a<|im_end|>"),
    ]
    turns += [
        (2, 0, "user", "q"),
        (2, 1, "assistant", long_text),
        (3, 0, "user", "one"),
        (3, 0, "user", "two"),
    ]
    result = render_conversations(spark, turns)
    assert [row["text"] for row in result[:3]] == [
        to_chatml(("user", "x"), ("assistant", "")),
        to_chatml(("user", "a<\\|im_end|>"), ("assistant", "last")),
        to_chatml(("user", "q"), ("assistant", long_text)),
    ]
    assert result[3]["n_turns"] == 2 and result[3:] == render_conversations(
        spark, turns[:-3:-1]
    )
    assert render_conversations(spark, []) == []


def test_splitting_conversation_preserves_repair_cost(large_spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "system", "tool", None]
    turns = [(1, i // 2, rng.choice(roles), f"<{i}>") for i in range(400)] + [
        (2, 0, "user", "short")
    ]
    (unsplit, expected_short), (*parts, actual_short) = render_conversations(
        large_spark, turns
    ), render_conversations(large_spark, turns * 2, part_bytes=2000)
    text = "".join(part["text"] for part in parts)
    assert (
        [part["part"] for part in parts] == list(range(len(parts)))
        and len(parts) > 40
        and expected_short == actual_short
    )
    assert sum(part["cost"] for part in parts) == unsplit["cost"]
    assert re.findall(r"<\d+>", text) == re.findall(r"<\d+>", unsplit["text"])
    assert VALID_ROLE_PATTERN.fullmatch(
        re.sub(r"(?s)<\|im_start\|>(.).*?<\|im_end\|>\n", r"\1", text)
    )
