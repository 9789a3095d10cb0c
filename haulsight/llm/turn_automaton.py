"""Validate the role order of chat turns and find the minimum-cost repair for an invalid sequence.

The automaton's state is the role of the last message. Each input turn is either *merged* into that message or
starts a new one, preceded by any *empty* messages needed to reach its role. A turn that is assigned a different
role is *relabelled*. Dynamic programming over turns and states finds the minimum-cost repair.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START_STATE = "start"

# Valid next roles for each state: an optional system prompt, then alternating user and assistant messages,
# with tool results between assistant messages.
CHAT_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}


@dataclass(frozen=True)
class RepairCosts:
    """Edit costs. The defaults merge two consecutive turns with the same role, but relabel the middle of three."""

    merge: int = 2
    insert: int = 3
    relabel: int = 3
    # Cost of assigning a role to a turn whose role is missing or unknown.
    label: int = 1


class TurnRepair(NamedTuple):
    """The repair for one turn: its cost, the roles inserted before it, its final role, and whether it is merged."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool


class TurnAutomaton:
    def __init__(
        self,
        order: Mapping[str, Sequence[str]] = CHAT_TRANSITIONS,
        final_role: str = "assistant",
        costs: RepairCosts = RepairCosts(),
    ) -> None:
        self.states = tuple(order)
        self.roles = tuple(state for state in order if state != START_STATE)
        self._costs = costs
        self._routes = {state: _find_shortest_paths(order, state) for state in order}
        # For each state, the roles of the empty messages needed to reach a valid ending.
        self.endings = {
            state: () if state == final_role else self._routes[state][final_role]
            for state in order
        }
        self._steps = {
            observed: {
                role: [self._cheapest(observed, state, role) for state in self.states]
                for role in self.roles
            }
            for observed in (*self.roles, None)
        }

    def ending_cost(self, state: str) -> int:
        return self._costs.insert * len(self.endings[state])

    def costs_from(
        self, state: str, observed_roles: Sequence[str | None]
    ) -> list[float]:
        """Return the minimum cost of consuming the turns from ``state`` to each of ``states``; inf if unreachable."""
        return self._forward(state, observed_roles)[0]

    def repair(
        self,
        observed_roles: Sequence[str | None],
        state: str = START_STATE,
        end_state: str | None = None,
    ) -> list[TurnRepair]:
        """Return the minimum-cost repair steps from ``state`` to ``end_state``, or to a valid ending by default.

        A role of None is unknown. Ties are broken by role position in ``order``, from the last turn backwards.
        """
        totals, backpointers = self._forward(state, observed_roles)
        if end_state is None:
            end_state = min(
                self.states,
                key=lambda end: totals[self.states.index(end)] + self.ending_cost(end),
            )
        steps = []
        for observed, predecessors in zip(
            reversed(observed_roles), reversed(backpointers)
        ):
            steps.append(self._steps[observed][end_state][predecessors[end_state]])
            end_state = self.states[predecessors[end_state]]
        return steps[::-1]

    def _forward(
        self, start_state: str, observed_roles: Sequence[str | None]
    ) -> tuple[list[float], list[dict[str, int]]]:
        totals = [0 if state == start_state else math.inf for state in self.states]
        backpointers = []
        for observed in observed_roles:
            best = {
                role: min(
                    (total + step.cost, index)
                    for index, (total, step) in enumerate(zip(totals, steps))
                )
                for role, steps in self._steps[observed].items()
            }
            totals = [
                best[state][0] if state in best else math.inf for state in self.states
            ]
            backpointers.append({role: index for role, (_, index) in best.items()})
        return totals, backpointers

    def _cheapest(self, observed: str | None, state: str, role: str) -> TurnRepair:
        label_cost = (
            0
            if observed == role
            else self._costs.label if observed is None else self._costs.relabel
        )
        path = self._routes[state].get(role)
        append_step = TurnRepair(math.inf, (), role, False)
        if path:
            append_step = TurnRepair(
                label_cost + self._costs.insert * (len(path) - 1),
                path[:-1],
                role,
                False,
            )
        merge_step = TurnRepair(label_cost + self._costs.merge, (), role, True)
        return (
            merge_step
            if state == role and merge_step.cost <= append_step.cost
            else append_step
        )


def _find_shortest_paths(
    order: Mapping[str, Sequence[str]], state: str
) -> dict[str, tuple[str, ...]]:
    """Map each role reachable from ``state`` to the shortest role sequence ending in it (breadth-first search)."""
    paths: dict[str, tuple[str, ...]] = {}
    frontier = [(role,) for role in order[state]]
    for path in frontier:
        if path[-1] not in paths:
            paths[path[-1]] = path
            frontier += [(*path, role) for role in order[path[-1]]]
    return paths
