"""A state machine of valid role transitions in a conversation, with minimum-cost repair of invalid turn sequences."""

import math
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START = "start"
# Maps each state to the roles that may follow it.
ALTERNATING_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}

# costs[a][b] is the minimum cost for a sequence of turns to take the conversation from state a to state b.
CostMatrix = Sequence[Sequence[float]]


class TurnEdit(NamedTuple):
    """The edit applied to one turn when repairing a conversation."""

    cost: float
    role: str
    relabelled: bool = False
    merged: bool = False
    inserted: tuple[str, ...] = ()


@dataclass(frozen=True)
class TurnAutomaton:
    """A state machine that tracks the last turn's role. States are indexed in ``successors`` order, ``START`` first.

    A turn can be merged into the previous turn, relabelled with another role, or have empty turns inserted before it.
    Replacing a null or unknown role counts as relabelling, but costs ``assign_cost``.
    """

    successors: Mapping[str, Sequence[str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)
    merge_cost: float = 1
    insert_cost: float = 2
    relabel_cost: float = 3
    assign_cost: float = 1

    @cached_property
    def states(self) -> list[str]:
        return [START, *(role for role in self.successors if role != START)]

    @cached_property
    def _edits(self) -> dict[str | None, list[list[TurnEdit]]]:
        return {
            role: [
                [self._edit(role, source, target) for target in self.states]
                for source in self.states
            ]
            for role in [None, *self.states[1:]]
        }

    @cached_property
    def _costs(self) -> dict[str | None, CostMatrix]:
        return {
            role: [[edit.cost for edit in row] for row in edits]
            for role, edits in self._edits.items()
        }

    def _route(self, state: str, targets: Sequence[str]) -> tuple[str, ...] | None:
        """Return the shortest non-empty path of roles from ``state`` to any target, or None if there is none."""
        queue, visited = deque([(state,)]), set()
        while queue:
            path = queue.popleft()
            for role in self.successors[path[-1]]:
                if role in targets:
                    return (*path[1:], role)
                if role not in visited:
                    visited.add(role)
                    queue.append((*path, role))
        return None

    def _edit(self, role: str | None, source: str, target: str) -> TurnEdit:
        relabelled = role != target
        cost = relabelled * (self.relabel_cost if role else self.assign_cost)
        candidates = [TurnEdit(math.inf, target)]
        if path := self._route(source, [target]):
            candidates.append(
                TurnEdit(
                    cost + self.insert_cost * (len(path) - 1),
                    target,
                    relabelled,
                    inserted=path[:-1],
                )
            )
        if source == target != START:
            candidates.append(
                TurnEdit(cost + self.merge_cost, target, relabelled, merged=True)
            )
        return min(candidates)

    def closing(self, state: int) -> tuple[float, tuple[str, ...]]:
        """Return the cost and roles of the empty turns needed to reach a final state from ``state``."""
        role = self.states[state]
        path = () if role in self.final_roles else self._route(role, self.final_roles)
        return (math.inf, ()) if path is None else (self.insert_cost * len(path), path)

    def _steps(self, roles: Sequence[str | None]) -> list[CostMatrix]:
        return [self._costs.get(role, self._costs[None]) for role in roles]

    def _least_costs(
        self, steps: Sequence[CostMatrix], entry_state: int
    ) -> list[list[float]]:
        """Return the minimum cost of reaching each state, before the first step and after every step."""
        states = range(len(self.states))
        min_costs = [[0 if state == entry_state else math.inf for state in states]]
        for step in steps:
            min_costs.append(
                [
                    min(cost + row[target] for cost, row in zip(min_costs[-1], step))
                    for target in states
                ]
            )
        return min_costs

    def summary(self, roles: Sequence[str | None]) -> CostMatrix:
        """Reduce a chunk of turns to one cost matrix, so that chunks can be solved independently and then chained."""
        steps = self._steps(roles)
        return [
            self._least_costs(steps, entry_state)[-1]
            for entry_state in range(len(self.states))
        ]

    def cheapest_states(
        self,
        steps: Sequence[CostMatrix],
        entry_state: int = 0,
        exit_state: int | None = None,
    ) -> list[int]:
        """Return the Viterbi path, including both endpoints. Without ``exit_state``, the path ends the conversation."""
        states = range(len(self.states))
        min_costs = self._least_costs(steps, entry_state)
        if exit_state is None:
            exit_state = min(
                states, key=lambda state: min_costs[-1][state] + self.closing(state)[0]
            )
        path = [exit_state]
        for step, costs in zip(reversed(steps), reversed(min_costs[:-1])):
            path.append(
                min(states, key=lambda source: costs[source] + step[source][path[-1]])
            )
        return path[::-1]

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: int = 0,
        exit_state: int | None = None,
    ) -> list[TurnEdit]:
        """Return one edit per turn, minimising the total cost."""
        path = self.cheapest_states(self._steps(roles), entry_state, exit_state)
        return [
            self._edits.get(role, self._edits[None])[a][b]
            for role, a, b in zip(roles, path, path[1:])
        ]
