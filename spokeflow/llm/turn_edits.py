"""Cheapest edits that put a conversation's turns in order, by tables over blocks of turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  The cost of repairing the rest of a conversation depends
only on what stands before it, so it is a short vector.  Vectors that are reduced by
their smallest entry are few, which allows a table (Four Russians) that takes every
vector over every block of turns in one step.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import numpy as np

BLOCK = 4
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
# What the turns kept so far end with: nothing, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
# The turn that can be inserted or that a turn can be changed to after each of these.
FOLLOWING = (USER, USER, ASSISTANT, USER)

# Turns as symbols: 0 must be deleted, others are 1 + 2 * role + truncated, where role
# is the place of the role's initial in ROLES, or 3.
ROLES = "sua"
SYMBOLS = 9
MUST_DELETE = 0


def symbol(role: str, deleted: bool, truncated: bool) -> int:
    """The symbol of a turn."""
    place = ROLES.find(role[:1]) if role else -1
    return MUST_DELETE if deleted else 1 + 2 * (place if place >= 0 else 3) + truncated


def _kept(state: int, turn: int) -> int | None:
    """What stands after the turn is kept, or None if it is out of place."""
    role = (turn - 1) // 2
    if role == 0:
        return SYSTEM if state == NOTHING else None
    return role + 1 if role < 3 and FOLLOWING[state] == role + 1 else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Lower each cost by inserting turns first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0 if state in COMPLETE else 99 for state in range(4)])


def _options(turn: int, state: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) of the edits that use up the turn."""
    options = [(DELETE + after[state], "D", state)]
    if turn != MUST_DELETE:
        extra = TRUNCATED * ((turn - 1) % 2)
        kept = _kept(state, turn)
        if kept is not None:
            options.append((extra + after[kept], "K", kept))
        options.append((REROLE + extra + after[FOLLOWING[state]], "R", FOLLOWING[state]))
    return options


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end before a turn, from those after it."""
    return _with_inserts([min(_options(turn, state, after))[0] for state in range(4)])


class EditTables:
    """Reduced cost vectors and their transitions over blocks of up to ``BLOCK`` turns."""

    def __init__(self) -> None:
        self.vectors = [END]
        known, steps, offsets = {END: 0}, [], []
        for vector in self.vectors:
            costs = [_before(turn, vector) for turn in range(SYMBOLS)]
            for cost in costs:
                reduced = tuple(x - min(cost) for x in cost)
                if reduced not in known:
                    known[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
            steps.append([known[tuple(x - min(cost) for x in cost)] for cost in costs])
            offsets.append([min(cost) for cost in costs])
        step, offset = np.array(steps), np.array(offsets)
        # Per block length: vector before the block and cost to add, by vector after it and block.
        self.before, self.added = [np.arange(len(step))[:, None]], [np.zeros((len(step), 1), dtype=np.int64)]
        for _ in range(BLOCK):
            rest, cost = self.before[-1], self.added[-1]
            flat = lambda table: table.transpose(0, 2, 1).reshape(len(step), -1)
            self.before.append(flat(step[rest]))
            self.added.append(flat(cost[:, :, None] + offset[rest]))
        self.code = {bytes(block): at for size in range(BLOCK + 1) for at, block in enumerate(product(range(SYMBOLS), repeat=size))}
        self.trace_block = lru_cache(maxsize=200_000)(self._trace_block)

    def blocks(self, turns: bytes) -> list[bytes]:
        """The turns in blocks; only the first may be short."""
        first = len(turns) % BLOCK
        return [block for block in (turns[:first], *(turns[at : at + BLOCK] for at in range(first, len(turns), BLOCK))) if block]

    def over(self, turns: bytes) -> tuple[np.ndarray, np.ndarray]:
        """For every vector after the turns: the vector before them and the cost to add."""
        vector, cost = np.arange(len(self.vectors)), np.zeros(len(self.vectors), dtype=np.int64)
        for block in reversed(self.blocks(turns)):
            code = self.code[block]
            vector, cost = self.before[len(block)][vector, code], cost + self.added[len(block)][vector, code]
        return vector, cost

    def _trace_block(self, block: bytes, vector: int, state: int) -> tuple[str, tuple[int, ...], int]:
        """Cheapest edits of a block before ``vector``, the states they lead to, and the last state.

        The block's own vectors are worked out backward, so that of equally cheap
        edits the first in ASCII order can be taken at each turn.
        """
        costs = [self.vectors[vector]]
        for turn in reversed(block):
            costs.append(_before(turn, costs[-1]))
        costs.reverse()
        edits, states = "", []
        for at, turn in enumerate(block):
            while True:
                inserted = (INSERT + costs[at][FOLLOWING[state]], "I", FOLLOWING[state])
                choices = [*_options(turn, state, costs[at + 1]), inserted]
                _, edit, state = min((choice for choice in choices if choice[0] == costs[at][state]), key=lambda choice: choice[1])
                edits += edit
                states.append(state)
                if edit != "I":
                    break
        return edits, tuple(states), state

    def trace(self, turns: bytes, vector: int, state: int) -> tuple[str, list[int], int]:
        """Cheapest edits of turns that stand after ``state`` and before ``vector``."""
        blocks, ends = self.blocks(turns), []
        for block in reversed(blocks):
            ends.append(vector)
            vector = int(self.before[len(block)][vector, self.code[block]])
        edits, states = [], []
        for block, end in zip(blocks, reversed(ends)):
            part, passed, state = self.trace_block(block, end, state)
            edits.append(part)
            states += passed
        return "".join(edits), states, state


@lru_cache(maxsize=1)
def edit_tables() -> EditTables:
    """The tables, built once in each Python process."""
    return EditTables()
