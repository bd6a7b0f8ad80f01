"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

A conversation is encoded as a string with one symbol per row. A backward dynamic programming pass computes, at
each position, a cost-to-go vector: the minimum remaining cost from each state. Only every sqrt(n)-th vector is
checkpointed; the forward pass recomputes one block at a time and picks the lexicographically smallest optimal move.

No move's edit string is a prefix of another's, so the smallest move at each row gives the smallest edit string overall.
Vectors are normalized to a minimum of 0, which leaves few enough distinct vectors to memoize every step.
"""

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# A row's symbol is the first letter of its role (s, u or a; o for any other), uppercased if its text is truncated.
MUST_GO, END = "x", "$"

CostVector = tuple[float, ...]
ZERO_COSTS: CostVector = (0.0,) * len(STATES)


class EditCosts(NamedTuple):
    """Positive integer edit costs. Keeping a row is free; ``truncated`` is the penalty for retaining a truncated row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Move(NamedTuple):
    """Up to two Inserts, then a Delete, Keep or Rerole of one row. ``roles`` holds each edit's new role, if any."""

    edits: str
    cost: int
    state: int
    roles: tuple[str | None, ...]


def _candidate_moves(
    symbol: str, state: int, costs: EditCosts, max_inserts: int = 2
) -> Iterator[Move]:
    expected_role, next_state = (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )
    if symbol != END:
        yield Move("D", costs.delete, state, (None,))
    elif state in (START, AFTER_ASSISTANT):
        yield Move("", 0, state, ())
    if symbol not in (END, MUST_GO):
        penalty = costs.truncated * symbol.isupper()
        yield Move("R", penalty + costs.rerole, next_state, (expected_role,))
        if symbol.lower() == expected_role[0]:
            yield Move("K", penalty, next_state, (None,))
        if symbol.lower() == "s" and state == START:
            yield Move("K", penalty, AFTER_SYSTEM, (None,))
    for move in (
        _candidate_moves(symbol, next_state, costs, max_inserts - 1)
        if max_inserts
        else ()
    ):
        yield Move(
            "I" + move.edits,
            costs.insert + move.cost,
            move.state,
            (expected_role, *move.roles),
        )


@cache
def _backward_step(
    symbol: str, ahead: CostVector, costs: EditCosts
) -> tuple[CostVector, float, list[Move]]:
    """Return the cost vector before a row, its normalization offset, and the smallest optimal move from each state."""
    candidates = (
        (
            (move.cost + ahead[move.state], move)
            for move in _candidate_moves(symbol, state, costs)
        )
        for state in STATES
    )
    totals, moves = zip(*map(min, candidates))
    return tuple(total - min(totals) for total in totals), min(totals), list(moves)


def _backward_pass(
    symbols: str, ahead: CostVector, costs: EditCosts
) -> tuple[CostVector, float]:
    """Return the cost vector before ``symbols`` and its total normalization offset."""
    total_offset = 0.0
    for symbol in reversed(symbols):
        ahead, offset, _ = _backward_step(symbol, ahead, costs)
        total_offset += offset
    return ahead, total_offset


def find_min_cost_moves(
    symbols: str, state: int, ahead: CostVector, costs: EditCosts
) -> Iterator[Move]:
    """Yield one optimal move per symbol, starting in ``state``. ``ahead`` is the cost-to-go after the last symbol."""
    block_size = math.isqrt(len(symbols)) + 1
    block_starts = range(0, len(symbols), block_size)
    checkpoints = [ahead]
    for start in reversed(block_starts[1:]):
        checkpoints.append(
            _backward_pass(symbols[start : start + block_size], checkpoints[-1], costs)[
                0
            ]
        )
    for start in block_starts:
        ahead, optimal_moves = checkpoints.pop(), []
        for symbol in reversed(symbols[start : start + block_size]):
            ahead, _, moves = _backward_step(symbol, ahead, costs)
            optimal_moves.append(moves)
        for moves in reversed(optimal_moves):
            yield moves[state]
            state = moves[state].state


def transition_cost_matrix(symbols: str, costs: EditCosts) -> list[list[float]]:
    """Return the minimum cost of consuming ``symbols``, indexed as ``[end_state][start_state]``."""
    end_vectors = (
        tuple(0.0 if state == end_state else math.inf for state in STATES)
        for end_state in STATES
    )
    results = (_backward_pass(symbols, ahead, costs) for ahead in end_vectors)
    return [[cost + offset for cost in vector] for vector, offset in results]


def terminal_costs(costs: EditCosts) -> CostVector:
    """Return the cost-to-go vector after the last row of a conversation."""
    return _backward_pass(END, ZERO_COSTS, costs)[0]
