"""Cheapest way to turn a run of turns into a well-formed conversation.

A conversation is well-formed if it is empty, or has a system turn or none and
then user and assistant turns in alternation, an assistant's being the last.

The search walks a lattice of nodes (turns read, who spoke last). Each edit is
one step: Keep a turn, Rerole it to the one speaker allowed there, Delete it, or
Insert an empty turn of that speaker before it. One letter leads from a node to
one other node, so the letters of a path, its audit, describe it fully.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
SPOKEN = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
          ("a", USER): ASSISTANT}
REROLE, DELETE, INSERT, COMPLETE = 3, 4, 3, 3

# What it takes to end a conversation after each state: inserted turns only.
CLOSING = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}


class Turn(NamedTuple):
    initial: str  # of the role
    useless: bool  # must be deleted
    truncated: bool  # costs COMPLETE if it stays


def allowed(state: int) -> int:
    """The speaker that an inserted or reroled turn gets after ``state``."""
    return ASSISTANT if state == USER else USER


def steps(turns: list[Turn], row: int, state: int):
    """Edits at a node before the end: letter, next row, next state, cost."""
    turn = turns[row]
    yield "I", row, allowed(state), INSERT
    yield "D", row + 1, state, DELETE
    if not turn.useless:
        more = COMPLETE if turn.truncated else 0
        yield "R", row + 1, allowed(state), REROLE + more
        if (turn.initial, state) in SPOKEN:
            yield "K", row + 1, SPOKEN[turn.initial, state], more


def steps_into(turns: list[Turn], row: int, state: int):
    """Edits that lead to a node: letter, row and state before it, cost."""
    for before in (row - 1, row):
        if 0 <= before < len(turns):
            for last in STATES:
                for letter, to_row, to_state, cost in steps(turns, before, last):
                    if (to_row, to_state) == (row, state):
                        yield letter, before, last, cost


def cheapest(turns: list[Turn], entry: int, ends: dict[int, tuple[int, str]]):
    """(cost, audit, exit) from ``entry`` over all turns, least audit among the cheapest.

    ``ends`` gives the cost and audit of what follows each exit state; both are
    included. None if no exit can be reached. Two searches start at both ends.
    They go on until no path as cheap as the best one can be missing, and then
    the joined audits of all their meeting points are compared. Nodes of equal
    cost are taken in reading order (backwards: reversed), as keeping a turn is
    free; a node's audit is final when it is taken.
    """
    ahead, behind = {(0, entry): (0, "")}, {}
    to_read, to_trace = [(0, 0, entry)], []
    for state, (cost, audit) in ends.items():
        behind[len(turns), state] = (cost, audit, state)
        heappush(to_trace, (cost, -len(turns), state))
    best = min((behind[node][0] for node in ahead if node in behind), default=None)

    def met(node, total):
        return total if best is None or total < best else best

    done: set[tuple] = set()
    while to_read and to_trace and (best is None or to_read[0][0] + to_trace[0][0] <= best):
        if to_read[0][0] <= to_trace[0][0]:
            _, row, state = heappop(to_read)
            if row == len(turns) or ("read", row, state) in done:
                continue
            done.add(("read", row, state))
            cost, audit = ahead[row, state]
            for letter, to_row, to_state, more in steps(turns, row, state):
                node, label = (to_row, to_state), (cost + more, audit + letter)
                if node not in ahead or label < ahead[node]:
                    ahead[node] = label
                    heappush(to_read, (label[0], to_row, to_state))
                    if node in behind:
                        best = met(node, label[0] + behind[node][0])
        else:
            _, row, state = heappop(to_trace)
            row = -row
            if ("trace", row, state) in done:
                continue
            done.add(("trace", row, state))
            cost, audit, leave = behind[row, state]
            for letter, from_row, from_state, more in steps_into(turns, row, state):
                node, label = (from_row, from_state), (cost + more, letter + audit, leave)
                if node not in behind or label < behind[node]:
                    behind[node] = label
                    heappush(to_trace, (label[0], -from_row, from_state))
                    if node in ahead:
                        best = met(node, label[0] + ahead[node][0])
    return min(((best, ahead[node][1] + behind[node][1], behind[node][2]) for node in ahead.keys() & behind.keys()
                if ahead[node][0] + behind[node][0] == best), default=None)


def new_roles(turns: list[Turn], entry: int, audit: str) -> str:
    """For each edit of an audit, u or a if it sets the role so, else a hyphen."""
    row, state, roles = 0, entry, []
    for letter in audit:
        if letter in "IR":
            state = allowed(state)
            roles.append("a" if state == ASSISTANT else "u")
        else:
            state = SPOKEN[turns[row].initial, state] if letter == "K" else state
            roles.append("-")
        row += letter != "I"
    return "".join(roles)
