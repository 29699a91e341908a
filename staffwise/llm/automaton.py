"""Regular expressions compiled to one minimal deterministic automaton over bytes.

Every rule becomes a fragment of one nondeterministic automaton; subset
construction makes it deterministic, partition refinement minimises it, and
the result is a plain transition array. ``StartScanner`` runs the automaton of
the *reversed* rules from the end of a text to its beginning, so one pass over
the bytes marks every position where any rule can begin to match.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np

IGNORE_CASE = sre_parser.SRE_FLAG_IGNORECASE


class _Nfa:
    """Thompson fragments: ``empty[s]`` lists free moves, ``moves[s]`` one (byte set, target)."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.empty: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def add(self, items: Iterable, start: int, flags: int = 0) -> int:
        """Append a parsed sequence after ``start``; returns its end state."""
        items = list(items)
        for op, arg in reversed(items) if self.backwards else items:
            start = self._one(op, arg, start, flags)
        return start

    def _one(self, op, arg, start: int, flags: int) -> int:
        if op is sre.SUBPATTERN:
            return self.add(arg[3], start, (flags | arg[1]) & ~arg[2])
        if op is sre.BRANCH:
            end = self.state()
            for choice in arg[1]:
                first = self.state()
                self.empty[start].append(first)
                self.empty[self.add(choice, first, flags)].append(end)
            return end
        if op is sre.MAX_REPEAT:
            least, most, body = arg
            for _ in range(least):
                start = self.add(body, start, flags)
            if most is sre.MAXREPEAT:
                loop, end = self.state(), self.state()
                self.empty[start].append(loop)
                self.empty[self.add(body, loop, flags)].append(loop)
                self.empty[loop].append(end)
                return end
            end = self.state()
            for _ in range(most - least):
                self.empty[start].append(end)
                start = self.add(body, start, flags)
            self.empty[start].append(end)
            return end
        end = self.state()
        self.moves[start] = (_byte_set(op, arg, flags), end)
        return end

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(states)
        while todo:
            s = todo.pop()
            if s not in seen:
                seen.add(s)
                todo.extend(self.empty[s])
        return frozenset(seen)


def _byte_set(op, arg, flags: int) -> frozenset[int]:
    """The bytes one parsed item accepts. Rules hold ASCII characters only."""
    if op is sre.LITERAL:
        found = {arg}
    elif op is sre.IN:
        if arg[0][0] is sre.NEGATE:
            raise ValueError("negated classes are not supported: list the accepted characters")
        found = set()
        for kind, value in arg:
            if kind is sre.LITERAL:
                found.add(value)
            elif kind is sre.RANGE:
                found.update(range(value[0], value[1] + 1))
            else:
                raise ValueError(f"unsupported class item {kind}")
    else:
        raise ValueError(f"unsupported pattern item {op}")
    if max(found) > 127:
        raise ValueError("rules may hold ASCII characters only")
    if flags & IGNORE_CASE:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state; ``accepts[state]`` has bit r set if rule r accepts.

    State 0 is where a scan begins. Accepting states come last, from
    ``first_accepting`` on, so one comparison finds them.
    """

    table: np.ndarray
    accepts: np.ndarray
    first_accepting: int
    start: int


def compile_rules(patterns: list[str], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One minimal automaton for all ``patterns``.

    ``backwards`` compiles the reversed patterns; with ``anywhere`` a match may
    begin at every byte, not only at the first.
    """
    nfa = _Nfa(backwards)
    starts, ends = [], {}
    for rule, pattern in enumerate(patterns):
        first = nfa.state()
        starts.append(first)
        ends[nfa.add(sre_parser.parse(pattern), first)] = rule

    # Bytes that no rule tells apart share a column.
    used = [m[0] for m in nfa.moves if m]
    signature = [tuple(b in s for s in set(used)) for b in range(256)]
    column_of = {s: k for k, s in enumerate(dict.fromkeys(signature))}
    columns = np.array([column_of[s] for s in signature])
    sample = {column_of[s]: b for b, s in reversed(list(enumerate(signature)))}

    begin = nfa.closure(starts)
    numbers, todo, rows = {begin: 0}, [begin], []
    while todo:
        here = todo.pop(0)
        moves = [nfa.moves[s] for s in here if nfa.moves[s]]
        row = []
        for k in range(len(column_of)):
            reached = nfa.closure(target for accepted, target in moves if sample[k] in accepted)
            if anywhere:
                reached |= begin
            if reached not in numbers:
                numbers[reached] = len(numbers)
                todo.append(reached)
            row.append(numbers[reached])
        rows.append(row)
    moves = np.array(rows)
    accepts = np.array([sum(1 << ends[s] for s in states if s in ends) for states in numbers])
    moves, accepts, start = _minimise(moves, accepts)
    return Automaton(moves[:, columns].astype(np.int32), accepts, int(np.searchsorted(accepts > 0, True)), start)


def _minimise(moves: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge states that no text tells apart; accepting ones get the highest numbers."""
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    members = np.unique(group, return_index=True)[1]
    order = np.argsort(accepts[members] > 0, kind="stable")
    place = np.empty(len(order), dtype=int)
    place[order] = np.arange(len(order))
    members = members[order]
    return place[group[moves[members]]], accepts[members], int(place[group[0]])


class StartScanner:
    """Marks where rules can begin to match, in one backward pass over the bytes."""

    def __init__(self, automaton: Automaton):
        # Rows lie one after another in a flat list; a state is held as its row's offset.
        offsets = [256 * s for s in range(len(automaton.table))]
        self.table = [offsets[s] for s in automaton.table.ravel().tolist()]
        self.accepts = automaton.accepts.tolist()
        self.first = 256 * automaton.first_accepting
        self.start = 256 * automaton.start

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """(position, bits of the rules that can begin there), in text order."""
        table, first, state, found = self.table, self.first, self.start, []
        for i, byte in zip(range(len(data) - 1, -1, -1), reversed(data)):
            state = table[state + byte]
            if state >= first:
                found.append((i, self.accepts[state >> 8]))
        found.reverse()
        return found


class Matcher:
    """The longest match of one pattern at a given position."""

    def __init__(self, automaton: Automaton):
        self.rows = automaton.table.tolist()
        self.first = automaton.first_accepting
        self.start = automaton.start
        dead = (automaton.table == np.arange(len(automaton.table))[:, None]).all(axis=1) & (automaton.accepts == 0)
        self.dead = int(np.flatnonzero(dead)[0]) if dead.any() else -1

    def end(self, data: bytes, at: int) -> int:
        """End of the longest match that begins at ``at``; -1 if there is none."""
        state, last = self.start, at if self.start >= self.first else -1
        for i in range(at, len(data)):
            state = self.rows[state][data[i]]
            if state == self.dead:
                break
            if state >= self.first:
                last = i + 1
        return last
