"""One deterministic automaton for many regular expressions, run over whole blocks of bytes.

Patterns are compiled by subset construction and minimised into one transition array. The
automaton looks for matches that begin anywhere, so a single pass over the bytes tells at
each of them which patterns have just matched.

Supported are literals, escapes (``\\xHH`` and punctuation), sets, groups, ``|``, ``?``, ``*``,
``+`` and ``{n}``, over ASCII.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 4096


class _Nfa:
    """States with byte-set edges and empty edges, built while a pattern is read."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, start: int) -> int:
        """Add a pattern that begins in start; returns the state in which it has matched."""
        at, end = self._either(pattern, 0, start)
        if at != len(pattern):
            raise ValueError(f"unexpected {pattern[at]!r} at {at} of {pattern!r}")
        return end

    def _either(self, pattern: str, at: int, start: int) -> tuple[int, int]:
        end = self.state()
        while True:
            at, last = self._sequence(pattern, at, start)
            self.empty[last].append(end)
            if pattern[at:at + 1] != "|":
                return at, end
            at += 1

    def _sequence(self, pattern: str, at: int, state: int) -> tuple[int, int]:
        while at < len(pattern) and pattern[at] not in "|)":
            begin = at
            at, _ = self._one(pattern, begin, None)
            least, most = 1, 1
            if pattern[at:at + 1] in ("?", "*", "+"):
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[pattern[at]]
                at += 1
            elif pattern[at:at + 1] == "{":
                close = pattern.index("}", at)
                least = most = int(pattern[at + 1:close])
                at = close + 1
            for _ in range(least):
                before = state
                state = self._one(pattern, begin, state)[1]
            if most is None:
                if not least:
                    before = self.state()
                    self.empty[state].append(before)
                    state = self._one(pattern, begin, before)[1]
                    self.empty[before].append(state)
                self.empty[state].append(before)
            elif most > least:
                end = self._one(pattern, begin, state)[1]
                self.empty[state].append(end)
                state = end
        return at, state

    def _one(self, pattern: str, at: int, state: int | None) -> tuple[int, int]:
        """The set or group at a position; without a state it is only skipped."""
        if pattern[at] == "(":
            scratch = self if state is not None else _Nfa()
            at, end = scratch._either(pattern, at + 1, state if state is not None else scratch.state())
            if pattern[at:at + 1] != ")":
                raise ValueError(f"group without an end in {pattern!r}")
            return at + 1, end
        if pattern[at] == "[":
            at, found = at + 1, set()
            while pattern[at] != "]":
                at, low = self._letter(pattern, at)
                high = low
                if pattern[at] == "-" and pattern[at + 1] != "]":
                    at, high = self._letter(pattern, at + 1)
                found.update(range(low, high + 1))
            at += 1
        else:
            at, low = self._letter(pattern, at)
            found = {low}
        if state is None:
            return at, -1
        end = self.state()
        self.edges[state].append((frozenset(found), end))
        return at, end

    @staticmethod
    def _letter(pattern: str, at: int) -> tuple[int, int]:
        if pattern[at] != "\\":
            return at + 1, ord(pattern[at])
        if pattern[at + 1] == "x":
            return at + 4, int(pattern[at + 2:at + 4], 16)
        if pattern[at + 1].isalnum():
            raise ValueError(f"escape \\{pattern[at + 1]} is not supported")
        return at + 2, ord(pattern[at + 1])

    def reach(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for after in self.empty[todo.pop()]:
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        return frozenset(seen)


@dataclass
class Automaton:
    """Byte classes, a transition array (state times classes plus class gives the next), and a bit mask of matches by state."""

    classes: np.ndarray
    moves: np.ndarray
    matched: np.ndarray

    @property
    def reset(self) -> int:
        """The class that stands for a border between texts."""
        return int(self.classes.max()) + 1

    def hits(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in data at which patterns have just matched, and their bit masks.

        Texts begin at the borders, and no match crosses one. The bytes are cut into lanes that
        advance together. Each lane starts as if nothing preceded it; where the lane before ends in
        another state, the lane is repaired from its beginning until both ways agree.
        """
        classes = np.insert(self.classes[data], borders, self.reset)
        steps = -(-len(classes) // LANES)
        lanes = np.full(steps * LANES, self.reset, dtype=np.int32)
        lanes[:len(classes)] = classes
        lanes = np.ascontiguousarray(lanes.reshape(LANES, steps).T)
        width = self.reset + 1
        states = np.empty((steps, LANES), dtype=np.int32)
        state = np.zeros(LANES, dtype=np.int32)
        for i in range(steps):
            state = states[i] = self.moves[state * width + lanes[i]]
        entered = np.zeros(LANES, dtype=np.int32)
        while True:
            enter = np.concatenate(([0], states[-1, :-1])).astype(np.int32)
            lane = np.flatnonzero(enter != entered)
            if not len(lane):
                break
            entered, state = enter, enter[lane]
            for i in range(steps):
                state = self.moves[state * width + lanes[i, lane]]
                differs = state != states[i, lane]
                lane, state = lane[differs], state[differs]
                if not len(lane):
                    break
                states[i, lane] = state
        found = self.matched[states]
        step, lane = np.nonzero(found)
        at = lane * steps + step
        order = np.argsort(at)
        at, mask = at[order], found[step, lane][order]
        inserted = np.searchsorted(borders + np.arange(len(borders)), at)
        return at - inserted, mask


def compile_patterns(patterns: list[str]) -> Automaton:
    """The smallest automaton that finds all patterns anywhere."""
    nfa = _Nfa()
    start = nfa.state()
    ends = [nfa.add(pattern, start) for pattern in patterns]
    sets = list({chars for edges in nfa.edges for chars, _ in edges})
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in chars for chars in sets), len(kinds)) for b in range(256)], dtype=np.int32)
    example = [int(np.flatnonzero(classes == c)[0]) for c in range(len(kinds))]

    first = nfa.reach([start])
    number, todo, moves = {first: 0}, [first], []
    for states in todo:
        row = []
        for byte in example:
            after = first | nfa.reach([end for s in states for chars, end in nfa.edges[s] if byte in chars])
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        moves.append([*row, 0])
    table = np.array(moves)
    matched = np.array([sum(1 << i for i, end in enumerate(ends) if end in states) for states in todo])

    group = np.unique(matched, return_inverse=True)[1]
    while True:  # states stay together as long as each byte leads them into the same groups
        finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    group = np.where(group == group[0], 0, np.where(group == 0, group[0], group))  # the start becomes state 0
    one = np.zeros(group.max() + 1, dtype=np.int64)
    one[group] = np.arange(len(group))
    return Automaton(classes, group[table[one]].astype(np.int32).reshape(-1), matched[one].astype(np.int32))
