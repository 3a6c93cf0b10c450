"""Many regular expressions as one minimal deterministic automaton over bytes.

Expressions may use literals, escapes, classes, groups, alternatives and repetitions. The automaton
reads a text once, whatever the number of rules, and tells which rules match somewhere in it.
"""

from __future__ import annotations

import numpy as np

#: Repetitions beyond this count are read as this count: the automaton then finds a superset.
MOST_REPEATS = 16


class _Compiler:
    """Thompson's construction: a nondeterministic automaton with free moves."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[np.ndarray, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, pattern: str, ignore_case: bool) -> tuple[int, int]:
        self.text, self.at, self.ignore_case = pattern, 0, ignore_case
        ends = self.alternatives()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")
        return ends

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def alternatives(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            first, last = self.sequence()
            self.free[start].append(first)
            self.free[last].append(end)
            if self.peek() != "|":
                return start, end
            self.take()

    def sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self.peek() and self.peek() not in "|)":
            begun = self.at
            first, last = self.atom()
            low, high = self.repeats()
            after = self.at
            for i in range(max(low, high or low + 1)):
                if i:  # each repetition is a copy of its own
                    self.at = begun
                    first, last = self.atom()
                self.free[end].append(first)
                skipped, end = end, self.state()
                self.free[last].append(end)
                if i >= low:
                    self.free[skipped].append(end)
                    if high is None:
                        self.free[end].append(first)
            self.at = after
        return start, end

    def repeats(self) -> tuple[int, int | None]:
        sign = self.peek()
        if sign in ("?", "*", "+") and sign:
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign != "{":
            return 1, 1
        end = self.text.index("}", self.at)
        low, comma, high = self.text[self.at + 1:end].partition(",")
        self.at = end + 1
        low = min(int(low), MOST_REPEATS)
        return low, (min(int(high), MOST_REPEATS) if high else None) if comma else low

    def atom(self) -> tuple[int, int]:
        char = self.take()
        if char == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            ends = self.alternatives()
            self.take()
            return ends
        start, end = self.state(), self.state()
        self.moves[start] = (self.char_set() if char == "[" else self.one(char), end)
        return start, end

    def one(self, char: str) -> np.ndarray:
        allowed = np.zeros(256, bool)
        allowed[self.code(char)] = True
        return self.either_case(allowed)

    def code(self, char: str) -> int:
        if char != "\\":
            return ord(char)
        char = self.take()
        if char == "x":
            self.at += 2
            return int(self.text[self.at - 2:self.at], 16)
        return ord(char)

    def char_set(self) -> np.ndarray:
        allowed = np.zeros(256, bool)
        negated = self.peek() == "^" and bool(self.take())
        while self.peek() != "]":
            low = high = self.code(self.take())
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.code(self.take())
            allowed[low:high + 1] = True
        self.take()
        return ~self.either_case(allowed) if negated else self.either_case(allowed)

    def either_case(self, allowed: np.ndarray) -> np.ndarray:
        if self.ignore_case:
            allowed[65:91] |= allowed[97:123]
            allowed[97:123] |= allowed[65:91]
        return allowed


class Automaton:
    """``step[state * 256 + byte]`` is the next state, and ``accepts[state]`` has a bit for each rule
    of which a match ends there. State 0 is the start; accepting states come last. ``resets`` marks
    the bytes that lead back to it from everywhere, so no match holds one."""

    def __init__(self, patterns: list[tuple[str, bool]]):
        """``patterns``: regular expressions, and whether letters match in either case."""
        nfa = _Compiler()
        ends = [nfa.add(*pattern) for pattern in patterns]
        sets = np.array([move[0] for move in nfa.moves if move])
        _, kinds = np.unique(sets, axis=1, return_inverse=True)  # bytes that no rule tells apart
        kinds = kinds.reshape(-1)
        samples = [int(np.flatnonzero(kinds == k)[0]) for k in range(kinds.max() + 1)]

        def closure(states: set[int]) -> frozenset[int]:
            todo = list(states)
            while todo:
                for state in nfa.free[todo.pop()]:
                    if state not in states:
                        states.add(state)
                        todo.append(state)
            return frozenset(s for s in states if nfa.moves[s] or s in finals)

        finals = {end: 1 << i for i, (_, end) in enumerate(ends)}
        start = closure({first for first, _ in ends})
        numbers, order, table = {start: 0}, [start], []
        for states in order:  # grows while it is read
            row = []
            for byte in samples:
                reached = closure({nfa.moves[s][1] for s in states if nfa.moves[s] and nfa.moves[s][0][byte]}) | start
                if reached not in numbers:
                    numbers[reached] = len(order)
                    order.append(reached)
                row.append(numbers[reached])
            table.append(row)
        accepts = np.array([sum(finals.get(s, 0) for s in states) for states in order], np.int64)
        self._minimise(np.array(table), accepts, kinds)

    def _minimise(self, table: np.ndarray, accepts: np.ndarray, kinds: np.ndarray) -> None:
        """Split states by what they accept, then by where they lead, until no split is left."""
        groups = np.unique(accepts, return_inverse=True)[1]
        while True:
            split = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].reshape(-1)
            if split.max() == groups.max():
                break
            groups = split
        n = groups.max() + 1
        members = np.zeros(n, np.int64)
        members[groups] = np.arange(len(groups))
        order = np.lexsort((np.arange(n) != groups[0], accepts[members] > 0))
        renamed = np.empty(n, np.int64)
        renamed[order] = np.arange(n)
        next_states = renamed[groups[table[members[order]]]][:, kinds]
        self.accepts = accepts[members[order]]
        self.first_accepting = int((self.accepts == 0).sum())
        self.resets = (next_states == 0).all(axis=0)
        self.step = next_states.astype(np.int32).reshape(-1)

    def scan(self, data: np.ndarray, cuts: np.ndarray, shortest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read ``data`` once: start, end and rule bits of each stretch that holds a match.

        Stretches lie between bytes that reset the automaton, and between ``cuts``. All stretches are
        read side by side, one byte of each at a time. Ones below ``shortest`` are passed over.
        """
        begins = np.zeros(len(data) + 1, bool)
        begins[1:] = self.resets[data]
        begins[0] = True
        begins[cuts] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        long_enough = ends - starts >= shortest
        starts, ends = starts[long_enough], ends[long_enough]
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        found = np.zeros(len(starts), np.int64)
        state = np.zeros(len(starts), np.int32)
        open_until = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for i, n in enumerate(open_until.tolist()):
            state = self.step[(state[:n] << 8) + data[starts[:n] + i]]
            hit = np.flatnonzero(state >= self.first_accepting)
            if len(hit):
                found[hit] |= self.accepts[state[hit]]
        hit = np.flatnonzero(found)
        hit = hit[np.argsort(starts[hit])]
        return starts[hit], starts[hit] + lengths[hit], found[hit]
