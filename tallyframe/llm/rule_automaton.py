"""Deterministic automata from regular expressions over bytes, several expressions in one automaton.

An expression is parsed to a small tree, laid out as states with free moves, turned into a
deterministic automaton by subset construction and minimised. The result is a flat array of moves,
so a scan is one lookup a byte however many expressions it looks for.

Understood are plain characters, ``\\xHH`` and escaped ones, ``.``, sets ``[a-z]`` and ``[^...]``,
groups, ``|``, and the counts ``? * + {m} {m,} {m,n}``. Characters are single bytes.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

_ALL = (1 << 256) - 1
_COUNT = re.compile(r"\{(\d+)(,?)(\d*)\}")


class Automaton(NamedTuple):
    """``moves[state + symbols[byte]]`` is the next state; states from ``final`` on match the expressions in ``found``."""

    symbols: bytes
    moves: list[int]
    start: int
    final: int
    found: dict[int, tuple[int, ...]]


def _either_case(mask: int) -> int:
    for low in range(97, 123):
        both = 1 << low | 1 << (low - 32)
        if mask & both:
            mask |= both
    return mask


def parse(expression: str, any_case: bool = False) -> tuple:
    """The tree of an expression: ("set", bytes as bits), ("all", parts), ("one", options), ("count", part, least, most)."""
    at = 0

    def peek() -> str:
        return expression[at : at + 1]

    def character() -> int:
        nonlocal at
        if peek() == "\\":
            if expression[at + 1] == "x":
                at += 4
                return int(expression[at - 2 : at], 16)
            at += 1
        at += 1
        if ord(expression[at - 1]) > 127:
            raise ValueError("write other than ASCII characters as the bytes they consist of")
        return ord(expression[at - 1])

    def listed() -> int:
        nonlocal at
        at += 1
        outside = peek() == "^"
        at += outside
        mask = 0
        while peek() != "]":
            first = last = character()
            if peek() == "-" and expression[at + 1] != "]":
                at += 1
                last = character()
            mask |= (1 << (last + 1)) - (1 << first)
        at += 1
        mask = _either_case(mask) if any_case else mask
        return _ALL ^ mask if outside else mask

    def one() -> tuple:
        nonlocal at
        if peek() == "(":
            at += 1
            inner = options()
            at += 1
            return inner
        if peek() == "[":
            return "set", listed()
        if peek() == ".":
            at += 1
            return "set", _ALL ^ 1 << 10
        mask = 1 << character()
        return "set", _either_case(mask) if any_case else mask

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while peek() not in ("", "|", ")"):
            part = one()
            while peek() in ("?", "*", "+") or _COUNT.match(expression, at):
                if count := _COUNT.match(expression, at):
                    least = int(count[1])
                    most = int(count[3]) if count[3] else None if count[2] else least
                    at = count.end()
                else:
                    least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[peek()]
                    at += 1
                part = "count", part, least, most
            parts.append(part)
        return "all", parts

    def options() -> tuple:
        nonlocal at
        found = [sequence()]
        while peek() == "|":
            at += 1
            found.append(sequence())
        return "one", found

    tree = options()
    if at != len(expression):
        raise ValueError(f"unexpected {peek()!r} at {at} in {expression!r}")
    return tree


class _States:
    """States with moves on sets of bytes and moves that need none."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.on: list[list[tuple[int, int]]] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.on.append([])
        self.free.append([])
        return len(self.on) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Lay out a tree from ``start``; returns the state where it ends."""
        kind, body = tree[:2]
        if kind == "set":
            end = self.new()
            self.on[start].append((body, end))
            return end
        if kind == "all":
            for part in reversed(body) if self.backwards else body:
                start = self.add(part, start)
            return start
        if kind == "one":
            end = self.new()
            for option in body:
                first = self.new()
                self.free[start].append(first)
                self.free[self.add(option, first)].append(end)
            return end
        least, most = tree[2:]
        for _ in range(least):
            start = self.add(body, start)
        end = self.new()
        self.free[start].append(end)
        if most is None:
            self.free[self.add(body, end)].append(end)
        for _ in range(least, most or 0):
            start = self.add(body, start)
            self.free[start].append(end)
        return end

    def reached(self, states: set[int]) -> frozenset[int]:
        seen, left = set(states), list(states)
        while left:
            for state in self.free[left.pop()]:
                if state not in seen:
                    seen.add(state)
                    left.append(state)
        return frozenset(seen)


def _minimised(moves: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each state, such that states of a class match alike and move alike."""
    group = np.unique(ends, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            return group
        group = finer


def compile_rules(trees: list[tuple], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One automaton for all parsed expressions.

    ``backwards`` reads the bytes from last to first. ``anywhere`` lets a match begin at every byte;
    otherwise only the first byte read can begin one.
    """
    states = _States(backwards)
    begin = states.new()
    ends = {}
    for number, tree in enumerate(trees):
        first = states.new()
        states.free[begin].append(first)
        ends[states.add(tree, first)] = number
    masks = sorted({mask for moves in states.on for mask, _ in moves})
    kinds: dict[tuple, int] = {}
    symbols = bytes(kinds.setdefault(tuple(mask >> byte & 1 for mask in masks), len(kinds)) for byte in range(256))
    taken = [{mask for mask, inside in zip(masks, kind, strict=True) if inside} for kind in kinds]

    opening = states.reached({begin})
    numbers, order, table = {opening: 0}, [opening], []
    for known in order:
        row = []
        for inside in taken:
            after = {end for state in known for mask, end in states.on[state] if mask in inside}
            found = states.reached(after | {begin} if anywhere else after)
            if found not in numbers:
                numbers[found] = len(order)
                order.append(found)
            row.append(numbers[found])
        table.append(row)
    matched = [tuple(sorted(ends[s] for s in known if s in ends)) for known in order]
    kinds_of_end = {m: i for i, m in enumerate(sorted(set(matched), key=lambda m: (bool(m), m)))}
    moves, end = np.array(table), np.array([kinds_of_end[m] for m in matched])
    group = _minimised(moves, end)

    first = np.unique(group, return_index=True)[1]
    first = first[np.argsort([bool(matched[i]) for i in first], kind="stable")]
    width = len(kinds)
    place = np.empty(len(first), dtype=np.int64)
    place[group[first]] = np.arange(len(first)) * width
    final = sum(not matched[i] for i in first) * width
    found = {int(place[group[i]]): matched[i] for i in first if matched[i]}
    return Automaton(symbols, place[group[moves[first]]].ravel().tolist(), int(place[group[0]]), final, found)


def longest_match(automaton: Automaton, data: bytes, start: int) -> int:
    """Where the longest match that begins at ``start`` ends, or -1 without one."""
    symbols, moves, state, final = automaton.symbols, automaton.moves, automaton.start, automaton.final
    end = start if state >= final else -1
    idle = _idle(automaton)
    for at in range(start, len(data)):
        state = moves[state + symbols[data[at]]]
        if state >= final:
            end = at + 1
        elif state == idle:
            break
    return end


def _idle(automaton: Automaton) -> int:
    """The state that no byte leaves and that matches nothing, or -1."""
    width = max(automaton.symbols) + 1
    for state in range(0, automaton.final, width):
        if all(after == state for after in automaton.moves[state : state + width]):
            return state
    return -1
