"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals, character classes, groups, alternation, greedy quantifiers and ``(?i:...)``.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _parser as syntax
from typing import Literal, NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts within a buffer.
SEPARATOR = 0xFF
START_STATE = 0

_MAX_PATTERNS = 63
_MAX_STATES = 200_000
_LANE_BYTES = 256
_ALL_BYTES = frozenset(range(SEPARATOR))


@dataclass(frozen=True)
class Automaton:
    """A byte-level DFA whose next state is ``moves[state, byte_classes[byte]]``.

    Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    byte_classes: bytes
    moves: np.ndarray
    accepts: np.ndarray

    def trace(self, content: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorised lanes, each beginning in the start state. Lanes with the wrong initial
        state are then rescanned until they converge with their previous trace, usually within a few bytes.
        """
        padded = content + bytes([SEPARATOR]) * (-len(content) % _LANE_BYTES)
        steps = (
            np.frombuffer(padded.translate(self.byte_classes), np.uint8)
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        states = np.empty(steps.shape, transitions.dtype)
        initial_states = current = np.full(
            steps.shape[1], START_STATE, transitions.dtype
        )
        for step, classes in enumerate(steps):
            states[step] = current = transitions.take(current * n_classes + classes)
        while len(lanes := np.flatnonzero(initial_states[1:] != states[-1, :-1]) + 1):
            initial_states[lanes] = current = states[-1, lanes - 1]
            for step, classes in enumerate(steps):
                current = transitions.take(current * n_classes + classes[lanes])
                changed = current != states[step, lanes]
                lanes, current = lanes[changed], current[changed]
                if not len(lanes):
                    break
                states[step, lanes] = current
        return states.T.ravel()[: len(content)]

    def longest_match(self, content: bytes, start: int) -> int:
        """Return the end offset of an anchored DFA's longest match from ``start``, or ``start`` if there is none."""
        state, end = START_STATE, start
        dead_state = self.moves.item(START_STATE, self.byte_classes[SEPARATOR])
        for offset in range(start, len(content)):
            state = self.moves.item(state, self.byte_classes[content[offset]])
            if state == dead_state:
                break
            if self.accepts.item(state):
                end = offset + 1
        return end

    def match_starts(self, content: bytes, ends: Sequence[int]) -> list[int]:
        """Find match start offsets with a backward DFA, given the ascending end offsets of the shortest matches."""
        starts, offset = [], len(content)
        for end in reversed(ends):
            if end > offset:
                continue
            state = START_STATE
            for offset in range(end - 1, -1, -1):
                state = self.moves.item(state, self.byte_classes[content[offset]])
                if state == START_STATE:
                    break
                if self.accepts.item(state):
                    starts.append(offset)
        return starts[::-1]


def compile_patterns(
    patterns: Sequence[str], mode: Literal["anchored", "search", "backward"]
) -> Automaton:
    """Compile ``patterns`` into a single DFA using subset construction and minimisation.

    ``anchored`` matches from the first byte. ``search`` accepts at the end of the shortest match from any start
    offset; not extending matches past that point keeps the combined DFA small. ``backward`` scans from right to
    left and accepts wherever a match begins.
    """
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"One automaton holds at most {_MAX_PATTERNS} patterns.")
    graph = _PositionGraph(backward=mode == "backward")
    final_masks = [graph.add(pattern) for pattern in patterns]
    if mode == "search":
        for position in _members(sum(final_masks)):
            graph.follow[position] = 0

    byte_masks = [
        sum(1 << i for i, allowed in enumerate(graph.bytes_at) if byte in allowed)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, transitions = _subset_construction(
        graph.follow, class_masks, restart=int(mode != "anchored")
    )
    accepts = np.array(
        [
            sum(1 << i for i, mask in enumerate(final_masks) if subset & mask)
            for subset in subsets
        ]
    )
    return Automaton(
        bytes(map(class_masks.index, byte_masks)), *_minimise_dfa(transitions, accepts)
    )


class _Fragment(NamedTuple):
    """A subpattern's first and last position bitsets, and whether it matches the empty string."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _PositionGraph:
    """A Glushkov NFA with one state per byte set in the patterns, plus initial state 0."""

    def __init__(self, backward: bool):
        self.bytes_at: list[frozenset[int]] = [frozenset()]
        self.follow = [0]
        self._backward = backward

    def add(self, pattern: str) -> int:
        """Add a pattern and return the bitset of its final positions."""
        tree = syntax.parse(pattern.encode("ascii"))
        fragment = self._sequence(tree, tree.state.flags)
        if fragment.optional:
            raise ValueError(f"The pattern {pattern!r} matches the empty text.")
        self.follow[0] |= fragment.first
        return fragment.last

    def _sequence(self, nodes: Sequence, flags: int) -> _Fragment:
        fragment = _Fragment()
        for opcode, value in list(nodes)[:: -1 if self._backward else 1]:
            fragment = self._then(fragment, self._node(opcode, value, flags))
        return fragment

    def _node(self, opcode: int, value, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, nodes = value
            return self._sequence(nodes, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            optional, first, last = zip(
                *(self._sequence(nodes, flags) for nodes in value[1])
            )
            return _Fragment(any(optional), sum(first), sum(last))
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value, flags)
        self.bytes_at.append(
            _build_byte_set(value if opcode is syntax.IN else [(opcode, value)], flags)
        )
        self.follow.append(0)
        position_mask = 1 << (len(self.follow) - 1)
        return _Fragment(False, position_mask, position_mask)

    def _repeat(
        self, min_count: int, max_count: int, nodes: Sequence, flags: int
    ) -> _Fragment:
        is_unbounded = max_count is syntax.MAXREPEAT
        fragment = body = _Fragment()
        for i in range(max(min_count, 1) if is_unbounded else max_count):
            body = self._sequence(nodes, flags)
            fragment = self._then(
                fragment, body._replace(optional=body.optional or i >= min_count)
            )
        if is_unbounded:
            self._then(body, body)
        return fragment

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _members(left.last):
            self.follow[position] |= right.first
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _Fragment(left.optional and right.optional, first, last)


def _build_byte_set(items: Sequence, flags: int) -> frozenset[int]:
    chars, negated = b"", False
    for opcode, value in items:
        negated |= opcode in (syntax.NEGATE, syntax.NOT_LITERAL)
        if opcode in (syntax.LITERAL, syntax.NOT_LITERAL):
            chars += bytes([value])
        elif opcode is syntax.RANGE:
            chars += bytes(range(value[0], value[1] + 1))
        elif opcode is not syntax.NEGATE:
            raise ValueError(f"Patterns cannot use {opcode}.")
    if flags & re.IGNORECASE:
        chars += chars.swapcase()
    return _ALL_BYTES.difference(chars) if negated else _ALL_BYTES.intersection(chars)


def _subset_construction(
    follow: list[int], class_masks: list[int], restart: int
) -> tuple[list[int], np.ndarray]:
    subsets = [1]
    state_ids = {1: START_STATE}
    transitions = []
    for subset in subsets:
        reachable = 0
        for position in _members(subset):
            reachable |= follow[position]
        for class_mask in class_masks:
            target = reachable & class_mask | restart
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"The patterns need more than {_MAX_STATES} states. Use fewer counted repeats."
            )
    return subsets, np.array(transitions, np.int32).reshape(len(subsets), -1)


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm: split blocks until all states in each transition to the same blocks."""
    blocks, prev_block_count = accepts, 0
    while True:
        block_ids: dict[bytes, int] = {}
        signatures = np.column_stack([blocks, blocks[transitions]])
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == prev_block_count:
            _, representatives = np.unique(blocks, return_index=True)
            return blocks[transitions[representatives]], accepts[representatives]
        prev_block_count = len(block_ids)


def _members(bits: int) -> Iterator[int]:
    while bits:
        highest_bit = bits.bit_length() - 1
        yield highest_bit
        bits ^= 1 << highest_bit
