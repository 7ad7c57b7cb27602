"""Probabilistic automata that model a string format, inferred from examples by merging prefix-tree states.

Inference uses ALERGIA: Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging
Method" (1994).
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# The automaton alphabet. Characters within a class are equally likely; all other bytes form one extra class.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
_BYTE_TO_SYMBOL = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ]
)
_END_SYMBOL = len(_CHAR_CLASSES) + 1
NUM_SYMBOLS = _END_SYMBOL + 1
_LOG_CLASS_SIZE = np.log([*np.bincount(_BYTE_TO_SYMBOL), 1])
_PSEUDO_COUNT = 0.01
# Scoring is vectorized across spans up to this length. The rare longer spans are faster to score individually.
_SHORT_SPAN_LENGTH = 512


class Automaton(NamedTuple):
    """Next states (``target``) and per-character log probabilities (``log_chance``), indexed by state and symbol.

    State 0 is the initial state. The last state is a uniform sink for all transitions not seen in the examples.
    """

    target: np.ndarray
    log_chance: np.ndarray

    def log_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of generating each byte span of ``data`` as a complete string."""
        lengths = ends - starts
        states = np.zeros(len(starts), np.int64)
        log_probs = np.zeros(len(starts))
        active = np.flatnonzero(lengths <= _SHORT_SPAN_LENGTH)
        for step in range(lengths[active].max(initial=0)):
            active = active[lengths[active] > step]
            transition_idx = (
                states[active] * NUM_SYMBOLS
                + _BYTE_TO_SYMBOL[data[starts[active] + step]]
            )
            log_probs[active] += self.log_chance.take(transition_idx)
            states[active] = self.target.take(transition_idx)
        for row in np.flatnonzero(lengths > _SHORT_SPAN_LENGTH):
            symbols, transitions = (
                _BYTE_TO_SYMBOL[data[starts[row] : ends[row]]],
                self.target.tolist(),
            )
            path = list(
                accumulate(
                    symbols.tolist(),
                    lambda state, symbol: transitions[state][symbol],
                    initial=0,
                )
            )
            states[row], log_probs[row] = (
                path[-1],
                self.log_chance[path[:-1], symbols].sum(),
            )
        return log_probs + self.log_chance[states, _END_SYMBOL]


class _State:
    def __init__(self):
        self.counts: Counter[int] = Counter()
        self.next: dict[int, _State] = {}


def infer_automaton(examples: Iterable[bytes], significance: float = 0.05) -> Automaton:
    """Infer an automaton, merging each prefix-tree state into the first retained state that passes a Hoeffding test."""
    states = [_build_prefix_tree(examples)]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, key)
        for state in states
        for key in sorted(state.next)
        if state.next[key] not in states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.next[symbol]
        merge_target = next(
            (state for state in states if _are_compatible(state, child, tolerance)),
            None,
        )
        if merge_target is None:
            states.append(child)
        else:
            parent.next[symbol] = merge_target
            _merge_states(merge_target, child)

    transitions = np.full((len(states) + 1, NUM_SYMBOLS), len(states))
    counts = np.full(transitions.shape, _PSEUDO_COUNT)
    for i, state in enumerate(states):
        counts[i, list(state.counts)] += list(state.counts.values())
        transitions[i, list(state.next)] = [
            states.index(successor) for successor in state.next.values()
        ]
    return Automaton(
        transitions,
        np.log(counts / counts.sum(axis=1, keepdims=True)) - _LOG_CLASS_SIZE,
    )


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in _BYTE_TO_SYMBOL[list(example)].tolist():
            state.counts[symbol] += 1
            if symbol not in state.next:
                state.next[symbol] = _State()
            state = state.next[symbol]
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(merge_target: _State, subtree: _State, tolerance: float) -> bool:
    """Check whether two states, and all pairs reached from them by the same symbols, have similar symbol frequencies."""
    stack = [(merge_target, subtree)]
    while stack:
        left, right = stack.pop()
        left_total = left.counts.total()
        right_total = right.counts.total()
        bound = tolerance * (left_total**-0.5 + right_total**-0.5)
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left_total
                    - right.counts[symbol] / right_total
                )
                > bound
            ):
                return False
        stack += [
            (left.next[symbol], successor)
            for symbol, successor in right.next.items()
            if symbol in left.next
        ]
    return True


def _merge_states(merge_target: _State, subtree: _State) -> None:
    stack = [(merge_target, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, successor in source.next.items():
            if symbol in target.next:
                stack.append((target.next[symbol], successor))
            else:
                target.next[symbol] = successor
