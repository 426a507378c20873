"""Count phrases by cross-parsing texts against a reference text (Ziv and Merhav, 1993)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

PADDING = 0

# Texts are processed together in chunks of `_STRIDE` bytes, as long as at least `_FEWEST_ABREAST`
# remain to amortize the vectorization overhead.
_STRIDE, _FEWEST_ABREAST = 256, 48

_PADDING_SYMBOL = 0
_FOREIGN_SYMBOL = 1
_FIRST_SYMBOL = 2


class CrossParser:
    """Suffix automaton of a reference text, stored as a transition table for vectorized parsing.

    A phrase is the longest prefix of the remaining input that occurs in the reference, or a single
    byte that never occurs in it. A missing transition ends the phrase and maps to one of the
    table's first rows, which represent a new phrase starting with the current byte.
    """

    def __init__(self, reference: bytes):
        alphabet = np.unique(np.frombuffer(reference, np.uint8))
        width = _FIRST_SYMBOL + len(alphabet)
        self._symbols = np.full(256, _FOREIGN_SYMBOL, np.int32)
        self._symbols[alphabet] = np.arange(_FIRST_SYMBOL, width)
        self._symbols[PADDING] = _PADDING_SYMBOL

        automaton = _build_suffix_automaton(
            self._symbols[np.frombuffer(reference, np.uint8)].tolist()
        )
        restart_transitions = [
            automaton[automaton[0][s]] if s in automaton[0] else {}
            for s in range(width)
        ]
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(automaton), 1))
        for row, transitions in zip(
            table, [*restart_transitions, {}, *automaton[1:]], strict=True
        ):
            for symbol, state in transitions.items():
                row[symbol] = width + state
        table[:, _PADDING_SYMBOL] = width

        # Store states as row offsets so that a transition costs one addition and one lookup.
        table *= width
        self._table = table.ravel()
        self._root = width * width

    def count_phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the phrase count of each text, carrying automaton state across chunks."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        states = np.full(len(texts), self._root, np.int32)
        phrase_counts = np.zeros(len(texts), np.int64)
        offset = 0
        while (
            len(unfinished := np.flatnonzero(lengths > offset).tolist())
            >= _FEWEST_ABREAST
        ):
            chunks = (texts[index][offset : offset + _STRIDE] for index in unfinished)
            padded = b"".join(
                chunk.ljust(_STRIDE, bytes([PADDING])) for chunk in chunks
            )
            columns = np.frombuffer(padded, np.uint8).reshape(-1, _STRIDE).T
            states[unfinished], chunk_counts = self._advance_all(
                states[unfinished], columns
            )
            phrase_counts[unfinished] += chunk_counts
            offset += _STRIDE
        for index in unfinished:
            phrase_counts[index] += self._finish_one(
                int(states[index]), texts[index][offset:]
            )
        return phrase_counts

    def _advance_all(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        visited = self._symbols.take(np.ascontiguousarray(columns))
        for row in visited:
            row[:] = states = self._table.take(states + row)
        return states, (visited < self._root).sum(axis=0)

    def _finish_one(self, state: int, remaining: bytes) -> int:
        table = self._table.data
        symbols = self._symbols.tolist()
        root = self._root
        phrase_count = 0
        for byte in remaining:
            state = table[state + symbols[byte]]
            phrase_count += state < root
        return phrase_count


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions, with 0 as the initial state (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions
