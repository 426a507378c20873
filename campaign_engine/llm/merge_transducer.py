"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if no merge joins any two adjacent
tokens (Berglund and van der Merwe 2023). This defines a nondeterministic transducer that reads a
token, guesses where it ends, and continues with any compatible token. The subset construction makes
it deterministic: a state represents all remaining candidate tokenizations, and an arc emits their
common prefix. Merges can only affect a limited number of preceding bytes, so each state buffers a
bounded number of bytes regardless of input length.

The full transducer would have billions of states, so arcs are built lazily on first use.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

# End-of-piece symbol, which flushes all buffered bytes.
END = 256

_N_SYMBOLS = END + 1
_START = 0


class _MergeStep(NamedTuple):
    """One step in merging bytes into a token: the first and last parts and the next merge rank."""

    first: bytes
    last: bytes
    next_rank: float


class MergeTransducer:
    """BPE encoder that merges the adjacent pair with the lowest rank, leftmost first on ties.

    The arc cache is cleared and rebuilt once it reaches `max_arcs`, which does not affect results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 2**19):
        self._ranks = ranks
        self._max_arcs = max_arcs
        self._unfinished = {token[:n] for token in ranks for n in range(len(token))}
        self._packed = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self._steps = cache(self._compile_merges)
        self._may_follow = lru_cache(max_arcs // 4)(self._stay_apart)
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode `piece` as little-endian uint32 token ids, following one arc per byte."""
        arcs, state, ids = self._arcs, _START, bytearray()
        for symbol in (*piece, END):
            state, emitted = arcs.get(state + symbol) or self._add_arc(state, symbol)
            ids += emitted
        return bytes(ids)

    @property
    def n_arcs(self) -> int:
        return len(self._arcs)

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._held))

    def _forget(self) -> None:
        """Reset the cache. A state stores its buffer and the last token length of each prefix."""
        self._arcs.clear()
        self._held, self._lengths, self._numbers = [b""], [()], {b"": _START}

    def _add_arc(self, state: int, symbol: int) -> tuple[int, bytes]:
        buffer = self._held[state // _N_SYMBOLS]
        lengths = self._lengths[state // _N_SYMBOLS]
        if symbol == END:
            boundary = len(buffer)
        else:
            buffer += bytes((symbol,))
            lengths += (self._last_token_length(buffer, lengths),)
            boundary = self._agreed_boundary(buffer, lengths)

        emitted, end = b"", boundary
        while end:
            start = end - lengths[end - 1]
            emitted = self._packed[buffer[start:end]] + emitted
            end = start

        if len(self._arcs) >= self._max_arcs:
            self._forget()
            return self._state(buffer[boundary:], lengths[boundary:]), emitted
        arc = self._arcs[state + symbol] = (
            self._state(buffer[boundary:], lengths[boundary:]),
            emitted,
        )
        return arc

    def _state(self, buffer: bytes, lengths: tuple[int, ...]) -> int:
        """Get or create the state keyed by `buffer`.

        Bytes after a confirmed token boundary are encoded independently, so they identify the state.
        """
        if buffer not in self._numbers:
            self._numbers[buffer] = len(self._held) * _N_SYMBOLS
            self._held.append(buffer)
            self._lengths.append(lengths)
        return self._numbers[buffer]

    def _last_token_length(self, buffer: bytes, lengths: tuple[int, ...]) -> int:
        """Return the length of the only suffix token that can follow the preceding encoding."""
        if buffer in self._ranks and self._steps(buffer):
            return len(buffer)
        for start in range(1, len(buffer) - 1):
            token = buffer[start:]
            if token in self._ranks and self._may_follow(
                buffer[start - lengths[start - 1] : start], token
            ):
                return len(token)
        return 1

    def _agreed_boundary(self, buffer: bytes, lengths: tuple[int, ...]) -> int:
        """Return the last token boundary shared by all candidate tokenizations."""
        candidates = {
            start
            for start in range(len(buffer) + 1)
            if buffer[start:] in self._unfinished
        }
        while len(candidates) > 1 and 0 not in candidates:
            rightmost = max(candidates)
            candidates.remove(rightmost)
            candidates.add(rightmost - lengths[rightmost - 1])
        return min(candidates)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges in rank order and check that none crosses their boundary."""
        left_steps = self._steps(left)
        right_steps = self._steps(right)
        left_index = right_index = 0
        while right_steps:
            _, last, left_rank = left_steps[left_index]
            first, _, right_rank = right_steps[right_index]
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                break
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1
        return False

    def _compile_merges(self, token: bytes) -> list[_MergeStep]:
        """Return the merge steps that build `token` from its bytes, or [] if it is unreachable."""
        parts = [bytes((byte,)) for byte in token]
        steps = []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                return []
            steps.append(_MergeStep(parts[0], parts[-1], min_rank))
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*steps, _MergeStep(token, token, math.inf)]
