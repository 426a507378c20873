"""Subsequence kernel over full texts that skips non-letter characters with no gap penalty."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campaign_engine.llm.ragged import (
    to_byte_buffers,
    lengths_to_offsets,
    iter_chunk_bounds,
)

_WORDS_PER_STEP = 2**14
_NO_LETTER, _OTHER_LETTER = -1, 0
_DEAD_END, _ROOT = 0, 1

# Parallel arrays with one entry per occurrence: starting word index, subsequence id and weight.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TextSubsequenceKernel:
    """Text similarity based on shared subsequences of `shortest` to `longest` letters.

    Each additional letter multiplies the weight by `growth`. A maximum-length subsequence may
    skip one letter between consecutive matches, with each skip multiplying the weight by `decay`.
    Shorter subsequences must be contiguous, otherwise they would match almost any text.
    """

    shortest: int = 4
    longest: int = 6
    growth: float = 3.0
    decay: float = 0.95

    def fragments(self, word: str) -> set[str]:
        """Return the longest character n-grams of `word` within the kernel's length range."""
        length = min(len(word), self.longest)
        starts = range(len(word) - length + 1) if length >= self.shortest else ()
        return {word[start : start + length] for start in starts}


class TextLandmarks:
    """Landmark fragments that approximate the kernel's feature space (Williams and Seeger, 2001).

    Only subsequences of the landmarks contribute to a kernel value, so texts are searched for just
    those, using a vectorized trie traversal from every letter. `features` returns one row per
    subsequence.
    """

    def __init__(self, kernel: TextSubsequenceKernel, fragments: Sequence[str]):
        self.kernel, self.fragments = kernel, fragments
        ngrams = [
            (fragment[start : start + length], column)
            for column, fragment in enumerate(fragments)
            for length in range(kernel.shortest, len(fragment) + 1)
            for start in range(len(fragment) - length + 1)
        ]
        self._parts = ngrams
        self.subsequences = sorted({ngram for ngram, _ in ngrams})
        self._letters = {
            c: code for code, c in enumerate(sorted(set("".join(fragments))), start=1)
        }
        prefixes = {
            ngram[:n] for ngram in self.subsequences for n in range(1, len(ngram) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(["", *sorted(prefixes)], start=_ROOT)
        }
        self._moves = np.full(
            (len(nodes) + 1, len(self._letters) + 1), _DEAD_END, np.int32
        )
        for prefix in prefixes:
            self._moves[nodes[prefix[:-1]], self._letters[prefix[-1]]] = nodes[prefix]
        self._spelled = np.full(len(nodes) + 1, -1)
        self._spelled[[nodes[ngram] for ngram in self.subsequences]] = range(
            len(self.subsequences)
        )

    def features(self) -> np.ndarray:
        row_by_ngram = {ngram: row for row, ngram in enumerate(self.subsequences)}
        features = np.zeros((len(row_by_ngram), len(self.fragments)))
        for ngram, column in self._parts:
            features[row_by_ngram[ngram], column] += self.kernel.growth ** (
                len(ngram) - self.kernel.shortest
            )
        return features

    def occurrences(self, words: pa.Array, text_offsets: np.ndarray) -> Occurrences:
        """Find landmark subsequences in texts split into words. Matches never cross texts."""
        matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for first, stop in (
            iter_chunk_bounds(text_offsets, _WORDS_PER_STEP) if self.fragments else ()
        ):
            bounds = text_offsets[first : stop + 1]
            codes, word_offsets = self._letter_codes(words[bounds[0] : bounds[-1]])
            text_starts = word_offsets[bounds - bounds[0]]
            for starts, ends, subsequence_ids, weights in self._walk(codes):
                same_text = np.equal(
                    *np.searchsorted(text_starts, [starts, ends], "right")
                )
                word_indices = (
                    bounds[0]
                    + np.searchsorted(word_offsets, starts[same_text], "right")
                    - 1
                )
                matches.append(
                    (word_indices, subsequence_ids[same_text], weights[same_text])
                )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def _letter_codes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated letter codes of all words and each word's start offset."""
        code_points = np.frombuffer(
            str(to_byte_buffers(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        lookup = np.full(distinct_code_points.max(initial=0) + 1, _NO_LETTER, np.int32)
        for code_point in distinct_code_points.tolist():
            if unicodedata.category(chr(code_point))[0] in "LM":
                lookup[code_point] = self._letters.get(
                    chr(code_point).lower()[0], _OTHER_LETTER
                )
        codes = lookup[code_points]
        is_letter = codes != _NO_LETTER
        return (
            codes[is_letter],
            lengths_to_offsets(is_letter)[
                lengths_to_offsets(pc.utf8_length(words).to_numpy())
            ],
        )

    def _walk(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the matches of each length as (starts, inclusive ends, subsequence ids, weights)."""
        kernel, (_, width), transitions = (
            self.kernel,
            self._moves.shape,
            self._moves.ravel(),
        )
        nodes = self._moves[_ROOT].take(codes)
        starts = ends = np.flatnonzero(nodes)
        nodes = nodes[starts]
        codes = np.append(codes, np.int32([_OTHER_LETTER] * 2))
        for length in range(2, kernel.longest + 1):
            paths = []
            for step in (1, 2):
                next_nodes = transitions.take(nodes * width + codes[step:].take(ends))
                active = np.flatnonzero(next_nodes != _DEAD_END)
                paths.append((starts[active], ends[active] + step, next_nodes[active]))
            starts, ends, nodes = map(np.concatenate, zip(*paths, strict=True))
            if length >= kernel.shortest:
                gaps = ends - starts + 1 - length
                subsequence_ids = self._spelled[nodes]
                is_match = (subsequence_ids >= 0) & (
                    (gaps == 0) | (length == kernel.longest)
                )
                weights = (
                    kernel.growth ** (length - kernel.shortest)
                    * kernel.decay ** gaps[is_match]
                )
                yield starts[is_match], ends[is_match], subsequence_ids[
                    is_match
                ], weights


@dataclass(frozen=True)
class TextKernelExpansion:
    """Weighted sum of landmark kernel values, precomputed as one weight per subsequence."""

    landmarks: TextLandmarks
    coefficients: np.ndarray
    weights: np.ndarray

    def __call__(self, words: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
        """Return each word's score, summed over the subsequences that start in it."""
        word_indices, subsequence_ids, weights = self.landmarks.occurrences(
            words, text_offsets
        )
        return np.bincount(
            word_indices, weights * self.weights[subsequence_ids], len(words)
        )
