"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002) and its Nystroem features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from campaign_engine.llm.ragged import lengths_to_offsets, concat_ranges
from campaign_engine.llm.words import splitmix64

_GAP_BITS = 3
_LETTERS_PER_STEP = 4096

# Sparse features of a batch of words: word index, hash key and weight per distinct subsequence.
Features = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of the given `lengths`.

    An occurrence has weight `decay ** gaps`, where `gaps` is the number of skipped letters and is
    limited to `max_gaps` (at most 7). Both word boundaries count as letters. The kernel is
    normalised, so a word's similarity to itself is 1.
    """

    lengths: tuple[int, ...] = (5,)
    max_gaps: int = 2
    decay: float = 0.8

    @property
    def shortest_word(self) -> int:
        """Minimum word length. Shorter words have no subsequences, so their similarity is 0."""
        return max(1, min(self.lengths) - 2)

    def features(self, words: Sequence[str]) -> Iterator[Features]:
        """Yield explicit feature vectors in batches of a few hundred equal-length words."""
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(word_lengths)
        for length in np.unique(word_lengths[word_lengths >= self.shortest_word]):
            word_indices = np.flatnonzero(word_lengths == length)
            batch_size = max(1, _LETTERS_PER_STEP // length)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                char_matrix = np.zeros((length + 2, len(batch)), np.uint64)
                char_matrix[1:-1] = code_points[
                    offsets[batch] + np.arange(length)[:, None]
                ]
                columns, keys, weights = self._of_columns(char_matrix)
                yield batch[columns], keys, weights

    def _of_columns(self, char_matrix: np.ndarray) -> Features:
        occurrences = np.ascontiguousarray(
            np.concatenate(list(self._occurrences(char_matrix))).T
        )
        occurrences.sort(axis=1)
        keys = occurrences >> np.uint64(_GAP_BITS)
        is_new_key = np.ones(keys.shape, bool)
        is_new_key[:, 1:] = keys[:, 1:] != keys[:, :-1]

        gaps = occurrences.view(np.int64).ravel() & (2**_GAP_BITS - 1)
        gap_weights = (self.decay ** np.arange(2**_GAP_BITS)).take(gaps)
        weights = np.bincount(np.cumsum(is_new_key) - 1, gap_weights)
        counts = is_new_key.sum(axis=1)
        norms = np.sqrt(
            np.add.reduceat(weights * weights, lengths_to_offsets(counts)[:-1])
        )
        weights /= np.repeat(norms, counts)
        return np.repeat(np.arange(len(counts)), counts), keys[is_new_key], weights

    def _occurrences(self, char_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield subsequence hashes, one row per start offset, with the gap count in the low bits."""
        prefix_hashes = [(np.zeros_like(char_matrix), 0)]
        for position in range(max(self.lengths)):
            char_hashes = splitmix64(
                char_matrix + np.uint64((position + 1) << 32)
            ) << np.uint64(_GAP_BITS)
            prefix_hashes = [
                (
                    hashes[: len(char_matrix) - position - gaps]
                    + char_hashes[position + gaps :],
                    gaps,
                )
                for hashes, prefix_gaps in prefix_hashes
                for gaps in range(prefix_gaps, self.max_gaps + 1 if position else 1)
                if position + gaps < len(char_matrix)
            ]
            if position + 1 in self.lengths:
                yield from (hashes + np.uint64(gaps) for hashes, gaps in prefix_hashes)


@dataclass(frozen=True)
class KernelExpansion:
    """Weighted sum of landmark kernel values, precomputed as one weight per subsequence.

    Evaluation cost is independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    coefficients: np.ndarray
    keys: pd.Index
    weights: np.ndarray

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        scores = np.zeros(len(words))
        weight_lookup = np.append(self.weights, 0.0)
        for word_indices, keys, weights in self.kernel.features(words):
            np.add.at(
                scores,
                word_indices,
                weights * weight_lookup[self.keys.get_indexer(keys)],
            )
        return scores


class Landmarks:
    """Landmark words that approximate the kernel's feature space (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, words
        word_indices, keys, weights = map(
            np.concatenate, zip(*kernel.features(words), strict=True)
        )
        order = np.argsort(keys, kind="stable")
        distinct_keys, counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(distinct_keys)
        self._offsets = lengths_to_offsets(counts)
        self._owners = word_indices[order]
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros(len(words) * len(self.words), np.float32)
        counts = np.append(np.diff(self._offsets), 0)
        for word_indices, keys, weights in self.kernel.features(words):
            key_indices = self._keys.get_indexer(keys)
            postings = concat_ranges(self._offsets[key_indices], counts[key_indices])
            flat_indices = (
                np.repeat(word_indices * len(self.words), counts[key_indices])
                + self._owners[postings]
            )
            products = np.repeat(weights, counts[key_indices]) * self._weights[postings]
            np.add.at(values, flat_indices, products.astype(np.float32))
        return values.reshape(len(words), len(self.words))

    def whitening(self) -> np.ndarray:
        return compute_whitening_matrix(
            self.similarities(self.words).astype(np.float64)
        )

    def expansion(self, coefficients: np.ndarray) -> KernelExpansion:
        weights = np.add.reduceat(
            self._weights * coefficients[self._owners], self._offsets[:-1]
        )
        return KernelExpansion(
            self.kernel, self.words, coefficients, self._keys, weights
        )


def compute_whitening_matrix(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the matrix that maps landmark similarities to Nystroem features.

    Inner products of these features approximate the kernel.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    above_tolerance = eigenvalues > 1e-4
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
