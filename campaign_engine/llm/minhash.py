"""NumPy kernels for the Jaccard join: shingling, MinHash, candidate pruning and verification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from campaign_engine.errors import ConfigurationError
from campaign_engine.llm.ragged import (
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
)
from campaign_engine.llm.words import splitmix64, split_words

# Number of additional MinHash values compared in each pruning step.
VALUES_PER_STEP = 40

_SHINGLES_IN_CACHE = 2**15
_CELLS_PER_PRODUCT = 2**21


@dataclass(frozen=True)
class Sketches:
    """MinHash sketches, one row per text: a 64-bit key per band and one byte per MinHash value."""

    bands: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for matching texts with a Jaccard similarity of at least `threshold`.

    Texts are compared as sets of shingles of `shingle_words` consecutive words. A pair is a
    candidate if it collides in any of `n_bands` bands of `band_values` MinHash values. With the
    defaults, the combined false negative rate of banding and pruning is under one in a million at
    the threshold, and far lower above it. A lower threshold needs shorter or more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 40
    band_values: int = 5
    tolerance: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ConfigurationError(
                "A threshold lies in (0, 1], and a shingle needs a word."
            )
        miss_rate = (1 - self.threshold**self.band_values) ** self.n_bands
        if miss_rate > 1e-3:
            raise ConfigurationError(
                f"These bands would miss {miss_rate:.1%} of borderline pairs."
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes, including duplicates, and the offsets of each text.

        A text shorter than `shingle_words`, even an empty one, yields one shingle of all its words.
        """
        words, word_offsets = split_words(texts)
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )

        n_words = np.diff(word_offsets)
        width = self.shingle_words
        starts = lengths_to_offsets(np.maximum(n_words, width))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = hashes[encoded.indices.to_numpy()]
        factors = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        windows = sum(
            padded[k : k + starts[-1]] * factor for k, factor in enumerate(factors)
        )
        n_shingles = np.diff(starts) - width + 1
        return splitmix64(
            windows[concat_ranges(starts[:-1], n_shingles)]
        ), lengths_to_offsets(n_shingles)

    def sketch(self, texts: pa.Array) -> Sketches:
        hashes, offsets = self.shingles(texts)
        hashes = hashes.astype(np.uint32) | np.uint32(1)
        n_values = self.n_bands * self.band_values
        factors = np.random.default_rng(self.seed).integers(
            2**32, size=n_values, dtype=np.uint32
        )
        minhashes = np.empty((n_values, len(texts)), np.uint32)
        for start, stop in iter_chunk_bounds(offsets, _SHINGLES_IN_CACHE):
            chunk = hashes[offsets[start] : offsets[stop]]
            chunk_offsets = offsets[start:stop]
            chunk_offsets = chunk_offsets - chunk_offsets[0]
            for row, factor in zip(minhashes, factors | np.uint32(1), strict=True):
                row[start:stop] = np.minimum.reduceat(chunk * factor, chunk_offsets)

        rehashed = splitmix64(
            minhashes.T + (np.arange(n_values, dtype=np.uint64) << np.uint64(32))
        )
        bands = rehashed.reshape(len(texts), self.n_bands, self.band_values).sum(axis=2)
        return Sketches(
            bands.astype(np.int64), (rehashed >> np.uint64(56)).astype(np.uint8)
        )

    def plausible_pairs(
        self, sketches: Sketches, a: np.ndarray, b: np.ndarray, band: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the candidate row pairs (a, b) that collided in `band` to those worth verifying.

        A pair is kept only in the first band it collides in, so it is verified once. Its MinHash
        values are compared incrementally, and it is pruned as soon as too few match.
        """
        for earlier_band, keys in enumerate(sketches.bands.T[: band.max(initial=0)]):
            first_seen = np.flatnonzero((band <= earlier_band) | (keys[a] != keys[b]))
            a = a[first_seen]
            b = b[first_seen]
            band = band[first_seen]
        n_matches = np.zeros(len(a), np.int64)
        for step, min_matches in enumerate(self.needed_matches):
            values = sketches.values[
                :, step * VALUES_PER_STEP : (step + 1) * VALUES_PER_STEP
            ]
            n_matches += np.count_nonzero(values[a] == values[b], axis=1)
            remaining = np.flatnonzero(n_matches >= min_matches)
            a = a[remaining]
            b = b[remaining]
            n_matches = n_matches[remaining]
        return a, b

    @cached_property
    def needed_matches(self) -> list[int]:
        """The minimum cumulative match count per pruning step at which the posterior probability of
        reaching the threshold, under a uniform prior, is at least `tolerance` (Satuluri and
        Parthasarathy, 2012). Accounts for one-byte values colliding with probability 1/256.
        """
        jaccard = (np.arange(1000) + 0.5) / 1000
        meets_threshold = jaccard + 0.0005 >= self.threshold
        p_match = jaccard + (1 - jaccard) / 256
        n_values = self.n_bands * self.band_values
        min_matches = []
        for n_compared in [
            *range(VALUES_PER_STEP, n_values, VALUES_PER_STEP),
            n_values,
        ]:
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(p_match) + (
                n_compared - matches
            ) * np.log1p(-p_match)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(int(np.argmax(posterior >= self.tolerance)))
        return min_matches


def exact_jaccard(
    hashes: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the pairs (a, b) among a few hundred shingle lists.

    Intersection sizes come from multiplying the text-by-shingle incidence matrix by its transpose.
    Only shingles that occur in two or more texts need a column.
    """
    n_texts = len(offsets) - 1
    shingle_ids = np.unique(hashes[offsets[0] : offsets[-1]], return_inverse=True)[1]
    cells = np.sort(
        shingle_ids * n_texts + np.repeat(np.arange(n_texts), np.diff(offsets))
    )
    shingles, texts = np.divmod(cells[np.diff(cells, prepend=-1) != 0], n_texts)
    sizes = np.bincount(texts, minlength=n_texts)

    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    texts = texts[shared_mask]
    n_columns = int(is_shared.sum())
    chunk_size = _CELLS_PER_PRODUCT // n_texts
    intersections = np.zeros(len(a), np.int64)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((n_texts, min(chunk_size, n_columns - start)), np.float32)
        incidence[texts[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T)[a, b].astype(np.int64)
    return intersections / (sizes[a] + sizes[b] - intersections)


def find_connected_components(n_rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its component, given the edges (a, b)."""
    roots = np.arange(n_rows)
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
