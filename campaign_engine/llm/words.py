"""Word splitting, hashing and per-word result caching for batches of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campaign_engine.llm.ragged import unnest

# Each lookup appends a chunk. Compaction copies the cache, so it only runs above this many chunks.
_MAX_CHUNKS = 64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace; return flattened words and per-text offsets. Nulls yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return unnest(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordCache:
    """Per-word cache of `compute` results that evicts the least frequently used half when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 * 1024 * 1024
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.chunked_array([], pa.string())
        self._values = pa.chunked_array([compute(pa.array([], pa.string()))])
        self._uses = np.zeros(0, np.int64)

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the value for each of `words`, computing cache misses. Duplicates are allowed."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        # Use the cached words as the probe side: a hash table of them would be several times larger.
        matches = pc.index_in(self._words, value_set=distinct_words).combine_chunks()
        hit_mask = matches.is_valid()
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(distinct_words)), hit_indices, assume_unique=True
        )
        new_words = distinct_words.take(miss_indices)
        new_values = self._compute(new_words)
        values = pa.concat_arrays([*self._values.filter(hit_mask).chunks, new_values])
        values = values.take(np.argsort(np.append(hit_indices, miss_indices)))

        word_counts = np.bincount(
            encoded.indices.to_numpy(), minlength=len(distinct_words)
        )
        self._uses[hit_mask.to_numpy(zero_copy_only=False)] += word_counts[hit_indices]
        self._add(new_words, new_values, word_counts[miss_indices])
        # Arrow's memory pool would otherwise retain the freed hash tables and evicted entries.
        pa.default_memory_pool().release_unused()
        return values.take(encoded.indices)

    def _add(self, words: pa.Array, values: pa.Array, word_counts: np.ndarray) -> None:
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._values = pa.chunked_array([*self._values.chunks, values])
        self._uses = np.append(self._uses, word_counts)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            keep_mask = np.zeros(len(self._uses), bool)
            keep_mask[np.argsort(-self._uses, kind="stable")[: len(keep_mask) // 2]] = (
                True
            )
            self._words, self._values = self._words.filter(
                keep_mask
            ), self._values.filter(keep_mask)
            self._uses = self._uses[keep_mask]
        if self._words.num_chunks > _MAX_CHUNKS:
            self._words = pa.chunked_array([self._words.combine_chunks()])
            self._values = pa.chunked_array([self._values.combine_chunks()])
