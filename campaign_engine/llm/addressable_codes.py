"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, low bits first. Level k stores the k-th chunk of every value with
at least k chunks, a continuation bitmap, and a rank directory with the cumulative popcount before
each 512-bit block. The rank of a value's continuation bit is its index in the next level, which
allows random access with a few small reads and without decoding other values.

Layout, all little-endian: a uint64 header with the number of levels and each level's chunk width
and count; then each level's bit-packed chunks and, except for the last level, its bitmap and rank
directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RANK_BITS = 512

_RANK_BYTES = RANK_BITS // 8


def encode(values: np.ndarray) -> Iterator[bytes]:
    """Yield the encoded sections, using the chunk widths that minimize the encoded size."""
    values = values.astype(np.uint32, copy=False)
    levels = _find_optimal_levels(values)
    yield np.array([len(levels), *np.ravel(levels)], "<u8").tobytes()
    for level_number, (width, count) in enumerate(levels, start=1):
        yield _pack_bits(values & np.uint32(2**width - 1), width)
        if level_number < len(levels):
            has_next_chunk = values >= 2**width
            bitmap = np.zeros(-(-count // RANK_BITS) * _RANK_BYTES, np.uint8)
            bitmap[: -(-count // 8)] = np.packbits(has_next_chunk, bitorder="little")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _RANK_BYTES).sum(axis=1)
            yield bitmap.tobytes() + (np.cumsum(popcounts) - popcounts).astype(
                "<u8"
            ).tobytes()
            values = values.compress(has_next_chunk) >> np.uint32(width)


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int

    @property
    def bitmap_at(self) -> int:
        return self.chunks_at + -(-self.count // 8) * self.width

    @property
    def directory_at(self) -> int:
        return self.bitmap_at + -(-self.count // RANK_BITS) * _RANK_BYTES

    @property
    def end(self) -> int:
        return self.directory_at + -(-self.count // RANK_BITS) * 8


class CodeReader:
    """Random-access reader for an encoded sequence that starts at byte `offset` in a file."""

    def __init__(self, file: pa.NativeFile, offset: int = 0):
        self._file = file
        n_levels = int(self._read(offset, 1, "<u8")[0])
        level_headers = (
            self._read(offset + 8, 2 * n_levels, "<u8").reshape(-1, 2).tolist()
        )
        self._levels: list[_Level] = []
        for width, count in level_headers:
            level_offset = (
                self._levels[-1].end if self._levels else offset + 8 + 16 * n_levels
            )
            self._levels.append(_Level(width, count, level_offset))

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        return int(self.read(place, place + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"No values {start} to {stop} among {len(self)}")
        return self._from_level(0, start, stop)

    def _from_level(self, level_index: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.zeros(0, np.uint32)
        level = self._levels[level_index]
        first_group = start // 8
        n_bytes = (-(-stop // 8) - first_group) * level.width
        chunks = _unpack_bits(
            self._read(level.chunks_at + first_group * level.width, n_bytes),
            level.width,
        )
        values = chunks[start % 8 :][: stop - start]
        if level_index + 1 < len(self._levels):
            block, bit_offset = divmod(start, RANK_BITS)
            first_byte = block * _RANK_BYTES
            bitmap = self._read(
                level.bitmap_at + first_byte, -(-stop // 8) - first_byte
            )
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            rank = int(self._read(level.directory_at + 8 * block, 1, "<u8")[0])
            rank += int(bits[:bit_offset].sum())
            continuation_indices = np.flatnonzero(bits[bit_offset:][: stop - start])
            high_bits = self._from_level(
                level_index + 1, rank, rank + len(continuation_indices)
            )
            values[continuation_indices] |= high_bits << np.uint32(level.width)
        return values

    def _read(self, offset: int, count: int, dtype: str = "u1") -> np.ndarray:
        buffer = self._file.read_at(count * np.dtype(dtype).itemsize, offset)
        return np.frombuffer(buffer, dtype, count)


def _find_optimal_levels(values: np.ndarray) -> list[tuple[int, int]]:
    """Return each level's optimal (width, count), by dynamic programming over its start bit."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [len(values)] + [
        int(np.count_nonzero(values >= 2**b)) for b in range(1, n_bits)
    ]
    overhead_bits = 1 + 64 / RANK_BITS
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        candidates = (
            (
                counts_by_bit[low] * (high - low + overhead_bits * (high < n_bits))
                + best[high][0],
                [(high - low, counts_by_bit[low]), *best[high][1]],
            )
            for high in range(low + 1, n_bits + 1)
        )
        best[low] = min(candidates)
    return best[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack `chunks` using `width` bits each.

    A group of eight chunks fills exactly `width` bytes, so each of the eight lanes is written to
    all groups at once.
    """
    packed = np.zeros((width, -(-len(chunks) // 8)), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = chunks[lane::8].astype(np.uint64) << np.uint64(shift)
        for byte in range(-(-(shift + width) // 8)):
            packed[first_byte + byte, : len(shifted)] |= (
                shifted >> np.uint64(8 * byte)
            ).astype(np.uint8)
    return np.ascontiguousarray(packed.T).tobytes()


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    n_groups = len(packed) // width
    padded = np.concatenate([packed, np.zeros(8, np.uint8)])
    chunks = np.empty((n_groups, 8), np.uint32)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, (width,))
        chunks[:, lane] = (words >> np.uint64(shift)) & np.uint64(2**width - 1)
    return chunks.ravel()
