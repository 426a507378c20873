"""Vectorized CRC-32 over many byte strings, processing equal-length strings as matrix rows."""

from __future__ import annotations

from functools import cache

import numpy as np

from campaign_engine.llm.ragged import concat_ranges

# The CRC-32 polynomial used by zlib and Ethernet, in reflected (LSB-first) form.
POLYNOMIAL = 0xEDB88320

# Longer strings are split across rows, so a batch has at most 64 matrices of up to 64 columns.
MAX_COLUMNS = 64

_ALL_ONES = np.uint32(0xFFFFFFFF)


def crc32(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each `data[offsets[i]:offsets[i + 1]]`. Slices may be any length."""
    n_rows = np.maximum(1, -(-np.diff(offsets) // MAX_COLUMNS))
    rows_before = concat_ranges(np.zeros_like(n_rows), n_rows)
    rows_after = np.repeat(n_rows - 1, n_rows) - rows_before
    ends = np.repeat(offsets[1:], n_rows) - MAX_COLUMNS * rows_after
    starts = np.maximum(ends - MAX_COLUMNS, np.repeat(offsets[:-1], n_rows))
    registers = np.where(rows_before == 0, _ALL_ONES, np.uint32(0))

    lengths = (ends - starts).astype(np.uint8)
    rows_by_length = np.split(
        np.argsort(lengths, kind="stable"), np.cumsum(np.bincount(lengths))[:-1]
    )
    for length, rows in enumerate(rows_by_length):
        if length and len(rows):
            matrix = np.lib.stride_tricks.sliding_window_view(data, length)[
                starts[rows]
            ]
            registers[rows] = _update_registers(registers[rows], matrix)
    return _combine_row_crcs(registers, rows_after) ^ _ALL_ONES


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each CRC register with its row of bytes, processing one column at a time."""
    table = _build_byte_table()
    for column in matrix.T:
        registers = table[registers.astype(np.uint8) ^ column] ^ (registers >> 8)
    return registers


def _combine_row_crcs(registers: np.ndarray, rows_after: np.ndarray) -> np.ndarray:
    """Combine each string's row CRCs pairwise, starting from its last row.

    CRCs are linear: the register for `a + b` is the register for `a` advanced over `len(b)` zero
    bytes, XORed with the register for `b` alone.
    """
    skip_tables = _build_skip_tables()
    while rows_after.any():
        is_left = rows_after % 2 == 1
        registers[np.flatnonzero(is_left) + 1] ^= _advance_over_zeros(
            skip_tables, registers[is_left]
        )
        registers = registers[~is_left]
        rows_after = rows_after[~is_left] // 2
        skip_tables = _advance_over_zeros(skip_tables, skip_tables)
    return registers


def _advance_over_zeros(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    parts = [
        table[(registers >> 8 * byte_index) & 0xFF]
        for byte_index, table in enumerate(tables)
    ]
    return np.bitwise_xor.reduce(parts)


@cache
def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(POLYNOMIAL)
    return table


@cache
def _build_skip_tables() -> np.ndarray:
    """Build four lookup tables, one per register byte, that advance over a full row of zeros."""
    registers = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * byte_index for byte_index in range(4)]
    )
    return _update_registers(
        registers, np.zeros((len(registers), MAX_COLUMNS), np.uint8)
    ).reshape(4, 256)
