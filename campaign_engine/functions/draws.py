"""Deterministic pseudorandom numbers, computed by hashing a seed, a salt and a row key.

Unlike `rand`, they do not depend on row order or partitioning, so task retries produce the same
values. Different seeds or salts give independent values.
"""

from __future__ import annotations

from campaign_engine.functions.sql import literal

_MANTISSA_BITS = 52


def random_int64(key: str, seed: int, salt: str) -> str:
    """Return an expression uniformly distributed over all 64-bit integers."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, {key})"


def random_uniform(key: str, seed: int, salt: str) -> str:
    """Return an expression uniformly distributed over the open interval (0, 1)."""
    high_bits = (
        f"shiftrightunsigned({random_int64(key, seed, salt)}, {64 - _MANTISSA_BITS})"
    )
    return f"(({high_bits} + 0.5D) / {literal(2.0**_MANTISSA_BITS)})"
