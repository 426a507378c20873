"""Filter out non-matching rows before a shuffle join, regardless of the other side's size.

The other side's join keys are loaded into a split-block Bloom filter (Putze, Sanders and Singler,
2007): a table in which each key sets one bit in every word of one row. Its size is capped at the
broadcast limit. With too many keys the false positive rate rises, and the subsequent join removes
the extra rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from campaign_engine.functions.sql import all_of, aliased_columns
from campaign_engine.operators.joins import fixed_width_bytes
from campaign_engine.session import BROADCAST_BYTES

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]

# Gives 16 bits per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


class PrefilterResult(NamedTuple):
    """Rows that may have a match (including all true matches) and rows that definitely do not."""

    possible: DataFrame
    unmatched: DataFrame


def prefilter_by_key(df: DataFrame, lookup_df: DataFrame, on: str) -> PrefilterResult:
    """Split `df`, without shuffling it, by whether `lookup_df` may contain the join key `on`.

    The key must have the same type on both sides, and null keys never match. `lookup_df` is read
    more than once, so it should be materialized.
    """
    max_blocks = BROADCAST_BYTES.of(df.sparkSession) // fixed_width_bytes(
        1, 1 + len(_WORD_COLUMNS)
    )
    n_blocks = max(1, min(lookup_df.count() // _KEYS_PER_BLOCK, max_blocks))
    block_expr = f"pmod(xxhash64({on}), {n_blocks})"
    bit_masks = {
        word: f"shiftleft(1L, int(shiftright(xxhash64({on}, 1), {6 * index}) & 63))"
        for index, word in enumerate(_WORD_COLUMNS)
    }
    bloom_filter = lookup_df.groupBy(*aliased_columns(_block=block_expr)).agg(
        *aliased_columns(
            **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
        )
    )
    probed = df.join(broadcast(bloom_filter), expr(f"{block_expr} = _block"), "left")
    bit_checks = (f"({word} & {mask}) != 0" for word, mask in bit_masks.items())
    might_match = f"coalesce({all_of(bit_checks)} AND {on} IS NOT NULL, FALSE)"
    return PrefilterResult(
        *(
            probed.filter(condition).drop("_block", *_WORD_COLUMNS)
            for condition in (might_match, f"NOT {might_match}")
        )
    )
