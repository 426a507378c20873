"""Joins on potentially skewed keys, such as a gift-wrap SKU, placeholder email or mail drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from campaign_engine.functions.sql import column_map
from campaign_engine.session import BROADCAST_BYTES, ROWS_PER_KEY

# A key outside the 4,096 most frequent holds under 1/4,096 of the rows, as does each salt of a
# hot key.
MAX_HOT_KEYS = 4096
MAX_SALTS = 4096

_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    table_bytes: int | None = None,
    copies_matter: bool = True,
) -> DataFrame:
    """Join `df` to `lookup` with a broadcast join if it is small enough, otherwise a salted join.

    Unless `table_bytes` is given, `lookup` is scanned to estimate its size, so it should be cheap
    to read. Duplicate rows get the same salt; if duplicates do not affect the result, pass
    `copies_matter=False` to deduplicate `df` before the salted join.
    """
    if _fits_broadcast(lookup, table_bytes):
        return df.join(broadcast(lookup), on, how)
    return salted_join(df if copies_matter else df.distinct(), lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left-sided shuffle join, salting the hot keys and null keys of `df`.

    Only the `lookup` rows for hot keys are replicated, once per salt. `df` is scanned twice.
    """
    max_rows_per_key = ROWS_PER_KEY.of(df.sparkSession)
    hot_keys = broadcast(
        df.groupBy(on)
        .count()
        .filter(f"count > {max_rows_per_key}")
        .orderBy(desc("count"), on)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            on, f"least(ceil(count / {max_rows_per_key}), {MAX_SALTS}) AS _salts"
        )
    )
    n_salts = f"if({on} IS NULL, {MAX_SALTS}, coalesce(_salts, 1))"
    salted = df.join(hot_keys, on, "left").withColumns(
        column_map(_salt=f"pmod(xxhash64({', '.join(df.columns)}), {n_salts})")
    )
    replicated = lookup.join(hot_keys, on, "left").withColumns(
        column_map(_salt="explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [on, "_salt"], how)
        .drop("_salt")
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the hash table size of a DataFrame of scalar columns, including string data."""
    string_sizes = [
        f"coalesce(octet_length({c}), 0)" for c, dtype in df.dtypes if dtype == "string"
    ]
    row_size = " + ".join([f"{fixed_width_bytes(1, len(df.columns))}L", *string_sizes])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def fixed_width_bytes(n_rows: int, n_columns: int) -> int:
    return n_rows * (_BYTES_PER_ROW + _BYTES_PER_FIELD * n_columns)


def _fits_broadcast(df: DataFrame, known_bytes: int | None) -> bool:
    size_bytes = estimate_table_bytes(df) if known_bytes is None else known_bytes
    return size_bytes <= BROADCAST_BYTES.of(df.sparkSession)
