"""Deterministic, size-bounded sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.llm.expressions import uniform_hash
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import window_clause
from campaign_engine.workspace import materialize


def sample_per_label(
    df: DataFrame, label_col: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` distinct `key` values per label, taking the lowest seeded hashes.

    Each label is prefiltered to about twice `sample_size` keys before the ranking shuffle, so the
    cost of ranking does not depend on label frequency. Rows with a null label or key are dropped.
    """
    hashed_df = (
        df.select(label_col, key)
        .dropna()
        .withColumns(column_map(draw=uniform_hash(seed, key)))
    )
    thresholds_df = hashed_df.groupBy(label_col).agg(
        *aliased_columns(cut=f"{2 * sample_size + 50} / approx_count_distinct(draw)")
    )
    return (
        join_lookup(
            hashed_df, materialize(thresholds_df), label_col, copies_matter=False
        )
        .filter("draw <= cut")
        .distinct()
        .withColumns(
            column_map(
                place=f"row_number() {window_clause([label_col], f'draw, {key}')}"
            )
        )
        .filter(f"place <= {sample_size}")
        .select(label_col, key)
    )
