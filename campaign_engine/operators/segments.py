"""Customer segments for targeted messaging. Inputs must include the signal share columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campaign_engine.frames import create_local_df
from campaign_engine.functions.numeric import MEAN_SCORE
from campaign_engine.functions.outcomes import CONVERSION_RATE, N_CONVERTERS
from campaign_engine.functions.signals import (
    MEAN_SHARES,
    SHARE_COLUMNS,
    SIGNAL_GROUPS,
    dominant_group_title,
    is_dominant_group,
    get_signal_group,
)
from campaign_engine.functions.sql import (
    all_of,
    column_map,
    literal,
    aliased_columns,
    is_in,
)
from campaign_engine.functions.tiers import TIERS
from campaign_engine.operators.ordering import window_clause

ALL_TIERS = "All"
ANY_SIGNAL = "Any"


def select_segment(
    ranked: DataFrame,
    tiers: Sequence[str] = (),
    signal: str = ANY_SIGNAL,
    min_score: float = 0.0,
) -> DataFrame:
    """Filter customers by `tiers` (all if empty), dominant `signal` and `min_score` (inclusive)."""
    unknown_tiers = [tier for tier in tiers if tier not in TIERS]
    if unknown_tiers:
        raise ValueError(f"Unknown tiers {unknown_tiers}; choose from {list(TIERS)}")
    conditions = [f"predicted_score >= {literal(min_score)}"]
    if tiers:
        conditions.append(is_in("campaign_tier", tiers))
    if signal != ANY_SIGNAL:
        conditions.append(is_dominant_group(get_signal_group(signal)))
    return ranked.filter(all_of(conditions))


def segment_profile(segment: DataFrame) -> DataFrame:
    """Return a single row with the segment's size, score range and mean shares."""
    score_range = {
        "min_score": "min(predicted_score)",
        "max_score": "max(predicted_score)",
    }
    return segment.select(
        *aliased_columns(n_customers="count(*)", **score_range, **MEAN_SHARES)
    )


def segment_overview(ranked: DataFrame) -> DataFrame:
    """Return the size and mean shares of every combination of tier and dominant signal."""
    dominance_flags = {group.name: is_dominant_group(group) for group in SIGNAL_GROUPS}
    driver_exprs = ", ".join(
        f"if({name}, {literal(name)}, NULL)" for name in dominance_flags
    )
    weighted_means = {name: f"sum({name} * size) / sum(size)" for name in MEAN_SHARES}
    segments = (
        ranked.groupBy("campaign_tier", *aliased_columns(**dominance_flags))
        .agg(*aliased_columns(size="count(*)", **MEAN_SHARES))
        .withColumns(
            column_map(
                campaign_tier=f"explode(array(campaign_tier, {literal(ALL_TIERS)}))"
            )
        )
        .withColumns(
            column_map(driver=f"explode(array({driver_exprs}, {literal(ANY_SIGNAL)}))")
        )
        .groupBy("campaign_tier", "driver")
        .agg(*aliased_columns(n_customers="sum(size)", **weighted_means))
    )
    segment_keys = create_local_df(
        ranked.sparkSession,
        product((*TIERS, ALL_TIERS), (*dominance_flags, ANY_SIGNAL)),
        "campaign_tier string, driver string",
    )
    return segment_keys.join(broadcast(segments), segment_keys.columns, "left").fillna(
        {"n_customers": 0}
    )


def top_decile_by_signal(ranked: DataFrame) -> DataFrame:
    """Summarize decile 1 by dominant signal."""
    return (
        ranked.filter("model_decile = 1")
        .groupBy(*aliased_columns(dominant_driver=dominant_group_title(SHARE_COLUMNS)))
        .agg(
            *aliased_columns(
                n_customers="count(*)",
                share_of_decile=f"count(*) / sum(count(*)) {window_clause()}",
                avg_score=MEAN_SCORE,
                n_converters=N_CONVERTERS,
                conversion_rate=CONVERSION_RATE,
            )
        )
    )
