"""Summary tables for the campaign planning dashboard. Inputs are ranked customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campaign_engine.frames import create_local_df
from campaign_engine.functions.numeric import (
    MEAN_SCORE,
    SCORE_DECIMALS,
    mean_of_rounded,
    ratio_or_zero,
)
from campaign_engine.functions.outcomes import (
    CONVERSION_RATE,
    N_CONVERTERS,
    PLANNING_BASELINE,
)
from campaign_engine.functions.signals import (
    MEAN_SHARES,
    dominant_group_title,
    greatest,
)
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.functions.tiers import IN_SEND_TIERS, TIER_ORDER, TIERS
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.lift import with_lift_band

# Likely buyers are the top 20% by score: at or above the eighth of the nine decile edges.
_LIKELY_BUYER_EDGE = 7


def decile_summary(ranked: DataFrame) -> DataFrame:
    """Return the size, mean score and mean signal shares of each decile."""
    return ranked.groupBy("model_decile").agg(
        *aliased_columns(n_customers="count(*)", avg_score=MEAN_SCORE, **MEAN_SHARES)
    )


def tier_summary(ranked: DataFrame, baseline: float = PLANNING_BASELINE) -> DataFrame:
    """Return each tier's size, converters, conversion rate, lift over `baseline` and signal shares."""
    metrics = {
        "customers": "count(*)",
        "converters": N_CONVERTERS,
        "conversion_rate": CONVERSION_RATE,
    }
    tiers = ranked.groupBy("campaign_tier").agg(
        *aliased_columns(**metrics, **MEAN_SHARES)
    )
    return with_lift_band(tiers, baseline).select(
        "campaign_tier",
        *aliased_columns(tier_order=TIER_ORDER),
        *metrics,
        "lift",
        "lift_band",
        *MEAN_SHARES,
    )


def signal_mix(ranked: DataFrame, by: str) -> DataFrame:
    """Return the mean signal shares and the dominant signal of each group."""
    mean_columns = list(MEAN_SHARES)
    return (
        ranked.groupBy(by)
        .agg(*aliased_columns(**MEAN_SHARES))
        .withColumns(
            column_map(
                dominant_driver=dominant_group_title(mean_columns),
                dominant_pct=greatest(mean_columns),
            )
        )
    )


def signal_mix_by_tier(ranked: DataFrame) -> DataFrame:
    """Return `signal_mix` for every tier, including empty tiers."""
    tiers = create_local_df(ranked.sparkSession, zip(TIERS), "campaign_tier string")
    return tiers.join(
        broadcast(signal_mix(ranked, "campaign_tier")), "campaign_tier", "left"
    )


def budget_efficiency(scored: DataFrame, bands: ScoreBands) -> DataFrame:
    """Compare the send tiers' share of likely buyers with their share of all customers."""
    threshold = (
        f"double({literal(bands.edges[_LIKELY_BUYER_EDGE] if bands.edges else None)})"
    )
    is_likely_buyer = f"predicted_score >= {threshold}"
    return bands.label(scored).select(
        *aliased_columns(
            n_customers="count(*)",
            likely_threshold=threshold,
            top_tiers_list_pct=f"100 * try_divide(count_if({IN_SEND_TIERS}), count(*))",
            top_tiers_capture_pct="100 * "
            + ratio_or_zero(
                f"count_if({is_likely_buyer} AND {IN_SEND_TIERS})",
                f"count_if({is_likely_buyer})",
            ),
            suppress_count=f"count_if(NOT {IN_SEND_TIERS})",
            suppress_pct=f"100 * try_divide(count_if(NOT {IN_SEND_TIERS}), count(*))",
        )
    )


def score_kpis(ranked: DataFrame) -> DataFrame:
    """Return a run's KPIs, including the unscored count. `score_lift` does not use outcomes."""
    top_decile_mean = mean_of_rounded(
        "if(model_decile = 1, predicted_score, NULL)", SCORE_DECIMALS
    )
    return ranked.select(
        *aliased_columns(
            n_scored="count(predicted_score)",
            n_unscored="count_if(predicted_score IS NULL)",
            priority_customers="count_if(model_decile = 1)",
            priority_pct="100 * try_divide(count_if(model_decile = 1), count(predicted_score))",
            score_lift=f"if({MEAN_SCORE} = 0, 0D, {top_decile_mean} / {MEAN_SCORE})",
            min_score="min(predicted_score)",
            max_score="max(predicted_score)",
        )
    )
