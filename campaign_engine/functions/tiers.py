"""Mapping from score deciles to campaign tiers.

The Suppress tier only indicates a low score. It is unrelated to the suppression list.
"""

from __future__ import annotations

from campaign_engine.functions.sql import case_when, literal

# Inclusive upper decile bound of each tier, ordered from best to worst.
MAX_DECILE_BY_TIER = {"Priority": 1, "High Reach": 3, "Broad Reach": 6, "Suppress": 10}

TIERS = tuple(MAX_DECILE_BY_TIER)
SEND_TIERS = TIERS[:3]

CAMPAIGN_TIER = case_when(
    (f"model_decile <= {max_decile}", literal(tier))
    for tier, max_decile in MAX_DECILE_BY_TIER.items()
)
TIER_ORDER = f"int(array_position({literal(TIERS)}, campaign_tier))"
IN_SEND_TIERS = f"(model_decile <= {MAX_DECILE_BY_TIER[SEND_TIERS[-1]]})"
