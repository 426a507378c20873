"""Conversion and lift expressions. Outcomes other than 0 and 1 are treated as unknown."""

from __future__ import annotations

from campaign_engine.columns import OUTCOME
from campaign_engine.functions.sql import case_when, literal

HAS_OUTCOME = f"({OUTCOME} IN (0, 1))"
N_CONVERTERS = f"count_if({OUTCOME} = 1)"
N_NON_CONVERTERS = f"count_if({OUTCOME} = 0)"
CONVERSION_RATE = f"try_divide({N_CONVERTERS}, count_if({HAS_OUTCOME}))"

# Baseline conversion rate for campaign planning, and the lift thresholds for above or below plan.
PLANNING_BASELINE = 0.073
ABOVE_PLAN_MIN_LIFT = 1.05
BELOW_PLAN_MAX_LIFT = 0.95

# A customer is predicted to buy when the score is strictly above this threshold.
DECISION_THRESHOLD = 0.5


def lift_over_baseline(rate: str, baseline: float) -> str:
    """Return `rate` / `baseline`. If the baseline is not positive, non-null rates get lift 1."""
    if baseline > 0:
        return f"({rate} / {literal(baseline)})"
    return f"if({rate} IS NULL, NULL, 1D)"


def lift_band(lift: str) -> str:
    return case_when(
        [
            (f"{lift} >= {literal(ABOVE_PLAN_MIN_LIFT)}", "'above'"),
            (f"{lift} <= {literal(BELOW_PLAN_MAX_LIFT)}", "'below'"),
            (f"{lift} IS NOT NULL", "'neutral'"),
        ]
    )


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage, e.g. 0.123 as "12.3%"."""
    return f"concat(format_number({fraction} * 100, '0.0'), '%')"


def format_multiple(lift: str) -> str:
    """Format a lift as a multiplier, e.g. 2.5 as "2.50x"."""
    return f"concat(format_number({lift}, '0.00'), 'x')"
