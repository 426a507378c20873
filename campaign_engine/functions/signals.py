"""The three signal groups used for score attribution, known to marketers as score drivers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from campaign_engine.columns import ACTIVITY_FLAGS, BASE_SCORE, SEASONAL_FLAGS
from campaign_engine.functions.numeric import SHARE_DECIMALS, mean_of_rounded
from campaign_engine.functions.sql import case_when, literal


@dataclass(frozen=True)
class SignalGroup:
    name: str
    title: str
    features: tuple[str, ...]
    share_column: str


SIGNAL_GROUPS = (
    SignalGroup(
        "health", "Customer Health Score", (BASE_SCORE,), "base_score_contribution_pct"
    ),
    SignalGroup(
        "seasonal",
        "Seasonal Return Signal",
        SEASONAL_FLAGS,
        "recent_behavior_contribution_pct",
    ),
    SignalGroup(
        "activity",
        "Recent Activity Signal",
        ACTIVITY_FLAGS,
        "momentum_contribution_pct",
    ),
)

SHARE_COLUMNS = tuple(group.share_column for group in SIGNAL_GROUPS)

# Short report aliases for the contribution shares, both per customer and as aggregate means.
SHARE_COLUMN_ALIASES = {
    f"{group.name}_pct": group.share_column for group in SIGNAL_GROUPS
}
MEAN_SHARES = {
    f"avg_{group.name}": mean_of_rounded(group.share_column, SHARE_DECIMALS)
    for group in SIGNAL_GROUPS
}


def get_signal_group(name: str) -> SignalGroup:
    """Look up a signal group by its short name or title."""
    for group in SIGNAL_GROUPS:
        if name in (group.name, group.title):
            return group
    raise ValueError(
        f"Unknown signal {name!r}; choose from {[g.name for g in SIGNAL_GROUPS]}"
    )


def greatest(values: Sequence[str]) -> str:
    return f"greatest({', '.join(values)})"


def is_dominant_group(group: SignalGroup) -> str:
    """Return a predicate for `group` having the largest share of the score, including ties."""
    return f"({group.share_column} = {greatest(SHARE_COLUMNS)})"


def dominant_group_title(values: Sequence[str]) -> str:
    """Return the title of the group with the largest value, breaking ties by group order."""
    return case_when(
        (f"{value} = {greatest(values)}", literal(group.title))
        for group, value in zip(SIGNAL_GROUPS, values, strict=True)
    )
