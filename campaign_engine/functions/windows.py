"""Lookback date ranges for the purchase flags, relative to a campaign window."""

from __future__ import annotations

from campaign_engine.columns import ACTIVITY_FLAGS, OUTCOME, SEASONAL_FLAGS


def flag_date_ranges(start_date: str, end_date: str) -> dict[str, tuple[str, str]]:
    """Return the inclusive (start, end) date range for each purchase flag and the outcome."""
    ranges = {}
    for years, flag in enumerate(SEASONAL_FLAGS, start=1):
        ranges[flag] = (
            _months_before(start_date, 12 * years),
            _months_before(end_date, 12 * years),
        )
    for months, flag in enumerate(ACTIVITY_FLAGS, start=1):
        next_start = _months_before(start_date, months - 1)
        ranges[flag] = (
            _months_before(start_date, months),
            f"date_sub({next_start}, 1)",
        )
    ranges[OUTCOME] = (start_date, end_date)
    return ranges


def month_number(timestamp: str) -> str:
    """Return the month index since year 0, so differences count calendar month boundaries."""
    return f"(year({timestamp}) * 12 + month({timestamp}))"


def _months_before(date_expr: str, months: int) -> str:
    return f"add_months({date_expr}, {-months})"
