"""Rules for identifying genuine consumer orders and dormant high-value customers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from campaign_engine.functions.sql import case_when, literal

# Source codes of internal and bulk orders.
NON_CONSUMER_SOURCES = (
    "030",
    "100",
    "150",
    "430",
    "431",
    "391",
    "392",
    "393",
    "394",
    "348",
    "198",
    "008",
    "014",
    "058",
    "060",
    "074",
    "596",
    "600",
)

IS_REPLENISHMENT = "payment_type = 'REP'"
IS_CANCELLATION = "adjustment_type = 'Cancel'"

# Null if either amount is null, so the order is excluded from sums.
ORDER_VALUE = "(merchandise_amount + shipping_amount)"


def sum_money(amount: str) -> str:
    """Sum a monetary amount as an exact decimal, defaulting to 0 if there are no values."""
    return f"CAST(coalesce(sum({amount}), 0) AS decimal(18, 2))"


@dataclass(frozen=True)
class DormancyRules:
    """Win-back eligibility criteria, evaluated at the start of the `as_of` date."""

    as_of: date
    min_orders: int = 3
    value_over: Decimal = Decimal(300)
    min_months: int = 13
    max_months: int = 24
    excluded_sources: tuple[str, ...] = NON_CONSUMER_SOURCES

    def hurdles(self) -> dict[str, str]:
        """Return the eligibility predicates on a customer's order aggregates, in funnel order."""
        earliest = self._months_ago(self.max_months)
        latest = self._months_ago(self.min_months)
        return {
            "established": f"n_orders >= {literal(self.min_orders)}",
            "high_value": f"lifetime_value > {literal(self.value_over)}",
            "dormant": f"last_order_date BETWEEN {earliest} AND {latest}",
        }

    def status(self) -> str:
        """Classify a customer as active, dormant or lapsed; null if `last_order_date` is null."""
        return case_when(
            [
                (f"last_order_date > {self._months_ago(self.min_months)}", "'active'"),
                (f"last_order_date < {self._months_ago(self.max_months)}", "'lapsed'"),
                ("last_order_date IS NOT NULL", "'dormant'"),
            ]
        )

    def _months_ago(self, months: int) -> str:
        return start_of_day(self.as_of, -months)


def start_of_day(day: date, month_offset: int = 0) -> str:
    """Return the start of `day` shifted by `month_offset`, clamped to the month's last day."""
    return f"CAST(add_months({literal(day)}, {literal(month_offset)}) AS timestamp_ntz)"
