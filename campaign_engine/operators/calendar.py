"""Join audiences and orders to the campaign calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from campaign_engine.columns import OUTCOME
from campaign_engine.functions.order_rules import ORDER_VALUE
from campaign_engine.functions.sql import (
    explode_rows,
    column_map,
    literal,
    aliased_columns,
)
from campaign_engine.functions.windows import flag_date_ranges
from campaign_engine.operators.joins import fixed_width_bytes, join_lookup

MEMBER_KEY = ["campaign_id", "enterprise_id"]

_FLAG_DATE_RANGES = flag_date_ranges("window_start", "window_end")


class CampaignCalendar:
    """The campaign calendar, with its size estimated once to decide whether joins broadcast it.

    Orders are joined to campaigns by calendar day. This turns the range join into an equi-join
    and keeps the customer id out of the join key, so a guest account's orders are not shuffled
    into one partition.
    """

    def __init__(self, calendar: DataFrame, carried: Sequence[str] = ()):
        """`carried` lists extra calendar columns to pass through alongside the campaign id."""
        self._identity = ["campaign_id", *carried]
        columns = dict.fromkeys(
            [*self._identity, "channel", "window_start", "window_end"]
        )
        self._campaigns = calendar.select(*columns)
        n_days = " + ".join(
            f"abs(datediff({end}, {start})) + 1L"
            for start, end in _FLAG_DATE_RANGES.values()
        )
        size_bytes = f"({n_days}) * {fixed_width_bytes(1, len(_FLAG_DATE_RANGES) + 2)} + octet_length(channel)"
        self._most_bytes = calendar.selectExpr(
            f"coalesce(sum({size_bytes}), 0)"
        ).first()[0]

    def members(self, audiences: DataFrame) -> DataFrame:
        """Return the deduplicated members of known campaigns, with campaign channel and window."""
        deduplicated = audiences.dropDuplicates(MEMBER_KEY)
        return join_lookup(
            deduplicated, self._campaigns, "campaign_id", table_bytes=self._most_bytes
        )

    def days(self, flags: Sequence[str]) -> DataFrame:
        """Return one row per campaign, `flag` and `order_day` on which an order sets that flag."""
        date_ranges = explode_rows(
            {
                "flag": literal(flag),
                "first_day": _FLAG_DATE_RANGES[flag][0],
                "last_day": _FLAG_DATE_RANGES[flag][1],
            }
            for flag in flags
        )
        return (
            self._campaigns.selectExpr(*self._identity, date_ranges)
            .filter("first_day <= last_day")
            .withColumns(column_map(order_day="explode(sequence(first_day, last_day))"))
            .drop("first_day", "last_day")
        )

    def match(self, orders: DataFrame, days: DataFrame) -> DataFrame:
        """Join orders with a non-null customer and date to `days`, or to a daily aggregate of it."""
        valid_orders = orders.filter(
            "enterprise_id IS NOT NULL AND order_date IS NOT NULL"
        ).select(
            *("order_id", "enterprise_id"),
            *aliased_columns(order_day="date(order_date)", order_value=ORDER_VALUE),
        )
        return join_lookup(
            valid_orders, days, "order_day", table_bytes=self._most_bytes
        )

    def orders_in_windows(self, orders: DataFrame) -> DataFrame:
        """Return one row per order and campaign whose window contains the order date."""
        return self.match(orders, self.days([OUTCOME]).drop("flag"))
