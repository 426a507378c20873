"""Attribute each order to at most one campaign, so overlapping windows do not double-count it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_engine.functions.order_rules import ORDER_VALUE, sum_money
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.operators.calendar import MEMBER_KEY, CampaignCalendar
from campaign_engine.operators.experiments import IS_TEST

# Attribution depends only on customer and day. Keying on the day also reduces guest account skew.
_CUSTOMER_DAY = ["enterprise_id", "order_day"]


def attribute_orders(
    audiences: DataFrame, calendar: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per order with its number of matching sends and its attributed campaign.

    A send matches the customer's orders within the campaign window; holdouts never match.
    Attribution is last-touch, with same-day ties broken by the lowest campaign id.
    """
    attributions = (
        CampaignCalendar(calendar, carried=["window_start"])
        .orders_in_windows(orders)
        .select(
            *_CUSTOMER_DAY,
            "campaign_id",
            *aliased_columns(days="datediff(order_day, window_start)"),
        )
        .distinct()
        .join(audiences.filter(IS_TEST).select(*MEMBER_KEY).distinct(), MEMBER_KEY)
        .groupBy(*_CUSTOMER_DAY)
        .agg(
            *aliased_columns(
                winner="min(struct(days, campaign_id))", n_claims="count(*)"
            )
        )
    )
    return (
        orders.withColumns(column_map(order_day="date(order_date)"))
        .join(attributions, _CUSTOMER_DAY, "left")
        .select(
            *("order_id", "enterprise_id", "winner.campaign_id"),
            *aliased_columns(
                n_claims="int(coalesce(n_claims, 0))",
                days_after_send="winner.days",
                revenue=f"CAST(coalesce({ORDER_VALUE}, 0) AS decimal(18, 2))",
            ),
        )
    )


def summarize_attribution(attributed_orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by campaign; unattributed orders have a null `campaign_id`."""
    totals = aliased_columns(n_orders="count(*)", revenue=sum_money("revenue"))
    return attributed_orders.groupBy("campaign_id").agg(*totals)
