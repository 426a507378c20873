"""Order classification and per-customer aggregates of order history."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from campaign_engine.functions.order_rules import (
    IS_CANCELLATION,
    IS_REPLENISHMENT,
    NON_CONSUMER_SOURCES,
    ORDER_VALUE,
    DormancyRules,
    start_of_day,
    sum_money,
)
from campaign_engine.functions.sql import (
    column_map,
    case_when,
    literal,
    aliased_columns,
    is_in,
)
from campaign_engine.functions.windows import month_number
from campaign_engine.operators.joins import join_lookup
from campaign_engine.session import ORDERS_PER_TASK

EXCLUSION_FLAGS = ("is_replenishment", "is_cancelled", "is_subscription")


def excluded_orders(
    payments: DataFrame,
    adjustments: DataFrame,
    line_items: DataFrame,
    subscription_skus: DataFrame,
) -> DataFrame:
    """Return one row per auto-replenishment, cancelled or subscription order."""
    subscription_items_df = join_lookup(
        line_items.select("sku", "order_id"),
        subscription_skus,
        "sku",
        "left_semi",
        copies_matter=False,
    )
    source_dfs = (
        payments.filter(IS_REPLENISHMENT),
        adjustments.filter(IS_CANCELLATION).select(
            *aliased_columns(order_id="original_order_id")
        ),
        subscription_items_df,
    )
    tagged_dfs = (
        df.select("order_id", *aliased_columns(kind=str(kind)))
        for kind, df in enumerate(source_dfs)
    )
    flags = {
        name: f"bool_or(kind = {kind})" for kind, name in enumerate(EXCLUSION_FLAGS)
    }
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*aliased_columns(**flags))
    )


def classify_orders(
    headers: DataFrame,
    excluded_df: DataFrame,
    excluded_sources: Sequence[str] = NON_CONSUMER_SOURCES,
) -> DataFrame:
    """Return the orders of known customers with `order_value` and `is_genuine` added.

    An order is genuine if a consumer chose to place it: its source is known and not internal or
    bulk, and it is not among the `excluded_orders`.

    When these orders are aggregated by customer, most rows in a task belong to distinct
    customers, each with its own aggregation buffer. To bound task memory, the orders are counted
    and repartitioned by their unique id, at about `ORDERS_PER_TASK` per task. This also avoids
    skew from guest accounts.
    """
    is_consumer_order = (
        f"order_source IS NOT NULL AND NOT {is_in('order_source', excluded_sources)}"
    )
    n_partitions = math.ceil(headers.count() / ORDERS_PER_TASK.of(headers.sparkSession))
    if n_partitions > 1:
        headers, excluded_df = (
            df.repartition(n_partitions, "order_id") for df in (headers, excluded_df)
        )
    return (
        headers.filter("enterprise_id IS NOT NULL")
        .join(
            excluded_df.select("order_id", *aliased_columns(_excluded="TRUE")),
            "order_id",
            "left",
        )
        .withColumns(
            column_map(
                order_value=ORDER_VALUE,
                is_genuine=f"{is_consumer_order} AND _excluded IS NULL",
            )
        )
        .drop("_excluded")
    )


def order_totals(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate count, value and latest date of each group's genuine orders, plus gross totals."""
    return orders.groupBy(*by).agg(
        *aliased_columns(
            gross_orders="count(*)",
            gross_value=sum_money("order_value"),
            n_orders="count_if(is_genuine)",
            lifetime_value=sum_money("if(is_genuine, order_value, NULL)"),
            last_order_date="max(if(is_genuine, order_date, NULL))",
        )
    )


def lifetime_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the lifetime columns of the customer file from classified orders."""
    return order_totals(orders, ["enterprise_id"]).select(
        *("enterprise_id", "gross_orders", "gross_value"),
        *aliased_columns(
            total_orders_lifetime="n_orders",
            lifetime_value="lifetime_value",
            days_since_last_order=f"datediff({literal(as_of)}, date(last_order_date))",
        ),
    )


def customer_return_rates(
    headers: DataFrame, rules: DormancyRules, follow_up_months: int = 12
) -> DataFrame:
    """Compute the repurchase rate in the last `follow_up_months`, by prior months of dormancy."""
    start = start_of_day(rules.as_of, -follow_up_months)
    end = start_of_day(rules.as_of)
    status = case_when(
        [
            (f"months_dormant < {rules.min_months}", "'active'"),
            (f"months_dormant <= {rules.max_months}", "'dormant'"),
        ],
        "'lapsed'",
    )
    return (
        headers.filter(f"enterprise_id IS NOT NULL AND order_date < {end}")
        .groupBy("enterprise_id")
        .agg(
            *aliased_columns(
                last_seen=f"max(order_date) FILTER (WHERE order_date < {start})",
                returned=f"bool_or(order_date >= {start})",
            )
        )
        .filter("last_seen IS NOT NULL")
        .withColumns(
            column_map(
                months_dormant=f"{month_number(start)} - {month_number('last_seen')}"
            )
        )
        .groupBy("months_dormant", *aliased_columns(status=status))
        .agg(
            *aliased_columns(
                n_customers="count(*)",
                n_returned="count_if(returned)",
                return_rate="count_if(returned) / count(*)",
            )
        )
    )
