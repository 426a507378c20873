"""Monthly point-in-time history of the dormant high-value pool.

Each month uses only the rows loaded before it. The tables are scanned once, not once per month:
an order is valid from the month after it was loaded until the month after its first cancellation
was loaded. Orders with the same validity period are aggregated, and each account's periods are
collected into one row, whose size is bounded by the number of months. Monthly totals are computed
from that row, so only the months in which the account qualifies are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from campaign_engine.functions.order_rules import (
    IS_CANCELLATION,
    DormancyRules,
    sum_money,
)
from campaign_engine.functions.sql import (
    all_of,
    column_map,
    case_when,
    literal,
    aliased_columns,
)
from campaign_engine.functions.windows import month_number
from campaign_engine.operators.reactivation import ACCOUNT_KEY


def pool_history(
    orders: DataFrame,
    adjustments: DataFrame,
    suppression_dates: DataFrame,
    start_date: date,
    rules: DormancyRules,
) -> DataFrame:
    """Return one row per continuous pool membership interval, from `start_date` to `rules.as_of`.

    Membership is evaluated monthly. `orders` must hold the orders that are eligible unless
    cancelled. The exit reason is `suppressed`, `returned` (placed a newer order) or `expired`;
    open intervals have a null `left_on`.
    """
    last_month = (
        12 * (rules.as_of.year - start_date.year) + rules.as_of.month - start_date.month
    )

    def snapshot_date_expr(month: str) -> str:
        return f"add_months({literal(start_date)}, {month})"

    def effective_month_expr(loaded_at: str) -> str:
        load_month = f"{month_number(loaded_at)} - {month_number(literal(start_date))}"
        month = f"greatest({load_month} + int(date({loaded_at}) >= {snapshot_date_expr(load_month)}), 0)"
        return f"if({loaded_at} IS NULL, {last_month + 1}, least({month}, {last_month + 1}))"

    cancellations_df = (
        adjustments.filter(IS_CANCELLATION)
        .groupBy(*aliased_columns(order_id="original_order_id"))
        .agg(*aliased_columns(cancelled_at="min(loaded_at)"))
    )
    periods_df = (
        orders.join(cancellations_df, "order_id", "left")
        .groupBy(
            *ACCOUNT_KEY,
            *aliased_columns(
                since=effective_month_expr("loaded_at"),
                ended=effective_month_expr("cancelled_at"),
            ),
        )
        .agg(
            *aliased_columns(
                n="count(*)", value=sum_money("order_value"), newest="max(order_date)"
            )
        )
        .filter("since < ended")
    )
    # Prefilter on upper bounds: no month exceeds an account's order count or total positive value.
    is_high_value = all_of(
        condition for name, condition in rules.hurdles().items() if name != "dormant"
    )
    accounts_df = (
        periods_df.groupBy(*ACCOUNT_KEY)
        .agg(
            *aliased_columns(
                periods="collect_list(struct(since, ended, n, value, newest))",
                n_orders="sum(n)",
                lifetime_value="sum(greatest(value, 0))",
            )
        )
        .filter(is_high_value)
    )

    def active_periods_expr(month: str) -> str:
        return f"filter(periods, period -> period.since <= {month} AND {month} < period.ended)"

    def total_expr(field: str, data_type: str) -> str:
        merge_lambda = (
            f"(so_far, period) -> CAST(so_far + period.{field} AS {data_type})"
        )
        return f"aggregate({active_periods_expr('month')}, CAST(0 AS {data_type}), {merge_lambda})"

    def last_order_expr(month: str) -> str:
        return f"array_max({active_periods_expr(month)}.newest)"

    def cutoff_expr(month: str, lookback_months: int) -> str:
        return f"CAST(add_months({snapshot_date_expr(month)}, {-lookback_months}) AS timestamp_ntz)"

    earliest = cutoff_expr("month", rules.max_months)
    latest = cutoff_expr("month", rules.min_months)
    customers_df = (
        accounts_df.select(
            "enterprise_id",
            "periods",
            *aliased_columns(month=f"explode(sequence(0, {last_month}))"),
        )
        .filter(f"{last_order_expr('month')} BETWEEN {earliest} AND {latest}")
        .withColumns(
            column_map(
                n_orders=total_expr("n", "bigint"),
                lifetime_value=total_expr("value", "decimal(28, 2)"),
                comes_back=f"{last_order_expr('month + 1')} > {cutoff_expr('month + 1', rules.min_months)}",
            )
        )
        .filter(is_high_value)
        .groupBy("enterprise_id", "month")
        .agg(
            *aliased_columns(
                comes_back="bool_or(comes_back)",
                entry_value=sum_money("lifetime_value"),
            )
        )
        .join(suppression_dates, "enterprise_id", "left")
        .withColumns(column_map(blocked_from=effective_month_expr("suppressed_since")))
        .groupBy("enterprise_id", "blocked_from")
        .agg(
            *aliased_columns(
                pool="collect_list(struct(month, entry_value)) FILTER (WHERE month < blocked_from)",
                comebacks="collect_list(month + 1) FILTER (WHERE comes_back)",
            )
        )
    )

    exit_month = f"array_min(array_except(sequence(month, {last_month}), pool.month))"
    exit_reason = case_when(
        [
            ("gone >= blocked_from", "'suppressed'"),
            ("array_contains(comebacks, gone)", "'returned'"),
            ("gone IS NOT NULL", "'expired'"),
        ]
    )
    return (
        customers_df.selectExpr("*", "inline(pool)")
        .filter("NOT array_contains(pool.month, month - 1)")
        .withColumns(column_map(gone=exit_month))
        .select(
            "enterprise_id",
            *aliased_columns(
                entered_on=snapshot_date_expr("month"), entry_value="entry_value"
            ),
            *aliased_columns(
                left_on=snapshot_date_expr("gone"), exit_reason=exit_reason
            ),
        )
    )
