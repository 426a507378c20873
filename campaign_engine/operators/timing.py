"""Time-to-purchase analysis for campaign sends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.operators.ordering import window_clause


def days_to_purchase(members: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Return members whose window started before `as_of`, with `bought` and `days_after_send`.

    The duration runs from `window_start` to the first order on or after it, and is right-censored
    at the day before `as_of`. Orders are first deduplicated to one row per customer and day, which
    limits skew from keys such as guest accounts.
    """
    last_day = literal(as_of - timedelta(days=1))
    order_days = (
        orders.select("enterprise_id", *aliased_columns(order_day="date(order_date)"))
        .filter(f"enterprise_id IS NOT NULL AND order_day <= {last_day}")
        .distinct()
    )
    descending_window = window_clause(
        ["enterprise_id"], "coalesce(order_day, window_start) DESC, order_day DESC"
    )
    return (
        members.filter(f"window_start <= {last_day}")
        .unionByName(order_days, allowMissingColumns=True)
        .withColumns(column_map(next_order_day=f"min(order_day) {descending_window}"))
        .filter("order_day IS NULL")
        .select(
            *members.columns,
            *aliased_columns(
                bought="next_order_day IS NOT NULL",
                days_after_send=f"datediff(coalesce(next_order_day, {last_day}), window_start)",
            ),
        )
    )


def purchase_curves(durations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the cumulative purchase rate per group and day from `days_to_purchase` output.

    Uses the Kaplan-Meier estimator. Members of a recent send are only at risk for as long as they
    have been observed, so they do not bias later days downward.
    """
    at_risk = f"sum(n_bought + n_censored) {window_clause(by, 'days_after_send DESC')}"
    log_survival = (
        f"sum(log1p(-n_bought / n_at_risk)) {window_clause(by, 'days_after_send')}"
    )
    cumulative_rate = f"if(n_bought = n_at_risk, 1, 0 - expm1({log_survival}))"
    return (
        durations.groupBy(*by, "days_after_send")
        .agg(
            *aliased_columns(
                n_bought="count_if(bought)", n_censored="count_if(NOT bought)"
            )
        )
        .select(
            *by,
            "days_after_send",
            *aliased_columns(n_at_risk=at_risk),
            "n_bought",
            "n_censored",
        )
        .withColumns(column_map(cumulative_rate=cumulative_rate))
    )
