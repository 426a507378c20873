"""Derive the model's purchase flags and outcome from order headers.

All orders count, regardless of source or status: the flags record that a customer placed an order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from campaign_engine.columns import OUTCOME, PURCHASE_FLAGS
from campaign_engine.functions.sql import any_of, column_map, literal, aliased_columns
from campaign_engine.functions.windows import flag_date_ranges
from campaign_engine.operators.calendar import MEMBER_KEY, CampaignCalendar
from campaign_engine.operators.ordering import window_clause
from campaign_engine.workspace import materialize

FLAGS_AND_OUTCOME = (*PURCHASE_FLAGS, OUTCOME)

# Consecutive campaigns in the calendar share one 64-bit bitmap word per flag.
_BITMAP_WORD_INDEX = "shiftright(_number, 6)"
_BITMAP_BIT_MASK = "shiftleft(1L, _number & 63)"


def with_window_flags(
    customers: DataFrame,
    orders: DataFrame,
    first_day: date,
    last_day: date,
    flags: Sequence[str] = FLAGS_AND_OUTCOME,
) -> DataFrame:
    """Set `flags` on deduplicated customers for one campaign window, using 0 if no orders match."""
    if last_day < first_day:
        raise ValueError(
            f"The window ends on {last_day}, before it starts on {first_day}."
        )
    ranges = flag_date_ranges(literal(first_day), literal(last_day))
    conditions = {
        flag: "date(order_date) BETWEEN {} AND {}".format(*ranges[flag])
        for flag in flags
    }
    customer_flags = (
        orders.filter(any_of(conditions.values()))
        .groupBy(*aliased_columns(customer_id="enterprise_id"))
        .agg(
            *aliased_columns(
                **{flag: f"max(int({cond}))" for flag, cond in conditions.items()}
            )
        )
    )
    return (
        customers.drop(*flags)
        .join(customer_flags, "customer_id", "left")
        .fillna(0, list(flags))
    )


def with_flags_per_window(
    customers: DataFrame, orders: DataFrame, windows: Mapping[int, tuple[date, date]]
) -> DataFrame:
    """Expand deduplicated customers to one row per `campaign_id` in `windows`, with purchase flags.

    The flags are packed into one bitmask per window, so customers are shuffled only once.
    """

    def bitmask_expr(first_day: date, last_day: date) -> str:
        ranges = flag_date_ranges(literal(first_day), literal(last_day))
        conditions = (
            "date(order_date) BETWEEN {} AND {}".format(*ranges[f])
            for f in PURCHASE_FLAGS
        )
        return f"bit_or({' + '.join(f'if({cond}, {1 << n}, 0)' for n, cond in enumerate(conditions))})"

    bitmask_exprs = ", ".join(bitmask_expr(*window) for window in windows.values())
    customer_bitmasks = orders.groupBy(
        *aliased_columns(customer_id="enterprise_id")
    ).agg(*aliased_columns(_bits=f"CAST(array({bitmask_exprs}) AS array<int>)"))
    explode_campaigns = f"posexplode(CAST({literal(list(windows))} AS array<bigint>))"
    bitmask = "coalesce(_bits[_place], 0)"
    flag_exprs = {
        flag: f"int(getbit({bitmask}, {n}))" for n, flag in enumerate(PURCHASE_FLAGS)
    }
    return (
        customers.join(customer_bitmasks, "customer_id", "left")
        .selectExpr("*", f"{explode_campaigns} AS (_place, campaign_id)")
        .withColumns(column_map(**flag_exprs))
        .drop("_bits", "_place")
    )


def feature_history(
    audiences: DataFrame,
    calendar: DataFrame,
    orders: DataFrame,
    flags: Sequence[str] = FLAGS_AND_OUTCOME,
) -> DataFrame:
    """Return every campaign member with the channel, window and `flags` as of that window.

    An order can set flags in many campaigns. To avoid duplicating it per campaign, each calendar
    day holds a bitmap of the campaigns it counts for, and the bitmaps are ORed per customer.
    """
    campaign_index = column_map(
        _number=f"row_number() {window_clause(order='window_start, campaign_id')} - 1"
    )
    campaigns = CampaignCalendar(
        materialize(calendar.withColumns(campaign_index)), ["_number"]
    )
    day_bitmaps = (
        campaigns.days(flags)
        .groupBy("order_day", *aliased_columns(_word=_BITMAP_WORD_INDEX))
        .agg(
            *aliased_columns(
                **{
                    f: f"bit_or(if(flag = {literal(f)}, {_BITMAP_BIT_MASK}, 0))"
                    for f in flags
                }
            )
        )
    )
    customer_bitmaps = (
        campaigns.match(orders, day_bitmaps)
        .groupBy("enterprise_id", "_word")
        .agg(*aliased_columns(**{flag: f"bit_or({flag})" for flag in flags}))
    )
    return (
        campaigns.members(audiences)
        .withColumns(column_map(_word=_BITMAP_WORD_INDEX))
        .join(customer_bitmaps, ["enterprise_id", "_word"], "left")
        .withColumns(
            column_map(
                **{
                    flag: f"if(({flag} & {_BITMAP_BIT_MASK}) != 0, 1, 0)"
                    for flag in flags
                }
            )
        )
        .drop("_word", "_number")
    )


def member_revenue(
    audiences: DataFrame, calendar: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return every campaign member with their outcome and in-window `revenue` (null if none)."""
    campaigns = CampaignCalendar(calendar)
    buyer_revenue = (
        campaigns.orders_in_windows(orders)
        .groupBy(*MEMBER_KEY)
        .agg(*aliased_columns(**{OUTCOME: "1"}, revenue="sum(order_value)"))
    )
    return (
        campaigns.members(audiences)
        .join(buyer_revenue, MEMBER_KEY, "left")
        .fillna({OUTCOME: 0})
    )
