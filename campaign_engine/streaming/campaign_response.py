"""Track each campaign's daily orders, new converters and revenue for test and holdout segments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.order_rules import sum_money
from campaign_engine.functions.sql import explode_rows, column_map, aliased_columns
from campaign_engine.operators.calendar import MEMBER_KEY, CampaignCalendar
from campaign_engine.operators.joins import join_lookup
from campaign_engine.sources.change_log import ChangeLog
from campaign_engine.sources.keyed_state import KeyedState
from campaign_engine.streaming.job import ORDER_FACT_COLUMNS, StreamJob
from campaign_engine.workspace import materialize

MEMBERS_SCHEMA = {
    "campaign_id": "bigint",
    "enterprise_id": "bigint",
    "segment": "string",
}
FIRST_ORDER_DAYS_SCHEMA = {**MEMBERS_SCHEMA, "order_day": "date"}
DAILY_RESPONSE_SCHEMA = {
    "campaign_id": "bigint",
    "segment": "string",
    "order_day": "date",
    "n_orders": "bigint",
    "new_converters": "bigint",
    "revenue": "decimal(18,2)",
}


class CampaignResponseJob(StreamJob):
    """Joins streaming orders to the static campaign audiences and calendar.

    The daily table is a sum of increments. When a late-arriving order is a member's earliest, the
    increment retracts one new converter from the previously recorded day and adds one to the
    earlier day.

    Members and their first order days are keyed by campaign, so a batch reads only its own
    campaigns. A campaign's audience is snapshotted at the first job startup that includes it.
    """

    tables = {"order_headers": ORDER_FACT_COLUMNS}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        audiences: DataFrame,
        calendar: DataFrame,
    ):
        super().__init__(spark, folder)
        self.calendar = CampaignCalendar(calendar)
        state_by_campaign = partial(KeyedState, spark, key="campaign_id")
        self.members = state_by_campaign(f"{folder}/members", MEMBERS_SCHEMA)
        stored_campaigns = materialize(
            self.members.read().select("campaign_id").distinct()
        )
        members = audiences.select(*MEMBERS_SCHEMA)
        new_members = join_lookup(
            members, stored_campaigns, "campaign_id", "left_anti", copies_matter=False
        )
        self.members.write(
            new_members.dropDuplicates(MEMBER_KEY), self.members.n_batches()
        )
        self.first_days = state_by_campaign(
            f"{folder}/first_days", FIRST_ORDER_DAYS_SCHEMA, merge=_get_first_order_days
        )
        self.daily = ChangeLog(
            spark, f"{folder}/daily", DAILY_RESPONSE_SCHEMA, _sum_increments
        )

    def events(self, orders: DataFrame) -> DataFrame:
        return orders.select(*ORDER_FACT_COLUMNS)

    def apply(self, events: DataFrame, batch: int) -> None:
        daily_orders = materialize(
            self.calendar.orders_in_windows(events)
            .groupBy(*MEMBER_KEY, "order_day")
            .agg(
                *aliased_columns(n_orders="count(*)", revenue=sum_money("order_value"))
            )
        )
        member_orders = materialize(
            daily_orders.join(self.members.lookup(daily_orders), MEMBER_KEY)
        )
        self.first_days.write(_get_first_order_days(member_orders), batch)
        converter_deltas = _get_first_order_day_changes(
            self.first_days.lookup(member_orders, before=batch), member_orders
        )
        self.daily.write(
            _sum_increments(
                member_orders.unionByName(converter_deltas, allowMissingColumns=True)
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self.daily.read()


def _get_first_order_days(days: DataFrame) -> DataFrame:
    return days.groupBy(*MEMBERS_SCHEMA).agg(
        *aliased_columns(order_day="min(order_day)")
    )


def _get_first_order_day_changes(
    prior_first_days: DataFrame, new_orders: DataFrame
) -> DataFrame:
    known_days = prior_first_days.join(new_orders, MEMBER_KEY, "left_semi").withColumns(
        column_map(known_day="order_day")
    )
    delta_rows_expr = explode_rows(
        [
            {"order_day": "first_day", "new_converters": "1"},
            {"order_day": "former_day", "new_converters": "-1"},
        ]
    )
    return (
        new_orders.unionByName(known_days, allowMissingColumns=True)
        .groupBy(*MEMBER_KEY, "segment")
        .agg(*aliased_columns(first_day="min(order_day)", former_day="min(known_day)"))
        .filter("former_day IS NULL OR first_day < former_day")
        .selectExpr("campaign_id", "segment", delta_rows_expr)
        .filter("order_day IS NOT NULL")
    )


def _sum_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("campaign_id", "segment", "order_day").agg(
        *aliased_columns(
            n_orders="coalesce(sum(n_orders), 0)",
            new_converters="coalesce(sum(new_converters), 0)",
            revenue=sum_money("revenue"),
        )
    )
