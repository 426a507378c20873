"""Incrementally maintain each customer's order count, lifetime value and dormancy status."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.frames import run_concurrently
from campaign_engine.functions.order_rules import (
    IS_CANCELLATION,
    ORDER_VALUE,
    DormancyRules,
    sum_money,
)
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import window_clause
from campaign_engine.sources.keyed_state import KeyedState
from campaign_engine.streaming.job import (
    ORDER_FACT_COLUMNS,
    StreamJob,
    lookup_customer_state,
)
from campaign_engine.workspace import materialize

LEDGER_SCHEMA = {
    "order_id": "bigint",
    "enterprise_id": "bigint",
    "order_date": "timestamp_ntz",
    "order_value": "decimal(13,2)",
}
CUSTOMER_VALUES_SCHEMA = {
    "enterprise_id": "bigint",
    "n_orders": "bigint",
    "n_cancelled": "bigint",
    "lifetime_value": "decimal(18,2)",
    "last_order_date": "timestamp_ntz",
    "batch": "bigint",
    "restates": "boolean",
}

# In the event stream, cancellation rows have only `order_id` set.
_IS_ORDER = "enterprise_id IS NOT NULL"

# Orders from the same hour have nearby ids, so bucket every 32 ids into one key and one page.
_ORDER_BUCKET_EXPR = "shiftright(order_id, 5)"


class CustomerValueJob(StreamJob):
    """Adds new orders to each customer's totals and subtracts cancelled ones.

    Cancelling the latest order moves the last order date back, which a running aggregate cannot
    do. Only in that case, and only if the batch has no later order, is the customer restated
    (recomputed from their order history). Guest accounts order in every batch, so they rarely are.

    Orders are stored twice: in `ledger` keyed by order id and in `histories` keyed by customer.
    Every state read is a keyed lookup of the batch's own orders or customers.
    """

    tables = {
        "order_headers": ORDER_FACT_COLUMNS,
        "order_adjustments": ("original_order_id", "adjustment_type"),
    }

    def __init__(self, spark: SparkSession, folder: str, rules: DormancyRules):
        super().__init__(spark, folder)
        self.rules = rules
        state_by_order = partial(KeyedState, spark, key=_ORDER_BUCKET_EXPR)
        state_by_customer = partial(KeyedState, spark, key="enterprise_id")
        self.ledger = state_by_order(f"{folder}/ledger", LEDGER_SCHEMA)
        self.cancelled = state_by_order(f"{folder}/cancelled", {"order_id": "bigint"})
        self.histories = state_by_customer(f"{folder}/histories", LEDGER_SCHEMA)
        self.values = state_by_customer(
            f"{folder}/customers", CUSTOMER_VALUES_SCHEMA, merge=_sum_since_restatement
        )

    def events(self, orders: DataFrame, adjustments: DataFrame) -> DataFrame:
        placed_orders = orders.filter(_IS_ORDER).select(
            "order_id",
            "enterprise_id",
            "order_date",
            *aliased_columns(order_value=ORDER_VALUE),
        )
        cancellations = adjustments.filter(IS_CANCELLATION).select(
            *aliased_columns(order_id="original_order_id")
        )
        return placed_orders.unionByName(
            cancellations.dropna(), allowMissingColumns=True
        )

    def apply(self, events: DataFrame, batch: int) -> None:
        orders, _, cancellation_deltas = run_concurrently(
            self.spark,
            partial(self.ledger.write, events.filter(_IS_ORDER), batch),
            partial(self.histories.write, events.filter(_IS_ORDER), batch),
            partial(self._cancel, events.filter(f"NOT {_IS_ORDER}"), batch),
        )
        entries = materialize(self._totals(orders, batch, restates=False))
        if not cancellation_deltas.isEmpty():
            corrections = self._corrections(cancellation_deltas, entries, batch)
            entries = entries.unionByName(corrections, allowMissingColumns=True)
        self.values.write(entries.withColumns(column_map(batch=str(batch))), batch)

    def read(self) -> DataFrame:
        return self._with_status(self.values.entries())

    def read_for(self, customers: DataFrame) -> DataFrame:
        """Like `read`, but only for the given `enterprise_id`s. Cost scales with their number."""
        return self._with_status(lookup_customer_state(self.values, customers))

    def _with_status(self, entries: DataFrame) -> DataFrame:
        totals = _sum_since_restatement(entries).drop("batch", "restates")
        return totals.withColumns(column_map(status=self.rules.status()))

    def _cancel(self, cancellations: DataFrame, batch: int) -> DataFrame:
        """Record new cancellations and return per-customer deltas for orders in earlier batches."""
        order_ids = cancellations.select("order_id").distinct()
        seen_ids = self.cancelled.lookup(order_ids, before=batch)
        new_ids = self.cancelled.write(
            order_ids.join(seen_ids, "order_id", "left_anti"), batch
        )
        return _aggregate_cancellations(
            self.ledger.lookup(new_ids, before=batch).join(
                new_ids, "order_id", "left_semi"
            )
        )

    def _corrections(
        self, cancellation_deltas: DataFrame, batch_totals: DataFrame, batch: int
    ) -> DataFrame:
        """Return each affected customer's reversal, or totals recomputed from their past orders."""
        entries = lookup_customer_state(self.values, cancellation_deltas, before=batch)
        reversals = _build_reversals(
            cancellation_deltas, _sum_since_restatement(entries), batch_totals
        )
        restated_ids = reversals.filter("restates").select("enterprise_id")
        histories = self.histories.lookup(restated_ids, before=batch)
        orders = materialize(join_lookup(histories, restated_ids, "enterprise_id"))
        restated_totals = self._totals(orders, batch, restates=True)
        return restated_totals.unionByName(
            reversals.filter("NOT restates"), allowMissingColumns=True
        )

    def _totals(self, orders: DataFrame, batch: int, restates: bool) -> DataFrame:
        cancelled_ids = self.cancelled.lookup(orders, before=batch + 1)
        return (
            orders.join(
                cancelled_ids.withColumns(column_map(cancelled="TRUE")),
                "order_id",
                "left",
            )
            .groupBy("enterprise_id")
            .agg(
                *aliased_columns(
                    n_orders="count_if(cancelled IS NULL)",
                    n_cancelled="count(cancelled)",
                    lifetime_value=sum_money("if(cancelled, NULL, order_value)"),
                    last_order_date="max(if(cancelled, NULL, order_date))",
                    restates=literal(restates),
                )
            )
        )


def _aggregate_cancellations(cancelled_orders: DataFrame) -> DataFrame:
    """Aggregate cancelled orders into deltas to each customer's totals."""
    return materialize(
        cancelled_orders.groupBy("enterprise_id").agg(
            *aliased_columns(
                n_orders="-count(*)",
                n_cancelled="count(*)",
                lifetime_value=sum_money("-order_value"),
                latest_lost="max(order_date)",
            )
        )
    )


def _build_reversals(
    cancellation_deltas: DataFrame, prior_totals: DataFrame, batch_totals: DataFrame
) -> DataFrame:
    """Flag the deltas that cancel a customer's latest order with no new order to replace it."""
    restates = (
        "latest_lost = last_order_date AND coalesce(latest_added < latest_lost, TRUE)"
    )
    latest_in_batch = batch_totals.select(
        "enterprise_id", *aliased_columns(latest_added="last_order_date")
    )
    return materialize(
        cancellation_deltas.join(
            prior_totals.select("enterprise_id", "last_order_date"), "enterprise_id"
        )
        .join(latest_in_batch, "enterprise_id", "left")
        .withColumns(column_map(restates=f"coalesce({restates}, FALSE)"))
        .drop("latest_lost", "latest_added", "last_order_date")
    )


def _sum_since_restatement(entries: DataFrame) -> DataFrame:
    """Sum each customer's entries (at most two per sorted run) from their last restatement on."""
    last_restated_batch = (
        f"max(if(restates, batch, -1)) {window_clause(['enterprise_id'])}"
    )
    return (
        entries.withColumns(column_map(restated_in=last_restated_batch))
        .filter("batch >= restated_in")
        .groupBy("enterprise_id")
        .agg(
            *aliased_columns(
                n_orders="sum(n_orders)",
                n_cancelled="sum(n_cancelled)",
                lifetime_value=sum_money("lifetime_value"),
                last_order_date="max(last_order_date)",
                batch="max(batch)",
                restates="bool_or(restates)",
            )
        )
    )
