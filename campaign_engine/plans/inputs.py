"""Warehouse input views shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from campaign_engine.functions.order_rules import NON_CONSUMER_SOURCES, DormancyRules
from campaign_engine.operators import features, orders, reactivation
from campaign_engine.sources.warehouse import Warehouse

EXCLUSION_TABLES = (
    "order_payments",
    "order_adjustments",
    "order_line_items",
    "subscription_skus",
)
ORDER_TABLES = ("order_headers", *EXCLUSION_TABLES)
SUPPRESSION_TABLES = ("contact_records", "order_headers")
DIRECT_MAIL_TABLES = (*ORDER_TABLES, "contact_records", "email_safelist")
CAMPAIGN_TABLES = ("campaign_audiences", "campaign_calendar", "order_headers")


def load_classified_orders(
    warehouse: Warehouse, excluded_sources: Sequence[str] = NON_CONSUMER_SOURCES
) -> DataFrame:
    headers, *exclusion_dfs = warehouse.open(*ORDER_TABLES)
    return orders.classify_orders(
        headers, orders.excluded_orders(*exclusion_dfs), excluded_sources
    )


def qualifying_accounts(warehouse: Warehouse, rules: DormancyRules) -> DataFrame:
    genuine_orders = load_classified_orders(warehouse, rules.excluded_sources).filter(
        "is_genuine"
    )
    totals = orders.order_totals(genuine_orders, reactivation.ACCOUNT_KEY)
    return reactivation.qualifying_accounts(totals, rules)


def feature_history(warehouse: Warehouse) -> DataFrame:
    return features.feature_history(*warehouse.open(*CAMPAIGN_TABLES))
