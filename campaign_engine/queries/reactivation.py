"""Identify dormant high-value customers and build the reactivation mailing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.frames import run_concurrently
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.operators import (
    orders,
    reactivation,
    safelist,
    sampling,
    suppression,
)
from campaign_engine.operators.pool_history import pool_history
from campaign_engine.operators.reactivation import CellSizes
from campaign_engine.operators.suppression_history import suppression_dates
from campaign_engine.plans import direct_mail, inputs
from campaign_engine.queries.season import (
    DORMANCY_RULES,
    AS_OF_DATE,
    customer_file,
    get_ranked_customers,
)
from campaign_engine.sources.tables import replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import (
    materialize,
    materialize_as_parquet,
    new_run_folder,
)

CELLS = CellSizes()
WHOLE_FILE_SEED = 43
POOL_FOLLOWED_FROM = date(2024, 6, 1)


def excluded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replenishment, cancelled and subscription orders, which lifetime value excludes."""
    return orders.excluded_orders(
        *Warehouse(spark, data_dir).open(*inputs.EXCLUSION_TABLES)
    )


def customer_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's genuine order count, value and recency, along with gross totals."""
    return orders.lifetime_metrics(
        inputs.load_classified_orders(Warehouse(spark, data_dir)), AS_OF_DATE
    )


def dormancy_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers who reordered within a year, by months of inactivity."""
    return orders.customer_return_rates(
        Warehouse(spark, data_dir)["order_headers"], DORMANCY_RULES
    )


def dormant_high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unsuppressed accounts with 3+ genuine orders totalling over 300, inactive 13-24 months."""
    return _get_dormant_accounts(Warehouse(spark, data_dir))


def reactivation_pool_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dormant high-value pool's entry dates, exit dates and exit reasons."""
    warehouse = Warehouse(spark, data_dir)
    headers, payments, adjustments, *item_tables = warehouse.open(*inputs.ORDER_TABLES)
    always_excluded = orders.excluded_orders(
        payments, adjustments.limit(0), *item_tables
    )
    classified_orders = orders.classify_orders(
        headers, always_excluded, DORMANCY_RULES.excluded_sources
    )
    suppressions = suppression_dates(warehouse["contact_records"], headers)
    history = pool_history(
        classified_orders.filter("is_genuine"),
        adjustments,
        suppressions,
        POOL_FOLLOWED_FROM,
        DORMANCY_RULES,
    )
    return replace_table(history, new_run_folder(spark, "pool_history"))


def reactivation_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each dormant customer to email or direct mail using the latest safelist snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return reactivation.route_by_channel(
        _get_dormant_accounts(warehouse), warehouse["email_safelist"]
    )


def reactivation_tier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dormant customers by score tier, since the two campaign audiences should not overlap."""
    dormant_accounts = _get_dormant_accounts(Warehouse(spark, data_dir))
    return reactivation.tier_overlap(
        dormant_accounts, get_ranked_customers(spark, data_dir)
    )


def reactivation_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sampled non-emailable customers with their address and test/holdout cell."""
    return _write_audience(
        Warehouse(spark, data_dir), new_run_folder(spark, "reactivation")
    )


def test_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the mailing file: the audience's test cell, excluding the holdout."""
    output_dir = new_run_folder(spark, "reactivation")
    _write_audience(Warehouse(spark, data_dir), output_dir)
    return direct_mail.write_mailing_file(
        spark, f"{output_dir}/audience", f"{output_dir}/mailing_file"
    )


def direct_mail_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the suppression list, audience and mailing file; return the count after each filter."""
    output_dir = new_run_folder(spark, "direct_mail")
    return direct_mail.run_direct_mail(
        Warehouse(spark, data_dir), output_dir, DORMANCY_RULES, CELLS
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible sample of exactly 11,211 IDs; return all customers with a sample flag."""
    contacts = Warehouse(spark, data_dir)["contact_records"].filter(
        "enterprise_id IS NOT NULL"
    )
    population = materialize_as_parquet(
        contacts.groupBy("enterprise_id").agg(*aliased_columns(n_records="count(*)"))
    )
    flagged_df = sampling.draw_sample(
        population, "enterprise_id", CELLS.sample_size, CELLS.seed
    )
    replace_table(
        flagged_df.filter("is_drawn").select("enterprise_id"),
        new_run_folder(spark, "sample"),
    )
    return flagged_df


def test_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a random test/holdout split of all customers, using the mailing's ratio."""
    customers = customer_file(spark, data_dir).select("customer_id")
    cells = sampling.assign_cells(
        customers, "customer_id", CELLS.test_share, WHOLE_FILE_SEED
    )
    assignment = cells.select("customer_id", "rand_rank", "segment", "audience_size")
    return replace_table(assignment, new_run_folder(spark, "cells"))


def safelist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses added, re-added and removed in each email safelist snapshot."""
    return safelist.snapshot_changes(Warehouse(spark, data_dir)["email_safelist"])


def _get_dormant_accounts(warehouse: Warehouse) -> DataFrame:
    warehouse.open(*inputs.ORDER_TABLES, "contact_records")
    contacts, headers = warehouse.open(*inputs.SUPPRESSION_TABLES)
    qualifying_df, suppressed_df = run_concurrently(
        warehouse.spark,
        lambda: inputs.qualifying_accounts(warehouse, DORMANCY_RULES),
        lambda: materialize(suppression.suppression_list(contacts, headers)),
    )
    return reactivation.dormant_accounts(qualifying_df, suppressed_df)


def _write_audience(warehouse: Warehouse, output: str) -> DataFrame:
    suppression_path = f"{output}/suppression"
    return direct_mail.build_audience(
        warehouse, suppression_path, f"{output}/audience", DORMANCY_RULES, CELLS
    )
