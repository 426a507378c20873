"""Queries for suppression lists, suppression reasons and customer record linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.sql import literal
from campaign_engine.operators import linkage, suppression
from campaign_engine.plans.inputs import SUPPRESSION_TABLES
from campaign_engine.plans.suppression import build_suppression, refresh_suppression
from campaign_engine.queries.season import LAST_FULL_BUILD
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import new_run_folder


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the suppression list (invalid/high-density address, employee, deceased)."""
    contacts, orders = Warehouse(spark, data_dir).open(*SUPPRESSION_TABLES)
    return build_suppression(contacts, orders, new_run_folder(spark, "suppression"))


def invalid_address_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address rules each customer violates, so that their records can be corrected."""
    return suppression.find_address_violations(
        Warehouse(spark, data_dir)["contact_records"]
    )


def internal_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who ordered with a company email address."""
    return suppression.find_employees(Warehouse(spark, data_dir)["order_headers"])


def high_density_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses shared by more than three customers, with the customers at each.

    These are likely commercial or mail-forwarding addresses.
    """
    return suppression.find_high_density_addresses(
        Warehouse(spark, data_dir)["contact_records"]
    )


def deceased_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers flagged as deceased, with flagged record counts and first report time."""
    return suppression.deceased_customers(Warehouse(spark, data_dir)["contact_records"])


def suppression_reason_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by combination of suppression reasons to show each rule's impact on reach."""
    return suppression.reason_overlap(
        *Warehouse(spark, data_dir).open(*SUPPRESSION_TABLES)
    )


def suppression_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list as of the last full build, refresh it incrementally and return additions."""
    tables = Warehouse(spark, data_dir).open(*SUPPRESSION_TABLES)
    output_dir = new_run_folder(spark, "suppression_refresh")
    baseline_tables = (
        table.filter(f"loaded_at < {literal(LAST_FULL_BUILD)}") for table in tables
    )
    build_suppression(*baseline_tables, f"{output_dir}/list")
    return refresh_suppression(
        *tables, LAST_FULL_BUILD, f"{output_dir}/list", f"{output_dir}/additions"
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households and duplicates as connected components over shared addresses and emails."""
    return linkage.link_customers(*Warehouse(spark, data_dir).open(*SUPPRESSION_TABLES))
