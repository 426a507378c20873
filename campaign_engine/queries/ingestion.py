"""Ingest customer uploads and contact updates, and audit the warehouse before audience builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.sql import literal
from campaign_engine.operators.comparison import tier_changes
from campaign_engine.operators.uploads import IS_VALID, find_duplicate_ids, parse_lines
from campaign_engine.operators.upserts import get_latest_lines
from campaign_engine.plans.ingestion import (
    ContactTable,
    CustomerTable,
    UploadStore,
    audit_warehouse,
)
from campaign_engine.queries.season import LAST_FULL_BUILD, load_customers_and_model
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import new_run_folder

UPLOAD_BATCHES = 3


def load_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads and return each line, parsed into typed values or quarantined with a reason."""
    store = UploadStore(spark, new_run_folder(spark, "uploads"))
    store.load(Warehouse(spark, data_dir)["upload_lines"])
    return store.lines()


def duplicate_upload_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs within each uploaded file and flag conflicting lines."""
    return find_duplicate_ids(Warehouse(spark, data_dir)["upload_lines"])


def upload_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the tier changes the uploads would cause, to catch a bad file before merging."""
    valid_lines = parse_lines(Warehouse(spark, data_dir)["upload_lines"]).filter(
        IS_VALID
    )
    customers, model = load_customers_and_model(spark, data_dir)
    return tier_changes(customers, get_latest_lines(valid_lines), model)


def merge_customer_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into the customer table and return it with each row's merge action."""
    customers, upload_lines = Warehouse(spark, data_dir).open(
        "customer_signals", "upload_lines"
    )
    table = CustomerTable(spark, new_run_folder(spark, "customer_table"))
    table.start(customers)
    table.apply(upload_lines, UPLOAD_BATCHES)
    return table.read()


def merge_latest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contact records loaded since the last full build and return the current table."""
    contacts = Warehouse(spark, data_dir)["contact_records"]
    table = ContactTable(spark, new_run_folder(spark, "contact_table"))
    table.start(contacts.filter(f"loaded_at < {literal(LAST_FULL_BUILD)}"))
    table.apply(contacts.filter(f"loaded_at >= {literal(LAST_FULL_BUILD)}"))
    return table.read()


def warehouse_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return counts of the data quality issues that silently affect audiences."""
    return audit_warehouse(Warehouse(spark, data_dir), new_run_folder(spark, "audit"))
