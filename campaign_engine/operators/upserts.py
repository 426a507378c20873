"""Deduplicate and upsert rows by key, independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_engine.columns import CONTACT_COLUMNS
from campaign_engine.functions.sql import column_map, case_when, literal
from campaign_engine.operators.ordering import window_clause

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# A null `update_date` counts as the latest. The contact columns are only deterministic tie-breakers.
LATEST_CONTACT_ORDER = ", ".join(
    [
        "update_date DESC NULLS FIRST",
        *(f"{column} NULLS LAST" for column in CONTACT_COLUMNS),
    ]
)
LATEST_LINE_ORDER = "exported_at DESC NULLS LAST, source_file DESC, line_no DESC"


def deduplicate_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the first row per key in `order`. Spark keeps one per key and task before the shuffle."""
    ranked = df.withColumns(
        column_map(_place=f"row_number() {window_clause([key], order)}")
    )
    return ranked.filter("_place = 1").drop("_place")


def get_latest_contacts(contacts: DataFrame) -> DataFrame:
    """Return the latest mailing record for each customer."""
    records = contacts.filter("enterprise_id IS NOT NULL").select(
        "enterprise_id", "update_date", *CONTACT_COLUMNS
    )
    return deduplicate_by_key(records, "enterprise_id", LATEST_CONTACT_ORDER)


def get_latest_lines(valid_lines: DataFrame) -> DataFrame:
    """Return the latest uploaded line for each customer, with `file_name` renamed to `source_file`."""
    lines = valid_lines.withColumnRenamed("file_name", "source_file")
    return deduplicate_by_key(lines, "customer_id", LATEST_LINE_ORDER)


def mark_as_kept(df: DataFrame) -> DataFrame:
    return df.withColumns(column_map(merge_action=literal(KEPT)))


def mark_as_inserted(df: DataFrame) -> DataFrame:
    return df.withColumns(column_map(merge_action=literal(INSERTED)))


def merge_versions(versions: DataFrame, key: str, order: str) -> DataFrame:
    """Return the first version per key in `order`, with `merge_action` relative to the base rows.

    On a tie, the base row is kept. Each batch must already be deduplicated by key, so the number of
    versions per key is bounded by the number of batches.
    """
    is_kept = f"merge_action = {literal(KEPT)}"
    exists_in_base = (
        f"bool_or(merge_action != {literal(INSERTED)}) {window_clause([key])}"
    )
    action = case_when(
        [(is_kept, literal(KEPT)), (exists_in_base, literal(UPDATED))],
        literal(INSERTED),
    )
    row_number = f"row_number() {window_clause([key], f'{order}, {is_kept} DESC')}"
    ranked = versions.withColumns(column_map(merge_action=action, _place=row_number))
    return ranked.filter("_place = 1").drop("_place")
