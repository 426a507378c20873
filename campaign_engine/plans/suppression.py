"""Jobs that build and incrementally refresh the suppression table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.operators.suppression import (
    find_newly_suppressed,
    suppression_list,
)
from campaign_engine.plans.stages import settings_marker_name
from campaign_engine.sources import filesystem
from campaign_engine.sources.commits import CommitLog, resolve_current_path
from campaign_engine.sources.tables import read_table, replace_table


def build_suppression(
    contacts: DataFrame,
    orders: DataFrame,
    path: str,
    rules: SuppressionRules = SuppressionRules(),
) -> DataFrame:
    """Create or replace the suppression table and return its stored rows."""
    return _store(suppression_list(contacts, orders, rules), path, rules)


def refresh_suppression(
    contacts: DataFrame,
    orders: DataFrame,
    loaded_from: datetime | None,
    path: str,
    changes_path: str,
    rules: SuppressionRules = SuppressionRules(),
) -> DataFrame:
    """Add and return the customers newly suppressed by rows loaded at or after `loaded_from`.

    Each run writes its own numbered change file before updating the table, which gives
    at-least-once delivery: a failure can emit a customer twice but never drops one.

    The table records the rules it was built with. If they differ from `rules`, or `loaded_from`
    is None, all rows are evaluated and the table is rebuilt.
    """
    spark = contacts.sparkSession
    suppressed = read_table(spark, path)
    if not filesystem.exists(
        spark, f"{resolve_current_path(spark, path)}/_{settings_marker_name(rules)}"
    ):
        loaded_from = None
    additions = find_newly_suppressed(contacts, orders, suppressed, loaded_from, rules)
    saved_additions = replace_table(additions, changes_path)
    if loaded_from:
        _store(suppressed.union(saved_additions.select("enterprise_id")), path, rules)
    else:
        build_suppression(contacts, orders, path, rules)
    return saved_additions


def _store(suppressed: DataFrame, path: str, rules: SuppressionRules) -> DataFrame:
    spark = suppressed.sparkSession

    def write(folder: str) -> None:
        suppressed.write.parquet(folder)
        filesystem.touch(spark, f"{folder}/_{settings_marker_name(rules)}")

    return spark.read.schema(suppressed.schema).parquet(
        CommitLog(spark, path).add(write)
    )
