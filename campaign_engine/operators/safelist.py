"""The email safelist: dated full snapshots of the addresses that may be emailed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from campaign_engine.functions.sql import column_map, case_when, aliased_columns
from campaign_engine.operators.joins import salted_join
from campaign_engine.operators.upserts import deduplicate_by_key
from campaign_engine.workspace import materialize_as_parquet

# Addresses are matched case-insensitively but are not trimmed.
EMAIL_KEY = "upper(email_address)"

_SCORE_DESC_ORDER = "predicted_score DESC, customer_id"


def get_current_addresses(safelist: DataFrame) -> DataFrame:
    """Return the distinct `email_key` values in the latest snapshot."""
    return (
        safelist.filter(_is_latest_snapshot(safelist))
        .select(*aliased_columns(email_key=EMAIL_KEY))
        .distinct()
    )


def with_email_status(
    customers: DataFrame, orders: DataFrame, safelist: DataFrame
) -> DataFrame:
    """Add `email_status` and, for emailable customers, the `email_address` to use.

    A customer is emailable if any of their order addresses is in the latest snapshot; the most
    recently used match is chosen. Customers found only in earlier snapshots are unsubscribed.
    When customers share an address, `is_repeat_mailbox` flags all but the highest-scoring one.
    """
    order_emails_df = materialize_as_parquet(
        orders.groupBy("email_address", *aliased_columns(customer_id="enterprise_id"))
        .agg(*aliased_columns(last_used="max(order_date)"))
        .filter("customer_id IS NOT NULL AND email_address IS NOT NULL")
    )
    safelist_status_df = (
        safelist.dropna()
        .withColumn("is_current", _is_latest_snapshot(safelist))
        .groupBy(*aliased_columns(email_key=EMAIL_KEY))
        .agg(*aliased_columns(is_current="bool_or(is_current)"))
    )
    matched_df = salted_join(
        order_emails_df.withColumns(column_map(email_key=EMAIL_KEY)),
        safelist_status_df,
        "email_key",
    )
    preferred_email_df = deduplicate_by_key(
        matched_df, "customer_id", "is_current DESC, last_used DESC, email_address"
    )
    status = case_when(
        [("is_current", "'emailable'"), ("NOT is_current", "'unsubscribed'")],
        "'never_listed'",
    )
    enriched_df = materialize_as_parquet(
        customers.join(preferred_email_df, "customer_id", "left").select(
            *customers.columns,
            *aliased_columns(
                email_status=status, email_address="if(is_current, email_address, NULL)"
            ),
        )
    )
    emailable_df = enriched_df.filter("email_address IS NOT NULL").withColumns(
        column_map(email_key=EMAIL_KEY)
    )
    deduplicated_df = deduplicate_by_key(emailable_df, "email_key", _SCORE_DESC_ORDER)
    return enriched_df.join(
        deduplicated_df.select("customer_id", "email_key"), "customer_id", "left"
    ).select(
        *enriched_df.columns,
        *aliased_columns(
            is_repeat_mailbox="email_address IS NOT NULL AND email_key IS NULL"
        ),
    )


def deduplicate_by_email(
    customers: DataFrame, orders: DataFrame, safelist: DataFrame
) -> DataFrame:
    """Return scored `customers` with their most recently used safelisted `email_address`.

    Customers without one are dropped. When several share one, only the highest-scoring is kept.
    """
    order_emails_df = materialize_as_parquet(
        orders.filter("enterprise_id IS NOT NULL AND email_address != ''")
        .groupBy("email_address", *aliased_columns(customer_id="enterprise_id"))
        .agg(*aliased_columns(last_use="max(struct(order_date, order_id))"))
        .withColumns(column_map(email_key=EMAIL_KEY))
    )
    safelisted_df = salted_join(
        order_emails_df, get_current_addresses(safelist), "email_key", "left_semi"
    )
    latest_email_df = deduplicate_by_key(safelisted_df, "customer_id", "last_use DESC")
    emailable_df = customers.join(latest_email_df, "customer_id")
    deduplicated_df = deduplicate_by_key(emailable_df, "email_key", _SCORE_DESC_ORDER)
    return deduplicated_df.select(*customers.columns, "email_address")


def snapshot_changes(safelist: DataFrame) -> DataFrame:
    """Count the total, added, re-added and removed addresses in each snapshot.

    Both the per-address window and the global window over the totals are bounded to one row per
    snapshot date.
    """
    order_by_date = "ORDER BY file_date"
    last_seen_counts_df = (
        safelist.dropna()
        .select("file_date", *aliased_columns(email_key=EMAIL_KEY))
        .distinct()
        .withColumns(
            column_map(
                last_seen=f"lag(file_date) OVER (PARTITION BY email_key {order_by_date})"
            )
        )
        .groupBy("file_date", "last_seen")
        .count()
    )
    snapshots_df = last_seen_counts_df.groupBy("file_date").agg(
        *aliased_columns(
            n_addresses="sum(count)",
            n_seen_before="sum(if(last_seen IS NULL, 0, count))",
            latest_seen="max(last_seen)",
            n_latest_seen="max_by(count, last_seen)",
        )
    )
    n_retained = (
        f"if(latest_seen = lag(file_date) OVER ({order_by_date}), n_latest_seen, 0)"
    )
    return snapshots_df.withColumns(column_map(n_stayed=n_retained)).select(
        "file_date",
        "n_addresses",
        *aliased_columns(
            n_added="n_addresses - n_stayed",
            n_returned="n_seen_before - n_stayed",
            n_removed=f"lag(n_addresses, 1, 0) OVER ({order_by_date}) - n_stayed",
        ),
    )


def _is_latest_snapshot(safelist: DataFrame) -> Column:
    return col("file_date") == safelist.selectExpr("max(file_date)").scalar()
