"""Data quality checks for warehouse defects that silently change audiences.

Each check returns rows of `table_name`, `check_name`, `n_rows` and `n_failed`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from campaign_engine.functions.sql import explode_rows, literal, aliased_columns

LATE_AFTER_HOURS = 24


def audit_orders(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count orders that have null fields, have no contact record or were loaded late."""
    checks = {
        "no_customer": "enterprise_id IS NULL",
        "no_source": "order_source IS NULL",
        "no_date": "order_date IS NULL",
        "no_amount": "merchandise_amount IS NULL OR shipping_amount IS NULL",
        "late": f"loaded_at > order_date + INTERVAL {LATE_AFTER_HOURS} HOURS",
    }
    # Pre-aggregate by customer so that a guest account does not skew the join.
    per_customer = orders.groupBy("enterprise_id").agg(
        *aliased_columns(
            n="count(*)", **{name: f"count_if({cond})" for name, cond in checks.items()}
        )
    )
    contact_ids = contacts.select(
        "enterprise_id", *aliased_columns(has_contact="TRUE")
    ).distinct()
    failures = {name: f"sum({name})" for name in checks}
    failures["no_contact"] = (
        "sum(if(enterprise_id IS NOT NULL AND has_contact IS NULL, n, 0))"
    )
    return per_customer.join(contact_ids, "enterprise_id", "left").selectExpr(
        explode_rows(
            _check_result_exprs("order_headers", name, "sum(n)", n)
            for name, n in failures.items()
        )
    )


def audit_orphaned_order_ids(
    orders: DataFrame, order_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows with no order header, given a single-column DataFrame of order ids per table."""
    tagged_ids = (
        ids.toDF("order_id").select("order_id", *aliased_columns(source=str(source)))
        for source, ids in enumerate([orders.select("order_id"), *order_ids.values()])
    )
    counts = {
        name: f"count_if(source = {i})"
        for i, name in enumerate(["headers", *order_ids])
    }
    per_order = (
        reduce(DataFrame.union, tagged_ids)
        .groupBy("order_id")
        .agg(*aliased_columns(**counts))
    )
    return per_order.selectExpr(
        explode_rows(
            _check_result_exprs(
                name, "no_header", f"sum({name})", f"sum(if(headers = 0, {name}, 0))"
            )
            for name in order_ids
        )
    )


def audit_contacts(contacts: DataFrame) -> DataFrame:
    """Count exact duplicates and contact records with a null date, which rank as the latest."""
    failures = {
        "no_date": "sum(if(update_date IS NULL, count, 0))",
        "repeated": "sum(count - 1)",
    }
    return (
        contacts.groupBy(*contacts.columns)
        .count()
        .selectExpr(
            explode_rows(
                _check_result_exprs("contact_records", c, "sum(count)", n)
                for c, n in failures.items()
            )
        )
    )


def audit_safelist(safelist: DataFrame) -> DataFrame:
    """Count safelist rows with null fields or untrimmed addresses, which match no clean join key."""
    is_invalid = "email_address IS NULL OR file_date IS NULL OR email_address != trim(email_address)"
    return safelist.selectExpr(
        explode_rows(
            [
                _check_result_exprs(
                    "email_safelist", "unusable", "count(*)", f"count_if({is_invalid})"
                )
            ]
        )
    )


def _check_result_exprs(
    table: str, check: str, n_rows: str, n_failed: str
) -> dict[str, str]:
    return {
        "table_name": literal(table),
        "check_name": literal(check),
        "n_rows": f"coalesce({n_rows}, 0)",
        "n_failed": f"coalesce({n_failed}, 0)",
    }
