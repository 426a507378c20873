"""Build the do-not-contact list and its reasons. One matching record of any age suppresses a customer."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from campaign_engine.functions.contact_rules import IS_DECEASED, SuppressionRules
from campaign_engine.functions.sql import any_of, case_when, literal, aliased_columns
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import window_clause
from campaign_engine.workspace import materialize

SUPPRESSION_REASONS = ("invalid_address", "employee", "high_density", "deceased")

_HAS_CUSTOMER_ID = "enterprise_id IS NOT NULL"


def find_address_violations(
    contacts: DataFrame, rules: SuppressionRules = SuppressionRules()
) -> DataFrame:
    """Count the invalid records per customer and violated address rule."""
    rule_exprs = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in rules.address_rules().items()
    )
    return (
        contacts.filter(f"{_HAS_CUSTOMER_ID} AND {rules.is_invalid_address()}")
        .select(
            "enterprise_id",
            *aliased_columns(rule_name=f"explode(array({', '.join(rule_exprs)}))"),
        )
        .filter("rule_name IS NOT NULL")
        .groupBy("enterprise_id", "rule_name")
        .agg(*aliased_columns(n_records="count(*)"))
    )


def find_employees(
    orders: DataFrame, rules: SuppressionRules = SuppressionRules()
) -> DataFrame:
    """Return customers who ordered with a company email address."""
    return (
        orders.filter(_HAS_CUSTOMER_ID)
        .groupBy("enterprise_id")
        .agg(
            *aliased_columns(
                n_internal_orders=f"count_if({rules.is_internal_order()})",
                n_orders="count(*)",
            )
        )
        .filter("n_internal_orders > 0")
    )


def deceased_customers(contacts: DataFrame) -> DataFrame:
    """Return customers flagged as deceased, with record counts and the first report time."""
    return (
        contacts.filter(_HAS_CUSTOMER_ID)
        .groupBy("enterprise_id")
        .agg(
            *aliased_columns(
                n_flagged_records=f"count_if({IS_DECEASED})",
                n_records="count(*)",
                first_reported_at=f"min(loaded_at) FILTER (WHERE {IS_DECEASED})",
            )
        )
        .filter("n_flagged_records > 0")
    )


def find_high_density_addresses(
    contacts: DataFrame, rules: SuppressionRules = SuppressionRules()
) -> DataFrame:
    """Return one row per customer and address over `max_per_address`, with its customer count."""
    residents = contacts.select("address", "enterprise_id").dropna()
    high_density = materialize(
        residents.distinct()
        .groupBy("address")
        .agg(*aliased_columns(customer_count="count(*)"))
        .filter(f"customer_count > {literal(rules.max_per_address)}")
    )
    return join_lookup(
        residents, high_density, "address", copies_matter=False
    ).distinct()


def suppression_reasons(
    contacts: DataFrame, orders: DataFrame, rules: SuppressionRules = SuppressionRules()
) -> DataFrame:
    """Return one row per suppressed customer, with a flag for each of `SUPPRESSION_REASONS`."""
    reason_flags = _collect_reason_flags(
        contacts, orders, find_high_density_addresses(contacts, rules), rules
    )
    return _aggregate_reason_flags(reason_flags.filter(any_of(SUPPRESSION_REASONS)))


def suppression_list(
    contacts: DataFrame, orders: DataFrame, rules: SuppressionRules = SuppressionRules()
) -> DataFrame:
    """Return the distinct `enterprise_id`s of suppressed customers."""
    return suppression_reasons(contacts, orders, rules).select("enterprise_id")


def reason_overlap(
    contacts: DataFrame, orders: DataFrame, rules: SuppressionRules = SuppressionRules()
) -> DataFrame:
    """Count customers by combination of suppression reasons, including those with no reason."""
    reason_flags = _collect_reason_flags(
        contacts, orders, find_high_density_addresses(contacts, rules), rules
    )
    return (
        _aggregate_reason_flags(reason_flags)
        .groupBy(*SUPPRESSION_REASONS)
        .agg(
            *aliased_columns(
                n_customers="count(*)",
                customer_share=f"count(*) / sum(count(*)) {window_clause()}",
            )
        )
    )


def find_newly_suppressed(
    contacts: DataFrame,
    orders: DataFrame,
    suppressed: DataFrame,
    loaded_from: datetime | None,
    rules: SuppressionRules = SuppressionRules(),
) -> DataFrame:
    """Return newly suppressed customers with their first matching reason.

    `suppressed` is the list built from earlier rows, so row-level rules are only applied to new
    rows. Density at their addresses is computed over all records, because a new customer can push
    an address over the limit. Without `loaded_from`, every row is treated as new.
    """
    is_new = f"loaded_at >= {literal(loaded_from)}" if loaded_from else "TRUE"
    affected_addresses = materialize(
        contacts.filter(is_new).select("address").distinct()
    )
    residents = contacts.select("address", "enterprise_id")
    affected_residents = join_lookup(
        residents, affected_addresses, "address", "left_semi", copies_matter=False
    )
    high_density = find_high_density_addresses(affected_residents, rules)
    reason_flags = _collect_reason_flags(
        contacts.filter(is_new), orders.filter(is_new), high_density, rules
    )
    first_reason = case_when(
        (reason, literal(reason)) for reason in SUPPRESSION_REASONS
    )
    return (
        _aggregate_reason_flags(reason_flags.filter(any_of(SUPPRESSION_REASONS)))
        .join(suppressed, "enterprise_id", "left_anti")
        .select("enterprise_id", *aliased_columns(reason=first_reason))
    )


def exclude_suppressed(customers: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Drop customers whose ID is on the suppression list."""
    suppressed_ids = suppressed.select(*aliased_columns(customer_id="enterprise_id"))
    return customers.join(suppressed_ids, "customer_id", "left_anti")


def _collect_reason_flags(
    contacts: DataFrame,
    orders: DataFrame,
    high_density: DataFrame,
    rules: SuppressionRules,
) -> DataFrame:
    def select_flags(df: DataFrame, **conditions: str) -> DataFrame:
        flags = {
            reason: f"coalesce({conditions.get(reason, 'FALSE')}, FALSE)"
            for reason in SUPPRESSION_REASONS
        }
        return df.select("enterprise_id", *aliased_columns(**flags))

    sources = [
        select_flags(
            contacts, invalid_address=rules.is_invalid_address(), deceased=IS_DECEASED
        ),
        select_flags(orders, employee=rules.is_internal_order()),
        select_flags(high_density, high_density="TRUE"),
    ]
    return reduce(DataFrame.union, sources).filter(_HAS_CUSTOMER_ID)


def _aggregate_reason_flags(reason_flags: DataFrame) -> DataFrame:
    aggregations = {reason: f"bool_or({reason})" for reason in SUPPRESSION_REASONS}
    return reason_flags.groupBy("enterprise_id").agg(*aliased_columns(**aggregations))
