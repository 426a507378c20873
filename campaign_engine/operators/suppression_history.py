"""Determine when each customer was first suppressed, based on load timestamps.

Only the first `max_per_address + 1` customers at an address determine when it became high-density.
Later customers are suppressed from when they are first seen there. A mail drop with a million
customers therefore needs no more state than a house with four, which keeps incremental updates cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_engine.functions.contact_rules import IS_DECEASED, SuppressionRules
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import window_clause
from campaign_engine.workspace import materialize


def suppression_dates(
    contacts: DataFrame, orders: DataFrame, rules: SuppressionRules = SuppressionRules()
) -> DataFrame:
    """Return every suppressed customer with their `suppressed_since` timestamp."""
    first_seen = aggregate_first_seen(build_suppression_events(contacts, orders, rules))
    return resolve_suppression_dates(
        first_seen, materialize(first_residents(first_seen, rules))
    )


def build_suppression_events(
    contacts: DataFrame, orders: DataFrame, rules: SuppressionRules
) -> DataFrame:
    """Union contacts and internal orders, batch or streaming. `blocks` flags row-level violations."""
    is_blocking = f"{rules.is_invalid_address()} OR {IS_DECEASED}"
    contact_events = contacts.select(
        "enterprise_id", "loaded_at", "address", *aliased_columns(blocks=is_blocking)
    )
    order_events = orders.filter(rules.is_internal_order()).select(
        "enterprise_id", "loaded_at", *aliased_columns(address="NULL", blocks="TRUE")
    )
    return contact_events.union(order_events).filter("enterprise_id IS NOT NULL")


def aggregate_first_seen(events: DataFrame) -> DataFrame:
    """Return the first-seen and first-blocked timestamps per customer and address."""
    aggregations = aliased_columns(
        loaded_at="min(loaded_at)", blocked_at="min(if(blocks, loaded_at, NULL))"
    )
    return materialize(events.groupBy("address", "enterprise_id").agg(*aggregations))


def first_residents(sightings: DataFrame, rules: SuppressionRules) -> DataFrame:
    """Return the earliest customers per address, with `crowded_since` set once it exceeds the limit."""
    density_threshold = rules.max_per_address + 1
    row_number = (
        f"row_number() {window_clause(['address'], 'loaded_at, enterprise_id')}"
    )
    high_density_since = f"max(if(place = {density_threshold}, loaded_at, NULL)) {window_clause(['address'])}"
    return (
        sightings.filter("address IS NOT NULL")
        .groupBy("address", "enterprise_id")
        .agg(*aliased_columns(loaded_at="min(loaded_at)"))
        .withColumns(column_map(place=row_number))
        .filter(f"place <= {density_threshold}")
        .withColumns(column_map(crowded_since=high_density_since))
        .drop("place")
    )


def resolve_suppression_dates(sightings: DataFrame, residents: DataFrame) -> DataFrame:
    """Compute suppression dates for `sightings`, using the stored `first_residents` of each address."""
    high_density = residents.select("address", "crowded_since").dropna().distinct()
    density_dates = join_lookup(sightings, high_density, "address").select(
        "enterprise_id",
        *aliased_columns(suppressed_since="greatest(loaded_at, crowded_since)"),
    )
    row_level_dates = sightings.select("enterprise_id", "blocked_at").dropna()
    return earliest_dates(density_dates.union(row_level_dates))


def earliest_dates(dates: DataFrame) -> DataFrame:
    return dates.groupBy("enterprise_id").agg(
        *aliased_columns(suppressed_since="min(suppressed_since)")
    )
