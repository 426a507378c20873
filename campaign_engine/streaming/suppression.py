"""Incrementally maintain the suppression list and each customer's suppression start time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.operators.suppression_history import (
    resolve_suppression_dates,
    earliest_dates,
    first_residents,
    aggregate_first_seen,
    build_suppression_events,
)
from campaign_engine.sources.keyed_state import KeyedState
from campaign_engine.sources.schemas import TABLE_SCHEMAS
from campaign_engine.streaming.job import StreamJob, lookup_customer_state
from campaign_engine.workspace import materialize

SUPPRESSED_SCHEMA = {"enterprise_id": "bigint", "suppressed_since": "timestamp_ntz"}
FIRST_RESIDENTS_SCHEMA = {
    "address": "string",
    "enterprise_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "crowded_since": "timestamp_ntz",
}


class SuppressionJob(StreamJob):
    """Maintains the suppression list, keeping only the first residents of each address in state.

    A late-arriving row for any customer can change the first residents' dates or displace them, so
    their dates are recomputed for every row at that address. Other customers' dates depend only on
    their own rows. A batch therefore needs at most four state rows per address, which it fetches
    in a single lookup.
    """

    tables = {
        "contact_records": TABLE_SCHEMAS["contact_records"],
        "order_headers": ("enterprise_id", "email_address", "loaded_at"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: SuppressionRules = SuppressionRules(),
    ):
        super().__init__(spark, folder)
        self.rules = rules
        merge_fn = partial(first_residents, rules=rules)
        self.residents = KeyedState(
            spark, f"{folder}/residents", FIRST_RESIDENTS_SCHEMA, "address", merge_fn
        )
        self.suppressed = KeyedState(
            spark,
            f"{folder}/suppressed",
            SUPPRESSED_SCHEMA,
            "enterprise_id",
            earliest_dates,
        )

    def events(self, contacts: DataFrame, orders: DataFrame) -> DataFrame:
        return build_suppression_events(contacts, orders, self.rules)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        first_seen = aggregate_first_seen(events)
        addresses = first_seen.select("address").dropna().distinct()
        candidates = self.residents.lookup(addresses, before=batch_id).drop(
            "crowded_since"
        )
        prior_residents = materialize(
            candidates.join(addresses, "address", "left_semi")
        )
        combined = first_seen.unionByName(prior_residents, allowMissingColumns=True)
        residents = self.residents.write(
            first_residents(combined, self.rules), batch_id
        )
        self.suppressed.write(resolve_suppression_dates(combined, residents), batch_id)

    def read(self) -> DataFrame:
        return self.suppressed.read()

    def read_for(self, customers: DataFrame) -> DataFrame:
        """Return suppressions for the given `enterprise_id`s, as a final pre-send check."""
        return earliest_dates(lookup_customer_state(self.suppressed, customers))
