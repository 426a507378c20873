"""Allocate customers to campaigns, subject to campaign budgets and a per-customer contact cap.

The result matches a greedy pass over all offers in descending score order that accepts an offer if
both its campaign and its customer have capacity, but it avoids the global sort. Each full campaign
has a cutoff (its last accepted offer), and given the cutoffs, a customer's sends depend only on
their own row. The cutoffs are found by deferred acceptance (Gale and Shapley 1962): customers pick
their best eligible campaigns, and each over-budget campaign rejects its lowest-ranked offers. The
cutoff of the first campaign to fill is final immediately, so at most one pass per campaign is
needed. Each pass counts offers per score bucket and sorts only the buckets that contain a cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from campaign_engine.errors import ConfigurationError
from campaign_engine.functions.sql import (
    column_map,
    case_when,
    literal,
    aliased_columns,
    is_in,
)
from campaign_engine.operators.histograms import SCORE_BUCKET
from campaign_engine.operators.ordering import (
    window_clause,
    running_totals,
    bucket_by_range,
)
from campaign_engine.workspace import materialize, materialize_as_parquet


def plan_contacts(
    offers: DataFrame, budgets: Mapping[int, int], max_per_customer: int
) -> DataFrame:
    """Select the sends from distinct `offers` (`campaign_id`, `customer_id`, `predicted_score`).

    Ties are broken by lowest customer id, then lowest campaign id. `send_rank` ranks each
    campaign's sends in that order. Campaigns without a budget get no sends, and a budget may not
    be fully used.
    """
    if max_per_customer < 1:
        raise ConfigurationError("A plan must allow each customer a send or more.")
    active_budgets = {
        campaign: budget for campaign, budget in budgets.items() if budget > 0
    }
    sorted_offers = "sort_array(collect_list(struct(-predicted_score, campaign_id, predicted_score)))"
    customers = materialize_as_parquet(
        offers.filter(is_in("campaign_id", active_budgets))
        .groupBy("customer_id")
        .agg(*aliased_columns(offers=sorted_offers))
    )

    cutoffs: dict[int, Row] = {}
    while new_cutoffs := _find_budget_cutoffs(
        _select_top_offers(customers, cutoffs, max_per_customer), active_budgets
    ):
        cutoffs |= new_cutoffs
    return _rank_offers(_select_top_offers(customers, cutoffs, max_per_customer))


def _select_top_offers(
    customers: DataFrame, cutoffs: Mapping[int, Row], max_per_customer: int
) -> DataFrame:
    """Return each customer's top offers among those that meet their campaign's cutoff."""

    def meets_cutoff(cutoff: Row) -> str:
        score = literal(cutoff.predicted_score)
        customer_id = literal(cutoff.customer_id)
        tiebreak = f"offer.predicted_score = {score} AND customer_id <= {customer_id}"
        return f"(offer.predicted_score > {score} OR ({tiebreak}))"

    branches = (
        (f"offer.campaign_id = {key}", meets_cutoff(row))
        for key, row in cutoffs.items()
    )
    top_offers = f"slice(filter(offers, offer -> {case_when(branches, 'TRUE')}), 1, {max_per_customer:d})"
    return customers.selectExpr("customer_id", f"inline({top_offers})").select(
        "campaign_id", "customer_id", "predicted_score"
    )


def _find_budget_cutoffs(
    offers: DataFrame, budgets: Mapping[int, int]
) -> dict[int, Row]:
    """Return the last offer that fits within budget for each over-budget campaign."""
    remaining = f"{_campaign_lookup_expr(budgets)} - (sum(count) {window_clause(['campaign_id'], 'band DESC')} - count)"
    cutoff_buckets = (
        offers.groupBy("campaign_id", *aliased_columns(band=SCORE_BUCKET))
        .count()
        .withColumns(
            column_map(
                room=remaining, total=f"sum(count) {window_clause(['campaign_id'])}"
            )
        )
        .filter(
            f"total > {_campaign_lookup_expr(budgets)} AND room BETWEEN 1 AND count"
        )
        .collect()
    )
    if not cutoff_buckets:
        return {}
    bucket_ids, capacities = (
        {row.campaign_id: row[name] for row in cutoff_buckets}
        for name in ("band", "room")
    )
    boundary_offers = _rank_offers(
        offers.filter(f"{SCORE_BUCKET} = {_campaign_lookup_expr(bucket_ids)}")
    )
    cutoff_rows = boundary_offers.filter(
        f"send_rank = {_campaign_lookup_expr(capacities)}"
    ).collect()
    return {row.campaign_id: row for row in cutoff_rows}


def _rank_offers(offers: DataFrame) -> DataFrame:
    """Rank offers per campaign. The sort key includes customer id to avoid skew on tied scores."""
    sort_cols = ("shortfall", "customer_id")
    with_sort_key = offers.withColumns(column_map(shortfall="-predicted_score"))
    bucketed = materialize(bucket_by_range(with_sort_key, "campaign_id", *sort_cols))
    return running_totals(
        bucketed, ", ".join(sort_cols), ["campaign_id"], rows="1"
    ).select(*offers.columns, *aliased_columns(send_rank="cum_rows"))


def _campaign_lookup_expr(values: Mapping[int, int]) -> str:
    branches = ((f"campaign_id = {key}", f"{value}L") for key, value in values.items())
    return case_when(branches, "-1")
