"""Allocate sends across a season's campaigns, with a frequency cap per customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from campaign_engine.columns import BASE_SCORE
from campaign_engine.frames import collect_bounded, create_local_df
from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.functions.numeric import is_finite
from campaign_engine.functions.sql import literal, aliased_columns
from campaign_engine.model import PropensityModel
from campaign_engine.operators.calendar import MEMBER_KEY
from campaign_engine.operators.contact_plan import plan_contacts
from campaign_engine.operators.experiments import IS_TEST
from campaign_engine.operators.features import with_flags_per_window
from campaign_engine.operators.scoring import with_scores
from campaign_engine.operators.suppression import suppression_list, exclude_suppressed
from campaign_engine.sources.tables import replace_table
from campaign_engine.sources.warehouse import Warehouse

SENDS_PER_CUSTOMER = 2

# Limits row size: each customer's row holds one offer per campaign in the season.
MAX_CAMPAIGNS = 500


def plan_season(
    warehouse: Warehouse,
    model: PropensityModel,
    start_date: date,
    end_date: date,
    budgets: DataFrame,
    output_dir: str,
    sends_per_customer: int = SENDS_PER_CUSTOMER,
    rules: SuppressionRules = SuppressionRules(),
) -> DataFrame:
    """Allocate the `budgets` (`campaign_id`, `budget`) of campaigns starting in the date range.

    Scores every unsuppressed customer for every campaign window, using only pre-season orders.
    Overwrites the `plan` table, which is returned, and the `campaigns` table, which holds each
    campaign's budget and planned sends.
    """
    calendar, customers, orders, contacts = warehouse.open(
        "campaign_calendar", "customer_signals", "order_headers", "contact_records"
    )
    season = calendar.filter(
        f"window_start BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    campaigns = collect_bounded(
        season.join(budgets, "campaign_id", "left"),
        MAX_CAMPAIGNS,
        "campaigns in a season",
    )
    windows = {row.campaign_id: (row.window_start, row.window_end) for row in campaigns}
    send_limits = {row.campaign_id: row.budget or 0 for row in campaigns}

    candidates = exclude_suppressed(
        customers.select("customer_id", BASE_SCORE).filter(is_finite(BASE_SCORE)),
        suppression_list(contacts, orders, rules),
    )
    prior_orders = orders.filter(f"order_date < {literal(start_date)}")
    offers = with_scores(
        with_flags_per_window(candidates, prior_orders, windows), model
    )
    plan = replace_table(
        plan_contacts(offers, send_limits, sends_per_customer), f"{output_dir}/plan"
    )

    send_stats = plan.groupBy("campaign_id").agg(
        *aliased_columns(n_planned="count(*)", lowest_score="min(predicted_score)")
    )
    season_budgets = create_local_df(
        warehouse.spark, send_limits.items(), "campaign_id bigint, budget bigint"
    )
    report = season_budgets.join(send_stats, "campaign_id", "left").fillna(
        {"n_planned": 0}
    )
    replace_table(report, f"{output_dir}/campaigns")
    return plan


def budgets_from_past_sends(audiences: DataFrame) -> DataFrame:
    """Return each campaign's actual send count as its budget, for replanning a past season."""
    contacted = audiences.filter(IS_TEST).select(*MEMBER_KEY).distinct()
    return contacted.groupBy("campaign_id").agg(*aliased_columns(budget="count(*)"))
