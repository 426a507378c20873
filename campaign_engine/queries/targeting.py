"""Campaign targeting queries: audience selection, message segmentation and budgeting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import OUTCOME
from campaign_engine.frames import run_concurrently
from campaign_engine.functions.signals import SHARE_COLUMN_ALIASES
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.operators import budgets, linkage, safelist, segments
from campaign_engine.plans.email_campaign import run_email_campaign
from campaign_engine.plans.inputs import SUPPRESSION_TABLES
from campaign_engine.plans.scoring import write_send_list
from campaign_engine.plans.season_plan import plan_season, budgets_from_past_sends
from campaign_engine.plans.suppression import build_suppression
from campaign_engine.plans.uplift import score_uplift
from campaign_engine.queries.season import (
    HOLIDAY_SEASON,
    NEXT_WINDOW,
    AS_OF_DATE,
    load_customers_and_model,
    load_champion_model,
    get_ranked_customers,
    get_scored_customers,
)
from campaign_engine.sources.tables import replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import new_run_folder

SEND_BUDGET = Fraction(1, 4)
SCENARIOS = {
    "3000": 3000,
    "5000": 5000,
    "8000": 8000,
    "10%": Fraction(1, 10),
    "30%": Fraction(3, 10),
    "60%": Fraction(6, 10),
}
AVERAGE_ORDER_VALUE = 80.0


def segment_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seasonal creative audience: top two tiers, seasonal-dominant, score >= 0.6."""
    ranked = get_ranked_customers(spark, data_dir, subdeciles=True, shares=True)
    segment = segments.select_segment(
        ranked, ("Priority", "High Reach"), "seasonal", 0.6
    )
    return segment.select(
        *(
            "customer_id",
            "model_subdecile",
            "campaign_tier",
            "predicted_score",
            OUTCOME,
        ),
        *aliased_columns(**SHARE_COLUMN_ALIASES),
    )


def segment_driver_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and mean signal shares for all 20 combinations of tier and dominant signal."""
    return segments.segment_overview(get_ranked_customers(spark, data_dir, shares=True))


def priority_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the top decile by dominant signal, so each segment can get its own message."""
    return segments.top_decile_by_signal(
        get_ranked_customers(spark, data_dir, shares=True)
    )


def send_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the suppression table, then write and return the unsuppressed top three tiers."""
    output_dir = new_run_folder(spark, "send_list")
    suppression_path = f"{output_dir}/suppression"
    build_suppression(
        *Warehouse(spark, data_dir).open(*SUPPRESSION_TABLES), suppression_path
    )
    return write_send_list(
        *load_customers_and_model(spark, data_dir),
        suppression_path,
        f"{output_dir}/send_list",
    )


def send_list_email_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send list with email address and status (emailable/unsubscribed/never listed)."""
    tables = Warehouse(spark, data_dir).open("order_headers", "email_safelist")
    return safelist.with_email_status(send_list(spark, data_dir), *tables)


def household_send_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the send list, deduplicated to each linked group's top-scoring customer."""
    tables = Warehouse(spark, data_dir).open(*SUPPRESSION_TABLES)
    recipients, groups = run_concurrently(
        spark,
        lambda: send_list(spark, data_dir),
        lambda: linkage.link_customers(*tables),
    )
    households = linkage.deduplicate_by_group(recipients, groups)
    return replace_table(households, new_run_folder(spark, "household_send_list"))


def email_campaign_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the next email audience, deduplicated by email and split into two cells."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_run_folder(spark, "email_campaign")
    model = load_champion_model(warehouse)
    return run_email_campaign(
        warehouse, model, AS_OF_DATE, f"{output_dir}/state", f"{output_dir}/run"
    )


def customer_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's uplift in purchase probability from a send in the next window."""
    models_path = new_run_folder(spark, "uplift_models")
    return score_uplift(
        Warehouse(spark, data_dir), AS_OF_DATE, *NEXT_WINDOW, models_path
    )


def season_contact_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate holiday season sends by purchase propensity, capped at two per customer."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_run_folder(spark, "season_plan")
    send_budgets = budgets_from_past_sends(warehouse["campaign_audiences"])
    return plan_season(
        warehouse,
        load_champion_model(warehouse),
        *HOLIDAY_SEASON,
        send_budgets,
        output_dir,
    )


def subdecile_budget_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top complete sub-deciles that fit within a budget of 25% of scored customers."""
    return budgets.select_within_budget(
        get_scored_customers(spark, data_dir), SEND_BUDGET
    ).select(
        "customer_id",
        "predicted_score",
        "model_decile",
        "model_subdecile",
        "subdecile_rank",
    )


def budget_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list depth, expected conversions and expected revenue for six send volumes."""
    return budgets.budget_scenarios(
        get_scored_customers(spark, data_dir), SCENARIOS, AVERAGE_ORDER_VALUE
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recency baseline (purchased in the past year) with the model-based lists."""
    return budgets.compare_strategies(get_scored_customers(spark, data_dir))
