"""Score the customer file with the champion model and export the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.scoring import (
    preview_top_customers,
    rank_with_contributions,
)
from campaign_engine.plans import scoring
from campaign_engine.queries.season import (
    NEXT_WINDOW,
    load_customers_and_model,
    load_champion_model,
    get_ranked_customers,
    get_scored_customers,
)
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import new_run_folder

RANK_ERROR = 0.0005


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a CSV of scores, deciles, sub-deciles, signal shares and capped features."""
    return scoring.write_scored_file(
        *load_customers_and_model(spark, data_dir), new_run_folder(spark, "scored")
    )


def scored_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the working table for reports: scored customers with tier and outcome."""
    path = new_run_folder(spark, "working_table")
    return scoring.write_working_table(*load_customers_and_model(spark, data_dir), path)


def deliverable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CSV for an email platform or CRM and read it back with snake_case column names."""
    path = new_run_folder(spark, "deliverable")
    exported_df = scoring.write_deliverable(
        *load_customers_and_model(spark, data_dir), path
    )
    column_names = (
        header.lower().replace("%", "pct").replace(" ", "_")
        for header in exported_df.columns
    )
    return exported_df.toDF(*column_names)


def top_scored_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring customers, ranked as in the deliverable."""
    return preview_top_customers(
        get_ranked_customers(spark, data_dir, subdeciles=True, shares=True)
    )


def customer_rank_and_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact rank and the signed contribution of each signal group."""
    return rank_with_contributions(*load_customers_and_model(spark, data_dir))


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact scores with deciles and tiers from approximate quantiles (0.05% max rank error)."""
    scored_df = get_scored_customers(spark, data_dir)
    return (
        ScoreBands.estimate(scored_df, RANK_ERROR)
        .label(scored_df)
        .select(*scoring.PLACEMENT_COLUMNS)
    )


def score_from_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers for the next campaign window, recomputing purchase flags from order history."""
    warehouse = Warehouse(spark, data_dir)
    customers, orders, _ = warehouse.open(
        "customer_signals", "order_headers", "scoring_models"
    )
    path = new_run_folder(spark, "next_window")
    return scoring.score_for_window(
        customers, orders, load_champion_model(warehouse), *NEXT_WINDOW, path
    )
