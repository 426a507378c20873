"""Pre-send and post-send reports for the campaign team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.operators import lift, summaries
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.plans.scoring import validate_lift, write_scored_file
from campaign_engine.queries.season import (
    load_customers_and_model,
    get_ranked_customers,
    get_scored_customers,
)
from campaign_engine.workspace import new_run_folder


def validate_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored file, join it to actual purchases and return conversion and lift by decile."""
    customers, model = load_customers_and_model(spark, data_dir)
    output_dir = new_run_folder(spark, "validation")
    scored_df = write_scored_file(customers, model, f"{output_dir}/scored")
    return validate_lift(scored_df, customers, output_dir)


def lift_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the top decile's converter share, conversion rate, baseline and lift."""
    return lift.top_decile_summary(
        lift.lift_table(get_ranked_customers(spark, data_dir))
    )


def conversion_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decile's conversion rate, classified as above, at or below the planning baseline."""
    return lift.conversion_by_decile(get_ranked_customers(spark, data_dir))


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of converters and of the list at each sub-decile."""
    return lift.cumulative_gains(get_ranked_customers(spark, data_dir, subdeciles=True))


def predicted_vs_actual_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's mean predicted score with its actual conversion rate."""
    return lift.predicted_vs_actual(get_ranked_customers(spark, data_dir))


def lift_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each decile's lift, to distinguish lift from noise."""
    return lift.bootstrap_lift_intervals(get_ranked_customers(spark, data_dir))


def decile_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean score and mean signal shares for each decile."""
    return summaries.decile_summary(get_ranked_customers(spark, data_dir, shares=True))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, converters, conversion rate, lift and signal shares of each campaign tier."""
    return summaries.tier_summary(get_ranked_customers(spark, data_dir, shares=True))


def driver_mix_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's signal shares and dominant driver, to brief the creative team."""
    return summaries.signal_mix_by_tier(
        get_ranked_customers(spark, data_dir, shares=True)
    )


def driver_mix_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decile's signal shares and dominant driver, to show where messaging should change."""
    return summaries.signal_mix(
        get_ranked_customers(spark, data_dir, shares=True), "model_decile"
    )


def budget_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of likely buyers, and of scored customers, in the three send tiers."""
    scored_df = get_scored_customers(spark, data_dir)
    return summaries.budget_efficiency(scored_df, ScoreBands.fit(scored_df))


def score_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring run KPIs: customer counts, Priority tier size, score lift and score range."""
    return summaries.score_kpis(
        get_ranked_customers(spark, data_dir, keep_unscored=True)
    )
