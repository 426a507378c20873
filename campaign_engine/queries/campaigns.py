"""Queries on past campaigns: point-in-time features, incremental lift and audience fatigue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import FEATURES, OUTCOME
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.operators import (
    attribution,
    experiments,
    features,
    holdouts,
    profiling,
)
from campaign_engine.operators.calendar import MEMBER_KEY, CampaignCalendar
from campaign_engine.operators.suppression_history import suppression_dates
from campaign_engine.plans import inputs, studies, uplift
from campaign_engine.queries.season import (
    BACKTEST_CUTOFF,
    SPRING_WINDOW,
    AS_OF_DATE,
    load_champion_model,
)
from campaign_engine.sources.tables import replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import new_run_folder


def campaign_features_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every known customer's purchase flags and outcome for the spring window."""
    contacts, orders = Warehouse(spark, data_dir).open(
        "contact_records", "order_headers"
    )
    customers = (
        contacts.select(*aliased_columns(customer_id="enterprise_id"))
        .dropna()
        .distinct()
    )
    window_features = features.with_window_flags(customers, orders, *SPRING_WINDOW)
    return replace_table(window_features, new_run_folder(spark, "window_features"))


def campaign_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time features and outcomes for every past campaign audience."""
    history = inputs.feature_history(Warehouse(spark, data_dir))
    member_features = history.select(*MEMBER_KEY, "segment", *FEATURES, OUTCOME)
    return replace_table(member_features, new_run_folder(spark, "feature_history"))


def decile_lift_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion model's decile lift for each past campaign."""
    warehouse = Warehouse(spark, data_dir)
    history = inputs.feature_history(warehouse)
    return experiments.decile_lift_by_campaign(history, load_champion_model(warehouse))


def holdout_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental conversions by comparing its test and holdout cells."""
    tables = Warehouse(spark, data_dir).open(*inputs.CAMPAIGN_TABLES)
    return experiments.holdout_lift(features.member_revenue(*tables))


def adjusted_holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental lift, adjusted by pre-send scores to reduce variance."""
    warehouse = Warehouse(spark, data_dir)
    return holdouts.adjusted_lift(
        inputs.feature_history(warehouse), load_champion_model(warehouse)
    )


def campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's incremental revenue over its holdout with its send cost."""
    *tables, costs = Warehouse(spark, data_dir).open(
        *inputs.CAMPAIGN_TABLES, "campaign_costs"
    )
    return holdouts.compute_payback(features.member_revenue(*tables), costs)


def holdout_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout size the next campaign of each channel and kind needs to detect lift."""
    audiences, calendar, orders = Warehouse(spark, data_dir).open(
        *inputs.CAMPAIGN_TABLES
    )
    return holdouts.plan_sample_sizes(
        features.member_revenue(audiences, calendar, orders), calendar, AS_OF_DATE
    )


def campaign_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every order, attributed to at most one campaign; also write the totals."""
    tables = Warehouse(spark, data_dir).open(*inputs.CAMPAIGN_TABLES)
    output_dir = new_run_folder(spark, "attribution")
    attributed_orders = replace_table(
        attribution.attribute_orders(*tables), f"{output_dir}/orders"
    )
    replace_table(
        attribution.summarize_attribution(attributed_orders), f"{output_dir}/totals"
    )
    return attributed_orders


def incremental_lift_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incremental lift over the holdout for each campaign tier."""
    warehouse = Warehouse(spark, data_dir)
    history = inputs.feature_history(warehouse)
    return experiments.holdout_lift_by_tier(history, load_champion_model(warehouse))


def uplift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the uplift score by measuring incremental lift in each of its deciles."""
    history = inputs.feature_history(Warehouse(spark, data_dir))
    return uplift.validate_uplift(history, BACKTEST_CUTOFF, AS_OF_DATE)


def time_to_purchase_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-purchase curves for the test and holdout cells by dominant score driver."""
    warehouse = Warehouse(spark, data_dir)
    return studies.time_to_purchase(
        warehouse, load_champion_model(warehouse), AS_OF_DATE
    )


def contact_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by the number of sends a customer had in the previous 90 days."""
    tables = Warehouse(spark, data_dir).open(*inputs.CAMPAIGN_TABLES)
    return experiments.contact_fatigue(features.member_revenue(*tables))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of contacted customers per channel and quarter, and overall."""
    tables = Warehouse(spark, data_dir).open("campaign_audiences", "campaign_calendar")
    return experiments.estimate_reach(*tables)


def base_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure base score drift between past audiences and current customers to flag retraining."""
    tables = Warehouse(spark, data_dir).open("campaign_audiences", "customer_signals")
    return profiling.base_score_drift(*tables)


def holdout_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pre-send covariate balance between each campaign's test and holdout cells."""
    return experiments.check_covariate_balance(
        inputs.feature_history(Warehouse(spark, data_dir))
    )


def suppressed_sends_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers each campaign contacted who should have been suppressed."""
    audiences, calendar, orders, contacts = Warehouse(spark, data_dir).open(
        *inputs.CAMPAIGN_TABLES, "contact_records"
    )
    members = CampaignCalendar(calendar).members(audiences)
    return experiments.audit_suppressed_sends(
        members, suppression_dates(contacts, orders)
    )


def campaign_buyer_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each campaign window's buyers by origin: contacted, held out, new or not selected."""
    return experiments.buyer_origins(
        *Warehouse(spark, data_dir).open(*inputs.CAMPAIGN_TABLES)
    )
