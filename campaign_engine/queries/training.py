"""Train the propensity model and its challengers. Single-class input yields an empty result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import OUTCOME
from campaign_engine.errors import SingleClassError
from campaign_engine.frames import create_local_df
from campaign_engine.operators.training import COEFFICIENT_SCHEMA, coefficient_table
from campaign_engine.operators.validation import compare_feature_sets
from campaign_engine.plans import inputs, studies
from campaign_engine.plans.base_scores import build_base_scores
from campaign_engine.plans.campaign_cycle import run_cycle
from campaign_engine.plans.model_refresh import run_model_refresh
from campaign_engine.plans.training import fit_and_save, train
from campaign_engine.queries.season import (
    BACKTEST_CUTOFF,
    AS_OF_DATE,
    customer_file,
    load_champion_model,
)
from campaign_engine.sources.csv_files import replace_csv
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import new_run_folder

REVIEW_DATES = (date(2024, 12, 1), date(2025, 6, 1), date(2025, 12, 1), AS_OF_DATE)

_SPLIT = f"customer_id bigint, {OUTCOME} int, split string"


def train_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, cap, fit, evaluate and save; return the saved model's score for each labelled row."""
    output_dir = new_run_folder(spark, "training")
    try:
        run = train(
            customer_file(spark, data_dir),
            f"{output_dir}/model",
            f"{output_dir}/evaluation",
        )
    except SingleClassError:
        return create_local_df(
            spark, [], f"{_SPLIT}, predicted_score double, predicted_class int"
        )
    return run.scored.select(
        "customer_id", OUTCOME, "split", "predicted_score", "predicted_class"
    )


def fit_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all labelled customers; return its saved coefficients and bounds."""
    try:
        model = fit_and_save(
            customer_file(spark, data_dir), new_run_folder(spark, "model")
        )
    except SingleClassError:
        return create_local_df(spark, [], COEFFICIENT_SCHEMA)
    return coefficient_table(spark, model)


def campaign_cycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the campaign's customer file, then train on it, score it and validate the lift."""
    output_dir = new_run_folder(spark, "campaign_cycle")
    export_path = f"{output_dir}/customer_file"
    replace_csv(customer_file(spark, data_dir), export_path)
    try:
        return run_cycle(
            spark,
            export_path,
            f"{output_dir}/model",
            f"{output_dir}/run",
            id_type="bigint",
        )
    except SingleClassError:
        return create_local_df(
            spark,
            [],
            "customer_id bigint, split string, predicted_score double, model_decile int,"
            " campaign_tier string, decile_lift double",
        )


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's out-of-fold score and the lift of their fold."""
    scored = studies.cross_validate(
        customer_file(spark, data_dir), new_run_folder(spark, "folds")
    )
    return scored.select("customer_id", OUTCOME, "fold", "predicted_score", "fold_lift")


def tree_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from logistic regression and boosted tree models trained on the same rows."""
    output_dir = new_run_folder(spark, "tree_challenger")
    try:
        return studies.compare_with_boosted_trees(
            customer_file(spark, data_dir), output_dir
        )
    except SingleClassError:
        return create_local_df(
            spark, [], f"{_SPLIT}, logistic_score double, tree_score double"
        )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loss and AUC when dropping each feature group or adding the unused occasion flags."""
    return compare_feature_sets(customer_file(spark, data_dir))


def per_campaign_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per past campaign and return the coefficients for comparison across seasons."""
    warehouse = Warehouse(spark, data_dir)
    history = inputs.feature_history(warehouse)
    output_dir = new_run_folder(spark, "campaign_models")
    return studies.fit_campaign_models(
        history, warehouse["campaign_calendar"], output_dir
    )


def model_decay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on campaigns before the backtest cutoff and return AUC on each past-year campaign."""
    history = inputs.feature_history(Warehouse(spark, data_dir))
    metrics = studies.backtest(
        history, BACKTEST_CUTOFF, new_run_folder(spark, "backtest")
    )
    return metrics.drop("top_decile_lift")


def model_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain every six months; return the saved log of challenger lift and promotion decisions."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_run_folder(spark, "model_refresh")
    return run_model_refresh(
        warehouse, load_champion_model(warehouse), REVIEW_DATES, output_dir
    )


def upstream_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's expected revenue over the next 13 months and their 0-10 base score."""
    return build_base_scores(
        Warehouse(spark, data_dir), AS_OF_DATE, new_run_folder(spark, "base_scores")
    )
