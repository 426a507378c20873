"""Queries that evaluate the saved models' ranking quality and calibrate their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.outcomes import HAS_OUTCOME
from campaign_engine.operators import comparison, metrics
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.histograms import to_histogram_rows, score_histogram
from campaign_engine.plans.training import calibrate_with_sigmoid, calibrate_with_steps
from campaign_engine.queries.season import (
    CHALLENGER_VERSION,
    CHAMPION_VERSION,
    load_customers_and_model,
    get_scored_customers,
)
from campaign_engine.sources.model_store import iter_model_batches, select_model
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import new_run_folder


def top_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-decile lift, the primary model quality metric, over labelled customers."""
    labelled = get_scored_customers(spark, data_dir).filter(HAS_OUTCOME)
    return metrics.top_decile_lift(
        to_histogram_rows(ScoreBands.fit(labelled).label(labelled))
    )


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve over all labelled customers."""
    return metrics.auc(score_histogram(get_scored_customers(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy when a score above 0.5 predicts a purchase."""
    return metrics.classification_report(
        to_histogram_rows(get_scored_customers(spark, data_dir))
    )


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute list size, precision, recall and false-positive rate at every score threshold."""
    return metrics.threshold_curve(
        score_histogram(get_scored_customers(spark, data_dir))
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by top-decile lift and report each model's AUC."""
    customers, models = Warehouse(spark, data_dir).open(
        "customer_signals", "scoring_models"
    )
    return comparison.compare_models(customers, iter_model_batches(models))


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how customers would move between deciles if the challenger replaced the champion."""
    customers, models = Warehouse(spark, data_dir).open(
        "customer_signals", "scoring_models"
    )
    champion, challenger = (
        select_model(models, version)
        for version in (CHAMPION_VERSION, CHALLENGER_VERSION)
    )
    return comparison.decile_migration(customers, champion, challenger)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the isotonic mapping from score to calibrated conversion probability."""
    mapping = calibrate_with_steps(
        *load_customers_and_model(spark, data_dir), new_run_folder(spark, "isotonic")
    )
    return mapping.drop("model_version")


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save Platt scaling; return each customer's calibrated conversion probability."""
    customers, model = load_customers_and_model(spark, data_dir)
    calibrated = calibrate_with_sigmoid(
        customers, model, new_run_folder(spark, "platt")
    )
    return calibrated.select(
        "customer_id",
        "predicted_score",
        "calibrated_probability",
        "slope",
        "intercept_shift",
    )
