"""Configuration for the current campaign season and data loaders shared by the queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.order_rules import DormancyRules
from campaign_engine.model import PropensityModel
from campaign_engine.operators.scoring import rank_customers, with_scores
from campaign_engine.sources.model_store import select_model
from campaign_engine.sources.warehouse import Warehouse

AS_OF_DATE = date(2026, 6, 1)
DORMANCY_RULES = DormancyRules(as_of=AS_OF_DATE)

CHAMPION_VERSION = "v1"
CHALLENGER_VERSION = "v2"

SPRING_WINDOW = (date(2026, 4, 14), date(2026, 4, 21))
NEXT_WINDOW = (date(2026, 6, 8), date(2026, 6, 21))
HOLIDAY_SEASON = (date(2025, 11, 1), date(2026, 1, 31))

# Backtests train on campaigns that ended before this date and are evaluated on later ones.
BACKTEST_CUTOFF = date(2025, 6, 1)

# The last full build of the incremental tables covered rows loaded before this timestamp.
LAST_FULL_BUILD = datetime(2026, 1, 1)


def load_champion_model(warehouse: Warehouse) -> PropensityModel:
    return select_model(warehouse["scoring_models"], CHAMPION_VERSION)


def customer_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir)["customer_signals"]


def load_customers_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PropensityModel]:
    customers, models = Warehouse(spark, data_dir).open(
        "customer_signals", "scoring_models"
    )
    return customers, select_model(models, CHAMPION_VERSION)


def get_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_scores(*load_customers_and_model(spark, data_dir))


def get_ranked_customers(
    spark: SparkSession, data_dir: str, **options: bool
) -> DataFrame:
    return rank_customers(*load_customers_and_model(spark, data_dir), **options)
