"""Prepare the customer file for training: profiling, train/test split and winsorization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import BASE_SCORE, FEATURES, LIFETIME_COLUMNS, OUTCOME
from campaign_engine.operators import profiling, sampling, winsorize
from campaign_engine.plans.training import cap_outliers
from campaign_engine.queries.season import customer_file
from campaign_engine.sources.tables import replace_table
from campaign_engine.workspace import new_run_folder

RANK_ERROR = 0.0005


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each numeric input column."""
    return profiling.describe(customer_file(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers 80/20, stratified by outcome, and add balanced class weights."""
    split_df = sampling.stratified_split(customer_file(spark, data_dir))
    replace_table(sampling.split_rates(split_df), new_run_folder(spark, "split_rates"))
    return split_df.select("customer_id", OUTCOME, "split", "class_weight")


def split_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train, test and overall row counts and conversion rates to verify stratification."""
    return sampling.split_rates(
        sampling.stratified_split(customer_file(spark, data_dir))
    )


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's 2nd and 98th percentile bounds and the counts of values outside them."""
    return winsorize.bounds_report(customer_file(spark, data_dir))


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save winsorization bounds on the labelled rows, then apply them to all rows."""
    winsorized_df = cap_outliers(
        customer_file(spark, data_dir), new_run_folder(spark, "bounds")
    )
    return winsorized_df.select("customer_id", *FEATURES, "n_clipped")


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the bounds and medians of high-cardinality columns, within 0.05% rank error."""
    columns = (BASE_SCORE, *LIFETIME_COLUMNS)
    return winsorize.approximate_bounds(
        customer_file(spark, data_dir), columns, RANK_ERROR
    )
