"""Backfills that replay the full warehouse history through each streaming job in micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.frames import run_concurrently
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.scoring import with_scores
from campaign_engine.queries.season import DORMANCY_RULES, load_customers_and_model
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.streaming.campaign_response import CampaignResponseJob
from campaign_engine.streaming.customer_value import CustomerValueJob
from campaign_engine.streaming.job import StreamJob, replay
from campaign_engine.streaming.suppression import SuppressionJob
from campaign_engine.streaming.upload_scores import UploadScoringJob
from campaign_engine.workspace import new_run_folder


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded rows on arrival and assign deciles fitted on the current customer file."""
    customers, model = load_customers_and_model(spark, data_dir)
    bands = ScoreBands.fit(with_scores(customers, model))
    job = UploadScoringJob(
        spark, new_run_folder(spark, "upload_scores"), lambda: (model, bands)
    )
    return _backfill(job, data_dir)


def stream_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the suppression list, with entry start times, from contact and order streams."""
    job = SuppressionJob(spark, new_run_folder(spark, "live_suppression"))
    return _backfill(job, data_dir)


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customer order counts, value and dormancy from order and cancellation streams."""
    job = CustomerValueJob(spark, new_run_folder(spark, "live_value"), DORMANCY_RULES)
    return _backfill(job, data_dir)


def stream_campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into daily orders, new converters and revenue by campaign cell."""
    audiences, calendar = Warehouse(spark, data_dir).open(
        "campaign_audiences", "campaign_calendar"
    )
    job = CampaignResponseJob(
        spark, new_run_folder(spark, "live_response"), audiences, calendar
    )
    return _backfill(job, data_dir)


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    warehouse = Warehouse(job.spark, data_dir)
    replay_tasks = (
        partial(
            replay, warehouse, table_name, columns, f"{job.folder}/input/{table_name}"
        )
        for table_name, columns in job.tables.items()
    )
    return job.catch_up(*run_concurrently(job.spark, *replay_tasks))
