"""Scheduled retraining: fit a challenger on point-in-time data and promote it if lift improves.

The output directory contains:

- `challengers/<date>`: the saved challenger model for each review;
- `examples/<date>`: the aggregated outcomes used to train and test that challenger;
- `reviews`: the review log, appended to as the last step of each review;
- `in_use`: the active model as of the latest logged review. Scoring jobs should read this path.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.errors import ConfigurationError
from campaign_engine.frames import create_local_df, run_concurrently
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.model import PropensityModel
from campaign_engine.operators.bands import assign_deciles_by_group
from campaign_engine.operators.experiments import IS_TEST
from campaign_engine.operators.features import feature_history
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.logistic import MODEL_KEY
from campaign_engine.operators.metrics import top_decile_lift
from campaign_engine.operators.ordering import window_clause
from campaign_engine.operators.training import (
    OUTCOME_SUMS,
    fit_models,
    aggregate_outcomes,
    pattern_histogram,
    filter_trainable_rows,
)
from campaign_engine.plans.inputs import CAMPAIGN_TABLES
from campaign_engine.plans.stages import StageTracker
from campaign_engine.sources.change_log import ChangeLog
from campaign_engine.sources.model_store import load_model, select_model, save_models
from campaign_engine.sources.schemas import to_ddl
from campaign_engine.sources.tables import read_table, replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import materialize

REVIEW_LOG_SCHEMA = {
    "review_date": "date",
    "n_train": "bigint",
    "n_test": "bigint",
    "incumbent_version": "string",
    "incumbent_lift": "double",
    "challenger_lift": "double",
    "promoted": "boolean",
    "active_version": "string",
}

# The most recent 1/N of campaigns are held out as the test set.
TEST_SPLIT_MODULUS = 5

_TRAINING, _TESTING = 0, 1
_MAX_CONCURRENT_CHALLENGERS = 4


def run_model_refresh(
    warehouse: Warehouse,
    initial_model: PropensityModel,
    review_dates: Iterable[date],
    output: str,
) -> DataFrame:
    """Run pending reviews in chronological order and return the stored review log.

    Rerun to resume, or pass a later date to add a review. Challengers do not depend on earlier
    reviews, so they are fitted concurrently; only promotion decisions are sequential.
    """
    spark = warehouse.spark
    stages = StageTracker(spark, output, settings=initial_model)
    review_log = ChangeLog(spark, f"{output}/reviews", REVIEW_LOG_SCHEMA)
    completed_reviews = review_log.read().orderBy("review_date").collect()
    pending_dates = sorted(
        set(review_dates) - {review.review_date for review in completed_reviews}
    )
    if (
        completed_reviews
        and pending_dates
        and pending_dates[0] < completed_reviews[-1].review_date
    ):
        raise ConfigurationError(
            f"{output} already holds a review after {pending_dates[0]}."
        )

    def activate_model(model: PropensityModel) -> None:
        publish = partial(save_models, spark, [model], f"{output}/in_use")
        stages.run(f"in-use-{model.version}", publish)

    def run_challenger_stage(day: date) -> None:
        stages.run(
            f"challenger-{day}", partial(_fit_challenger, warehouse, day, output)
        )

    promotion_dates = [
        review.review_date for review in completed_reviews if review.promoted
    ]
    active_model = initial_model
    if promotion_dates:
        active_model = load_model(spark, f"{output}/challengers/{promotion_dates[-1]}")
    activate_model(active_model)

    for start in range(0, len(pending_dates), _MAX_CONCURRENT_CHALLENGERS):
        batch_dates = pending_dates[start : start + _MAX_CONCURRENT_CHALLENGERS]
        run_concurrently(
            spark, *(partial(run_challenger_stage, day) for day in batch_dates)
        )
        for day in batch_dates:
            log_row, active_model = _review_challenger(spark, day, active_model, output)
            review_log.write(
                create_local_df(spark, [log_row], to_ddl(REVIEW_LOG_SCHEMA))
            )
            activate_model(active_model)
    return review_log.read()


def _fit_challenger(warehouse: Warehouse, day: date, output: str) -> None:
    """Fit and save a challenger. The model table is empty if the training data lacks a class."""
    examples = replace_table(
        _load_examples_as_of(warehouse, day), f"{output}/examples/{day}"
    )
    fitted_models = fit_models(examples.filter(f"{MODEL_KEY} = {_TRAINING}")).values()
    challengers = [replace(model, version=day.isoformat()) for model in fitted_models]
    save_models(warehouse.spark, challengers, f"{output}/challengers/{day}")


def _load_examples_as_of(warehouse: Warehouse, day: date) -> DataFrame:
    """Aggregate outcomes by train/test split from campaigns ended and orders loaded before `day`."""
    audiences, calendar, orders = warehouse.open(*CAMPAIGN_TABLES)
    ended_campaigns = calendar.filter(f"window_end < {literal(day)}")
    history = feature_history(
        audiences.filter(IS_TEST),
        ended_campaigns,
        orders.filter(f"loaded_at < {literal(day)}"),
    )
    outcome_counts = materialize(
        aggregate_outcomes(filter_trainable_rows(history), model_key="campaign_id")
    )
    recency_rank = (
        f"row_number() {window_clause(order='window_end DESC, campaign_id DESC')}"
    )
    is_holdout = (
        f"{recency_rank} <= ceil(count(*) {window_clause()} / {TEST_SPLIT_MODULUS})"
    )
    campaign_splits = (
        ended_campaigns.withColumns(column_map(**{MODEL_KEY: "campaign_id"}))
        .join(outcome_counts.select(MODEL_KEY).distinct(), MODEL_KEY)
        .select(
            MODEL_KEY,
            *aliased_columns(side=f"bigint(if({is_holdout}, {_TESTING}, {_TRAINING}))"),
        )
    )
    features = outcome_counts.drop(MODEL_KEY, *OUTCOME_SUMS).columns
    return (
        join_lookup(outcome_counts, materialize(campaign_splits), MODEL_KEY)
        .groupBy("side", *features)
        .agg(*aliased_columns(**OUTCOME_SUMS))
        .withColumnRenamed("side", MODEL_KEY)
    )


def _review_challenger(
    spark: SparkSession, day: date, incumbent: PropensityModel, output: str
) -> tuple[tuple, PropensityModel]:
    """Compare top-decile lift; return the log row and the active model. Ties keep the incumbent."""
    examples = read_table(spark, f"{output}/examples/{day}")
    challenger_df = read_table(spark, f"{output}/challengers/{day}")
    challenger = None if challenger_df.isEmpty() else select_model(challenger_df)
    test_df = examples.filter(f"{MODEL_KEY} = {_TESTING}")

    def compute_lift(model: PropensityModel | None) -> float | None:
        if model is None:
            return None
        histogram = materialize(pattern_histogram(test_df, model.score()))
        return (
            top_decile_lift(assign_deciles_by_group(histogram)).first().lift_multiplier
        )

    split_sizes_df = examples.groupBy(MODEL_KEY).agg(
        *aliased_columns(n="sum(n_converters + n_non_converters)")
    )
    split_sizes, incumbent_lift, challenger_lift = run_concurrently(
        spark,
        split_sizes_df.collect,
        partial(compute_lift, incumbent),
        partial(compute_lift, challenger),
    )
    n_train, n_test = (
        dict(split_sizes).get(split, 0) for split in (_TRAINING, _TESTING)
    )
    promoted = (challenger_lift or 0) > (incumbent_lift or 0)
    active_model = challenger if promoted else incumbent
    log_row = (
        day,
        n_train,
        n_test,
        incumbent.version,
        incumbent_lift,
        challenger_lift,
        promoted,
        active_model.version,
    )
    return log_row, active_model
