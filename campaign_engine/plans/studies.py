"""Diagnostic jobs for the purchase model: stability, benchmarking, seasonality and decay."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campaign_engine.columns import BASE_SCORE, OUTCOME
from campaign_engine.frames import run_concurrently
from campaign_engine.functions.numeric import SCORE_DECIMALS, is_finite, round_half_even
from campaign_engine.functions.signals import SIGNAL_GROUPS, dominant_group_title
from campaign_engine.functions.sql import (
    explode_rows,
    column_map,
    case_when,
    literal,
    aliased_columns,
)
from campaign_engine.operators.experiments import IN_EXPERIMENT, IS_TEST
from campaign_engine.operators.logistic import MODEL_KEY
from campaign_engine.operators.metrics import ranking_quality
from campaign_engine.operators.sampling import DEFAULT_SEED, stratified_split
from campaign_engine.operators.timing import days_to_purchase, purchase_curves
from campaign_engine.operators.training import (
    OUTCOME_SUMS,
    fit_in_batches,
    fit_models,
    aggregate_outcomes,
    filter_trainable_rows,
)
from campaign_engine.operators.trees import TreeSettings, fit_trees, with_tree_scores
from campaign_engine.operators.validation import model_decay, out_of_fold_scores
from campaign_engine.plans.inputs import feature_history
from campaign_engine.sources.model_store import save_model_batches
from campaign_engine.sources.schemas import MODEL_SUFFIXES
from campaign_engine.sources.tables import replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import materialize

_CAMPAIGN_VERSION_PREFIX = "campaign_"


def cross_validate(
    customers: DataFrame, output_dir: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return out-of-fold scores with each fold's top-decile lift.

    Writes the per-fold metrics and their mean and standard deviation.
    """
    scored = out_of_fold_scores(customers, n_folds, seed)
    fold_metrics = replace_table(
        ranking_quality(scored, ["fold"]), f"{output_dir}/folds"
    )
    summary_expr = explode_rows(
        {"metric": literal(name), "mean": f"avg({name})", "std": f"stddev_samp({name})"}
        for name in ("top_decile_lift", "auc")
    )
    replace_table(fold_metrics.selectExpr(summary_expr), f"{output_dir}/summary")
    fold_lifts = fold_metrics.select(
        "fold", *aliased_columns(fold_lift="top_decile_lift")
    )
    return scored.join(broadcast(fold_lifts), "fold", "left")


def compare_with_boosted_trees(
    customers: DataFrame,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the logistic model and boosted trees on the same split; write scores and test metrics."""
    split = stratified_split(filter_trainable_rows(customers), seed)
    patterns = materialize(aggregate_outcomes(split.filter("split = 'train'")))
    models, trees = run_concurrently(
        customers.sparkSession,
        partial(fit_models, patterns),
        partial(fit_trees, patterns, settings, seed),
    )
    combined_scores = with_tree_scores(split, trees).select(
        "customer_id",
        OUTCOME,
        "split",
        *aliased_columns(logistic_score=models[0].score()),
        "tree_score",
    )
    scores = replace_table(combined_scores, f"{output_dir}/scores")
    unpivot_expr = explode_rows(
        {
            "model": literal(name),
            "predicted_score": round_half_even(column, SCORE_DECIMALS),
        }
        for name, column in (("logistic", "logistic_score"), ("tree", "tree_score"))
    )
    test_scores = scores.filter("split = 'test'").selectExpr(OUTCOME, unpivot_expr)
    replace_table(ranking_quality(test_scores, ["model"]), f"{output_dir}/comparison")
    return scores


def fit_campaign_models(
    history: DataFrame, calendar: DataFrame, output_dir: str
) -> DataFrame:
    """Fit one model per campaign in `feature_history`, using its contacted members.

    Writes the models and the campaigns that could not be fitted; returns the stored coefficients.
    """
    patterns = materialize(
        aggregate_outcomes(
            filter_trainable_rows(history.filter(IS_TEST)), model_key="campaign_id"
        )
    )
    model_batches = (
        [
            replace(model, version=f"{_CAMPAIGN_VERSION_PREFIX}{key}")
            for key, model in batch.items()
        ]
        for batch in fit_in_batches(patterns)
    )
    saved_models = save_model_batches(
        history.sparkSession, model_batches, f"{output_dir}/models"
    )

    outcomes = patterns.groupBy(*aliased_columns(campaign_id=MODEL_KEY)).agg(
        *aliased_columns(**OUTCOME_SUMS)
    )
    skip_reason = case_when(
        [
            ("n_converters IS NULL", "'no_usable_rows'"),
            ("n_converters = 0", "'no_converters'"),
            ("n_non_converters = 0", "'only_converters'"),
        ]
    )
    unfitted = (
        calendar.join(outcomes, "campaign_id", "left")
        .select("campaign_id", *aliased_columns(reason=skip_reason))
        .filter("reason IS NOT NULL")
    )
    replace_table(unfitted, f"{output_dir}/unfitted")

    terms = {
        "intercept": "intercept",
        **{f: f"coef_{suffix}" for f, suffix in MODEL_SUFFIXES.items()},
    }
    return saved_models.selectExpr(
        f"bigint(substring(model_version, {len(_CAMPAIGN_VERSION_PREFIX) + 1})) AS campaign_id",
        explode_rows(
            {"term": literal(term), "coefficient": column}
            for term, column in terms.items()
        ),
        "n_rows",
        "n_converters",
    )


def backtest(history: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Compute AUC and top-decile lift on each later campaign for a model frozen at `cutoff`."""
    return replace_table(
        model_decay(history.filter(IS_TEST), cutoff), f"{output_dir}/decay"
    )


def time_to_purchase(
    warehouse: Warehouse, model: PropensityModel, as_of: date
) -> DataFrame:
    """Return test and holdout purchase curves, grouped by each member's dominant score driver.

    If the holdout curve converges with the test curve, the send only made purchases happen sooner.
    """
    calendar, orders = warehouse.open("campaign_calendar", "order_headers")
    abs_contributions = {
        group.name: f"abs({model.contribution(group.features)})"
        for group in SIGNAL_GROUPS
    }
    members = (
        feature_history(warehouse)
        .filter(f"({IN_EXPERIMENT}) AND {is_finite(BASE_SCORE)}")
        .withColumns(column_map(**abs_contributions))
        .withColumns(
            column_map(dominant_driver=dominant_group_title(list(abs_contributions)))
        )
        .select("enterprise_id", "window_start", "dominant_driver", "segment")
    )
    first_send_date = calendar.selectExpr("min(window_start)").first()[0]
    subsequent_orders = orders.filter(f"order_date >= {literal(first_send_date)}")
    return purchase_curves(
        days_to_purchase(members, subsequent_orders, as_of),
        ["dominant_driver", "segment"],
    )
