"""Two-model uplift (T-learner): separate purchase models for contacted and holdout customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from campaign_engine.columns import BASE_SCORE, FEATURES, OUTCOME, PURCHASE_FLAGS
from campaign_engine.frames import create_local_df
from campaign_engine.functions.numeric import is_finite
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.model import PropensityModel
from campaign_engine.operators.experiments import (
    IN_EXPERIMENT,
    IS_HOLDOUT,
    holdout_lift_by_uplift,
)
from campaign_engine.operators.features import with_window_flags
from campaign_engine.operators.logistic import MODEL_KEY, Objective, minimize
from campaign_engine.operators.quantiles import exact_quantiles, value_counts
from campaign_engine.operators.training import (
    OUTCOME_SUMS,
    L2_PENALTY,
    aggregate_outcomes,
    filter_trainable_rows,
)
from campaign_engine.operators.winsorize import CAP_PERCENTILES, bounds_from_quantiles
from campaign_engine.plans.inputs import feature_history
from campaign_engine.sources.model_store import save_models
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import materialize, materialize_as_parquet

CELL_VERSIONS = ("contacted", "held_out")

# Uplift is a small difference between two probabilities, so both fits need a tight tolerance.
_STEP_TOLERANCE = 1e-7


def score_uplift(
    warehouse: Warehouse,
    as_of: date,
    start_date: date,
    end_date: date,
    models_path: str,
) -> DataFrame:
    """Return each customer's in-window purchase probability with and without a send, and uplift.

    Both models are trained on campaigns that ended before `as_of`, then saved. Returns an empty
    DataFrame if either cell lacks converters or non-converters.
    """
    models = fit_cell_models(
        feature_history(warehouse).filter(f"window_end < {literal(as_of)}")
    )
    if not models:
        schema = (
            "customer_id bigint, p_contacted double, p_held_out double, uplift double"
        )
        return create_local_df(warehouse.spark, [], schema)
    save_models(warehouse.spark, models, models_path)

    customers, orders = warehouse.open("customer_signals", "order_headers")
    scorable = customers.select("customer_id", BASE_SCORE).filter(is_finite(BASE_SCORE))
    return (
        with_window_flags(scorable, orders, start_date, end_date, PURCHASE_FLAGS)
        .select(
            "customer_id",
            *aliased_columns(**{f"p_{m.version}": m.probability() for m in models}),
        )
        .withColumns(column_map(uplift="p_contacted - p_held_out"))
    )


def validate_uplift(history: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Run out-of-time validation of uplift models trained on campaigns ending before `cutoff`.

    Scores campaigns that started on or after `cutoff` and ended before `as_of`. Effective models
    show the highest incremental lift in decile 1. Returns an empty DataFrame if either training
    cell lacks a class.
    """
    columns = ("segment", "window_start", "window_end", *FEATURES, OUTCOME)
    members = materialize_as_parquet(
        filter_trainable_rows(history.filter(IN_EXPERIMENT)).select(*columns)
    )
    is_before_cutoff = f"window_end < {literal(cutoff)}"
    models = {
        model.version: model
        for model in fit_cell_models(members.filter(is_before_cutoff))
    }
    if not models:
        return holdout_lift_by_uplift(members.limit(0), "0D")
    validation_members = members.filter(
        f"NOT {is_before_cutoff} AND window_start >= {literal(cutoff)} AND window_end < {literal(as_of)}"
    )
    return holdout_lift_by_uplift(
        validation_members, " - ".join(models[v].probability() for v in CELL_VERSIONS)
    )


def fit_cell_models(history: DataFrame) -> list[PropensityModel]:
    """Fit one model each for the test and holdout cells. They share winsorization bounds and use
    no class weights, so their probabilities stay calibrated and can be subtracted."""
    members = filter_trainable_rows(history.filter(IN_EXPERIMENT))
    patterns = materialize(aggregate_outcomes(members, model_key=f"int({IS_HOLDOUT})"))
    cell_counts = patterns.groupBy(MODEL_KEY).agg(*aliased_columns(**OUTCOME_SUMS))
    if cell_counts.filter("n_converters > 0 AND n_non_converters > 0").count() < len(
        CELL_VERSIONS
    ):
        return []

    feature_counts = value_counts(
        patterns, FEATURES, weight="n_converters + n_non_converters"
    )
    quantiles = dict(
        exact_quantiles(materialize(feature_counts), CAP_PERCENTILES).collect()
    )
    bounds = {
        feature: bounds_from_quantiles(quantiles[feature]) for feature in FEATURES
    }
    objective = Objective(
        list(bounds.values()), penalty=L2_PENALTY, step_tolerance=_STEP_TOLERANCE
    )
    fits = minimize(
        patterns, FEATURES, dict.fromkeys(range(len(CELL_VERSIONS)), objective)
    )
    return [
        PropensityModel(
            CELL_VERSIONS[key],
            fit.intercept,
            dict(zip(FEATURES, fit.coefficients)),
            bounds,
        )
        for key, fit in fits.items()
    ]
