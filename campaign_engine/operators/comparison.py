"""Compare models and measure the impact of switching models or refreshing customer data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campaign_engine.columns import FEATURES
from campaign_engine.frames import create_local_df, run_concurrently
from campaign_engine.functions.numeric import SCORE_DECIMALS, logistic, round_half_even
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.model import PropensityModel
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.logistic import MODEL_KEY
from campaign_engine.operators.metrics import histogram_quality
from campaign_engine.operators.ordering import window_clause
from campaign_engine.operators.scoring import with_scores
from campaign_engine.operators.training import (
    aggregate_outcomes,
    pattern_histogram,
    filter_trainable_rows,
)
from campaign_engine.workspace import materialize


def compare_models(
    customers: DataFrame, model_batches: Iterator[Sequence[PropensityModel]]
) -> DataFrame:
    """Rank models by top-decile lift on the labelled customers, and report their AUC.

    The input is scanned once and aggregated into distinct feature patterns. Each batch of models
    is joined to these as a DataFrame, so neither the query plan nor any broadcast grows with the
    total number of models.
    """
    patterns = materialize(aggregate_outcomes(filter_trainable_rows(customers)))
    metrics = _evaluate_model_batch(patterns, next(model_batches, []))
    for models in model_batches:
        metrics = materialize(metrics.union(_evaluate_model_batch(patterns, models)))
    lift_window = window_clause(order="top_decile_lift DESC NULLS LAST, model_version")
    return metrics.withColumns(column_map(lift_rank=f"row_number() {lift_window}"))


def _evaluate_model_batch(
    patterns: DataFrame, models: Sequence[PropensityModel]
) -> DataFrame:
    def get_terms(model: PropensityModel) -> list[tuple]:
        return [(model.coefficients[name], *model.bounds_of(name)) for name in FEATURES]

    parameters = create_local_df(
        patterns.sparkSession,
        ((0, model.version, model.intercept, get_terms(model)) for model in models),
        f"{MODEL_KEY} bigint, model_version string, intercept double,"
        " terms array<struct<weight: double, lower: double, upper: double>>",
    )
    contributions = " + ".join(
        f"terms[{i}].weight * least(greatest(double({name}), terms[{i}].lower), terms[{i}].upper)"
        for i, name in enumerate(FEATURES)
    )
    score = round_half_even(logistic(f"{contributions} + intercept"), SCORE_DECIMALS)
    group_cols = ["model_version"]
    histogram = pattern_histogram(
        patterns.join(broadcast(parameters), MODEL_KEY), score, group_cols
    )
    return (
        parameters.join(
            broadcast(histogram_quality(materialize(histogram), group_cols)),
            group_cols,
            "left",
        )
        .fillna(0, ["n_customers", "decile_1_customers"])
        .select(
            *group_cols, "n_customers", "decile_1_customers", "top_decile_lift", "auc"
        )
    )


def decile_migration(
    customers: DataFrame, current: PropensityModel, challenger: PropensityModel
) -> DataFrame:
    """Count customers by decile transition from the current model to the challenger."""
    current_bands, challenger_bands = run_concurrently(
        customers.sparkSession,
        partial(ScoreBands.fit, with_scores(customers, current)),
        partial(ScoreBands.fit, with_scores(customers, challenger)),
    )
    current_deciles = current_bands.label(with_scores(customers, current)).select(
        *FEATURES, *aliased_columns(from_decile="model_decile")
    )
    return (
        challenger_bands.label(with_scores(current_deciles, challenger))
        .groupBy("from_decile", *aliased_columns(to_decile="model_decile"))
        .agg(*aliased_columns(n_customers="count(*)"))
        .withColumns(
            column_map(
                share_of_from=f"n_customers / sum(n_customers) {window_clause(['from_decile'])}"
            )
        )
    )


def tier_changes(
    customers: DataFrame, updates: DataFrame, model: PropensityModel
) -> DataFrame:
    """Count tier transitions from `updates` (one row per customer), keeping the cut points fixed."""
    bands = ScoreBands.fit(with_scores(customers, model))

    def assign_tiers(df: DataFrame, prefix: str) -> DataFrame:
        tier = "coalesce(campaign_tier, 'Unscored')"
        return bands.label(with_scores(df, model, keep_unscored=True)).select(
            "customer_id",
            *aliased_columns(
                **{f"{prefix}_tier": tier, f"{prefix}_score": "predicted_score"}
            ),
        )

    return (
        assign_tiers(updates, "to")
        .join(assign_tiers(customers, "from"), "customer_id", "left")
        .fillna({"from_tier": "New"})
        .groupBy("from_tier", "to_tier")
        .agg(
            *aliased_columns(
                n_customers="count(*)", avg_score_change="avg(to_score - from_score)"
            )
        )
    )
