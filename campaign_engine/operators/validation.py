"""Propensity model validation: cross-validation, feature ablation and out-of-time evaluation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from campaign_engine.columns import FEATURES, OCCASION_FLAGS
from campaign_engine.functions.numeric import SCORE_DECIMALS, round_half_even
from campaign_engine.functions.signals import SIGNAL_GROUPS
from campaign_engine.functions.sql import (
    pushdown_barrier,
    column_map,
    case_when,
    literal,
    aliased_columns,
    is_in,
)
from campaign_engine.functions.windows import month_number
from campaign_engine.model import PropensityModel
from campaign_engine.operators.bands import assign_deciles_by_group
from campaign_engine.operators.logistic import MODEL_KEY, log_loss
from campaign_engine.operators.metrics import TOP_DECILE_LIFT, auc, top_decile_lift
from campaign_engine.operators.sampling import DEFAULT_SEED, stratified_folds
from campaign_engine.operators.training import (
    OUTCOME_SUMS,
    fit_models,
    aggregate_outcomes,
    filter_trainable_rows,
)
from campaign_engine.workspace import materialize

FEATURE_VARIANTS = {
    "all": FEATURES,
    **{
        f"no_{group.name}": tuple(
            name for name in FEATURES if name not in group.features
        )
        for group in SIGNAL_GROUPS
    },
    "with_occasions": FEATURES + OCCASION_FLAGS,
}


def out_of_fold_scores(
    customers: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each trainable customer a `fold` and score it with a model fit on the other folds."""
    folds_df = stratified_folds(filter_trainable_rows(customers), n_folds, seed)
    other_folds = f"explode(array_remove(sequence(1L, {n_folds}), {MODEL_KEY}))"
    outcome_counts = aggregate_outcomes(folds_df, model_key="fold").withColumns(
        column_map(**{MODEL_KEY: other_folds})
    )
    models = fit_models(_merge_patterns(outcome_counts, FEATURES))
    score_expr = _per_model_expr("fold", models, PropensityModel.score)
    return folds_df.selectExpr("*", pushdown_barrier(predicted_score=score_expr))


def compare_feature_sets(
    customers: DataFrame, variants: Mapping[str, Sequence[str]] = FEATURE_VARIANTS
) -> DataFrame:
    """Fit one model per named feature set and report its balanced log loss and AUC.

    Nulls in non-standard feature columns are treated as 0. All variants are fitted together:
    a feature that a variant excludes is set to zero for that variant, so it gets no weight.
    """
    features = list(
        dict.fromkeys(name for subset in variants.values() for name in subset)
    )

    def mask_feature(feature: str) -> str:
        model_keys = (
            key for key, subset in enumerate(variants.values()) if feature in subset
        )
        return f"if({is_in(MODEL_KEY, model_keys)}, {feature}, 0)"

    outcome_counts = _merge_patterns(
        aggregate_outcomes(
            filter_trainable_rows(customers).fillna(0, features), features
        )
        .withColumns(
            column_map(**{MODEL_KEY: f"explode(sequence(0L, {len(variants) - 1}))"})
        )
        .withColumns(
            column_map(**{feature: mask_feature(feature) for feature in features})
        ),
        features,
    )
    models = fit_models(outcome_counts, features)
    # The logit gives the same ranking as the probability and a more precise log loss.
    logit = _per_model_expr(MODEL_KEY, models, PropensityModel.logit)
    histogram = _merge_patterns(
        outcome_counts.filter(is_in(MODEL_KEY, models)).withColumns(
            column_map(predicted_score=logit)
        ),
        ["predicted_score"],
    )
    positive_loss = (
        f"sum({log_loss('predicted_score', 'n_converters', '0')}) / sum(n_converters)"
    )
    negative_loss = f"sum({log_loss('predicted_score', '0', 'n_non_converters')}) / sum(n_non_converters)"
    losses = histogram.groupBy(MODEL_KEY).agg(
        *aliased_columns(balanced_log_loss=f"({positive_loss} + {negative_loss}) / 2")
    )
    return losses.join(auc(histogram, [MODEL_KEY], rounded=False), MODEL_KEY).select(
        *aliased_columns(
            variant=f"{literal(list(variants))}[int({MODEL_KEY})]",
            n_rows="n_positive + n_negative",
        ),
        "balanced_log_loss",
        "auc",
    )


def model_decay(sends: DataFrame, cutoff: date) -> DataFrame:
    """Train on campaigns that ended before `cutoff` and evaluate each one starting on or after it.

    `sends` is the feature history with each campaign's window. AUC uses unrounded scores. AUC and
    top-decile lift are null if the campaign or the training data lacks either outcome class.
    """
    group_cols = ["campaign_id"]
    outcome_counts = materialize(
        aggregate_outcomes(
            filter_trainable_rows(sends),
            [*group_cols, "window_start", "window_end", *FEATURES],
        )
    )
    models = fit_models(
        _merge_patterns(
            outcome_counts.filter(f"window_end < {literal(cutoff)}"), FEATURES
        )
    )
    test_df = outcome_counts.filter(f"window_start >= {literal(cutoff)}").selectExpr(
        "*",
        "n_converters + n_non_converters AS n_customers",
        pushdown_barrier(
            probability=_per_model_expr(MODEL_KEY, models, PropensityModel.probability)
        ),
    )

    def build_histogram(score_expr: str) -> DataFrame:
        grouped = test_df.dropna().groupBy(
            *group_cols, *aliased_columns(predicted_score=score_expr)
        )
        return grouped.agg(
            *aliased_columns(n_customers="sum(n_customers)", **OUTCOME_SUMS)
        )

    age_months = f"{month_number('window_start')} - {month_number(literal(cutoff))}"
    campaigns = test_df.groupBy(
        *group_cols, *aliased_columns(model_age_months=age_months)
    ).agg(
        *aliased_columns(n_members="sum(n_customers)", n_converters="sum(n_converters)")
    )
    auc_df = auc(build_histogram("probability"), group_cols, rounded=False).select(
        *group_cols, "auc"
    )
    rounded_histogram = materialize(
        build_histogram(round_half_even("probability", SCORE_DECIMALS))
    )
    lift_df = top_decile_lift(
        assign_deciles_by_group(rounded_histogram, group_cols), group_cols
    )
    return campaigns.join(auc_df, group_cols, "left").join(
        lift_df.select(*group_cols, *aliased_columns(top_decile_lift=TOP_DECILE_LIFT)),
        group_cols,
        "left",
    )


def _merge_patterns(outcome_counts: DataFrame, features: Sequence[str]) -> DataFrame:
    return materialize(
        outcome_counts.groupBy(MODEL_KEY, *features).agg(
            *aliased_columns(**OUTCOME_SUMS)
        )
    )


def _per_model_expr(
    key: str,
    models: Mapping[int, PropensityModel],
    build_expr: Callable[[PropensityModel], str],
) -> str:
    branches = (
        (f"{key} = {model_id}", build_expr(model))
        for model_id, model in sorted(models.items())
    )
    return case_when(branches, "double(NULL)")
