"""Train the propensity model: class-balanced, L2-regularized logistic regression on winsorized features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from campaign_engine.columns import FEATURES, OUTCOME
from campaign_engine.errors import SingleClassError
from campaign_engine.frames import create_local_df
from campaign_engine.functions.numeric import all_finite
from campaign_engine.functions.outcomes import (
    HAS_OUTCOME,
    N_CONVERTERS,
    N_NON_CONVERTERS,
)
from campaign_engine.functions.sql import column_map, literal, aliased_columns, is_in
from campaign_engine.model import PropensityModel
from campaign_engine.operators.logistic import MODEL_KEY, Objective, minimize
from campaign_engine.operators.quantiles import exact_quantiles, value_counts
from campaign_engine.operators.winsorize import CAP_PERCENTILES, bounds_from_quantiles
from campaign_engine.session import MODELS_PER_BATCH
from campaign_engine.sources.schemas import require_columns
from campaign_engine.workspace import materialize

L2_PENALTY = 1.0

OUTCOME_SUMS = {
    "n_converters": "sum(n_converters)",
    "n_non_converters": "sum(n_non_converters)",
}

COEFFICIENT_SCHEMA = (
    "term string, coefficient double, coefficient_rank int,"
    " lower_bound double, upper_bound double, n_rows bigint"
)


def filter_trainable_rows(customers: DataFrame) -> DataFrame:
    """Keep customers with a known outcome and finite features."""
    require_columns(customers.columns, (*FEATURES, OUTCOME), "The training file")
    return customers.filter(f"{HAS_OUTCOME} AND {all_finite(FEATURES)}")


def aggregate_outcomes(
    df: DataFrame, features: Sequence[str] = FEATURES, model_key: str = "0"
) -> DataFrame:
    """Count converters and non-converters per integer model key and distinct feature combination.

    These counts are sufficient statistics for the loss. Five flags and a four-decimal score have
    about three million combinations, so after this one scan the fit cost is independent of row count.
    """
    return (
        df.withColumns(column_map(**{MODEL_KEY: f"bigint({model_key})"}))
        .groupBy(MODEL_KEY, *features)
        .agg(
            *aliased_columns(
                n_converters=N_CONVERTERS, n_non_converters=N_NON_CONVERTERS
            )
        )
    )


def pattern_histogram(
    patterns: DataFrame, score_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build the equivalent of `score_histogram` from `aggregate_outcomes` output."""
    return patterns.groupBy(*by, *aliased_columns(predicted_score=score_expr)).agg(
        *aliased_columns(
            n_customers="sum(n_converters + n_non_converters)", **OUTCOME_SUMS
        )
    )


def balanced_class_weights(
    n_converters: int, n_non_converters: int
) -> tuple[float, float]:
    """Return converter and non-converter weights that give each class half of the total weight."""
    if not (n_converters and n_non_converters):
        raise SingleClassError
    half_total = (n_converters + n_non_converters) / 2
    return half_total / n_converters, half_total / n_non_converters


def fit_model(df: DataFrame, version: str = "v1") -> PropensityModel:
    """Fit feature bounds and coefficients on `filter_trainable_rows` output."""
    return fit_from_patterns(materialize(aggregate_outcomes(df)), version)


def fit_from_patterns(patterns: DataFrame, version: str) -> PropensityModel:
    """Fit the model for key 0 on materialized `aggregate_outcomes` output."""
    models = fit_models(patterns)
    if not models:
        raise SingleClassError
    return replace(models[0], version=version)


def fit_models(
    patterns: DataFrame, features: Sequence[str] = FEATURES
) -> dict[int, PropensityModel]:
    """Collect all models from `fit_in_batches`. Intended for a few caller-defined keys, such as folds."""
    return {
        key: model
        for batch in fit_in_batches(patterns, features)
        for key, model in batch.items()
    }


def fit_in_batches(
    patterns: DataFrame, features: Sequence[str] = FEATURES
) -> Iterator[dict[int, PropensityModel]]:
    """Fit one independent model per key on materialized `aggregate_outcomes` output.

    Keys with only one class are skipped. The rest are processed in ascending order in bounded
    batches, so there is no limit on the number of keys.
    """
    batch_size = MODELS_PER_BATCH.of(patterns.sparkSession)
    totals = patterns.groupBy(MODEL_KEY).agg(
        *aliased_columns(**OUTCOME_SUMS, n_patterns="count(*)")
    )
    pending = trainable = totals.filter("n_converters > 0 AND n_non_converters > 0")
    while groups := pending.orderBy(MODEL_KEY).limit(batch_size).collect():
        keys = [group[MODEL_KEY] for group in groups]
        yield _fit_batch(patterns.filter(is_in(MODEL_KEY, keys)), features, groups)
        if len(groups) < batch_size:
            return
        pending = trainable.filter(f"{MODEL_KEY} > {literal(keys[-1])}")


def _fit_batch(
    patterns: DataFrame, features: Sequence[str], groups: Sequence[Row]
) -> dict[int, PropensityModel]:
    counts = {
        group[MODEL_KEY]: (group.n_converters, group.n_non_converters)
        for group in groups
    }
    frequencies = value_counts(
        patterns, features, [MODEL_KEY], "n_converters + n_non_converters"
    )
    max_cardinality = max(group.n_patterns for group in groups)
    bounds = defaultdict(dict)
    for row in exact_quantiles(
        frequencies, CAP_PERCENTILES, [MODEL_KEY], max_cardinality
    ).collect():
        bounds[row[MODEL_KEY]][row.column_name] = bounds_from_quantiles(row.quantiles)

    objectives = {
        key: Objective(
            [bounds[key][name] for name in features],
            *balanced_class_weights(*class_counts),
            L2_PENALTY,
        )
        for key, class_counts in counts.items()
    }
    return {
        key: PropensityModel(
            version=str(key),
            intercept=optimum.intercept,
            coefficients=dict(zip(features, optimum.coefficients, strict=True)),
            bounds=bounds[key],
            n_rows=sum(counts[key]),
            n_converters=counts[key][0],
        )
        for key, optimum in minimize(patterns, features, objectives).items()
    }


def coefficient_table(spark: SparkSession, model: PropensityModel) -> DataFrame:
    """Return the features and their bounds by descending coefficient, followed by the intercept."""
    sorted_terms = sorted(
        model.coefficients.items(), key=lambda term: (-term[1], term[0])
    )
    rows = [
        (feature, coefficient, rank, *model.bounds_of(feature), model.n_rows)
        for rank, (feature, coefficient) in enumerate(sorted_terms, start=1)
    ]
    rows.append(("intercept", model.intercept, None, None, None, model.n_rows))
    return create_local_df(spark, rows, COEFFICIENT_SCHEMA).coalesce(1)
