"""Compute the base score: each customer's expected revenue over the horizon, on a 0-10 scale.

A Poisson regression is trained on features as of one horizon ago, with subsequent revenue as the
label. Its log link keeps forecasts positive and their total in line with actual revenue. The
forecast applies the model to the same features computed as of today.

Revenue is never capped, so accounts that order at least every other week, such as guest checkouts
or wholesalers, would dominate the fit. These trade accounts are excluded from training. Their
forecast is their revenue over the last horizon, a reliable estimate given their order volume.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from campaign_engine.columns import BASE_SCORE
from campaign_engine.errors import ModelError
from campaign_engine.functions.draws import random_uniform
from campaign_engine.functions.numeric import clip, round_half_even
from campaign_engine.functions.order_rules import start_of_day
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.model import Bounds
from campaign_engine.operators.winsorize import fit_bounds
from campaign_engine.workspace import materialize_as_parquet

HORIZON_MONTHS = 13
LOOKBACK_MONTHS = (3, 12, 24)
MAX_SCORE = 10.0

PREDICTORS = (
    "n_orders",
    *(f"n_orders_last_{months}_months" for months in LOOKBACK_MONTHS),
    "n_genuine_orders",
    "revenue",
    "days_silent",
    "days_known",
)

IS_TRADE_ACCOUNT = "n_orders_last_12_months >= 26"

# Forecasts at or above this percentile get the maximum score.
_TOP_SCORE_PERCENTILE = 0.99
_HOLDOUT_FRACTION = 0.2
_RIDGE, _TOLERANCE, _MAX_PASSES = 1e-4, 1e-3, 100


@dataclass(frozen=True)
class ValueModel:
    """A log-linear revenue model over log predictors, which are clipped to their training range."""

    intercept: float | None
    coefficients: Mapping[str, float]
    bounds: Mapping[str, Bounds]

    def forecast(self) -> str:
        """Return SQL for expected revenue rounded to cents; zero if training had no revenue."""
        if self.intercept is None:
            return "0D"
        terms = (
            f"{literal(weight)} * log1p({clip(name, *self.bounds[name])})"
            for name, weight in self.coefficients.items()
        )
        prediction = f"exp({literal(self.intercept)} + {' + '.join(terms)})"
        return round_half_even(
            f"if({IS_TRADE_ACCOUNT}, recent_revenue, {prediction})", 2
        )


def build_value_snapshots(
    orders: DataFrame, as_of: date, seed: int, horizon_months: int = HORIZON_MONTHS
) -> tuple[DataFrame, DataFrame]:
    """Return customer feature snapshots one horizon before `as_of` and on `as_of`.

    The earlier snapshot includes `later_revenue` and `held_out`. Both come from a single
    aggregation of classified orders. Only genuine orders count as revenue.
    """

    def revenue_expr(condition: str) -> str:
        return f"double(greatest(sum(order_value) FILTER (WHERE is_genuine AND {condition}), 0))"

    def snapshot_expr(months_back: int) -> str:
        cutoff = start_of_day(as_of, -months_back)
        before_cutoff = f"order_date < {cutoff}"
        lookback_starts = (
            start_of_day(as_of, -months_back - months) for months in LOOKBACK_MONTHS
        )
        feature_exprs = (
            f"count_if({before_cutoff})",
            *(
                f"count_if({before_cutoff} AND order_date >= {start})"
                for start in lookback_starts
            ),
            f"count_if({before_cutoff} AND is_genuine)",
            revenue_expr(before_cutoff),
            f"datediff({cutoff}, max(order_date) FILTER (WHERE {before_cutoff}))",
            f"datediff({cutoff}, min(order_date))",
        )
        fields = (
            f"{expr} AS {name}"
            for name, expr in zip(PREDICTORS, feature_exprs, strict=True)
        )
        in_last_horizon = f"{before_cutoff} AND order_date >= {start_of_day(as_of, -months_back - horizon_months)}"
        return f"struct({', '.join(fields)}, {revenue_expr(in_last_horizon)} AS recent_revenue)"

    customers = materialize_as_parquet(
        orders.filter(f"order_date < {start_of_day(as_of)}")
        .groupBy("enterprise_id")
        .agg(
            *aliased_columns(
                earlier=snapshot_expr(horizon_months),
                today=snapshot_expr(0),
                later_revenue=revenue_expr(
                    f"order_date >= {start_of_day(as_of, -horizon_months)}"
                ),
            )
        )
    )
    random_value = random_uniform("enterprise_id", seed, "value")
    historical_snapshot = customers.filter(
        "earlier.days_silent IS NOT NULL"
    ).selectExpr(
        "enterprise_id",
        "earlier.*",
        "later_revenue",
        f"{random_value} < {literal(_HOLDOUT_FRACTION)} AS held_out",
    )
    return historical_snapshot, customers.select("enterprise_id", "today.*")


def fit_value_model(training: DataFrame) -> ValueModel:
    consumers = training.filter(f"NOT {IS_TRADE_ACCOUNT}")
    range_exprs = (
        f"struct(double(min({name})), double(max({name})))" for name in PREDICTORS
    )
    mean_revenue, *ranges = consumers.selectExpr(
        "avg(later_revenue)", *range_exprs
    ).first()
    bounds = {
        name: Bounds(*min_max) for name, min_max in zip(PREDICTORS, ranges, strict=True)
    }
    if not mean_revenue:
        return ValueModel(None, {}, bounds)

    # Scale labels by their mean: the solver's steps are undamped and its start suits labels near 1.
    log_features = consumers.select(
        *aliased_columns(**{name: f"log1p({name})" for name in PREDICTORS}),
        *aliased_columns(label=f"later_revenue / {literal(mean_revenue)}"),
    )
    assembled = VectorAssembler(
        inputCols=list(PREDICTORS), outputCol="features"
    ).transform(log_features)
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=_RIDGE, tol=_TOLERANCE, maxIter=_MAX_PASSES
    )
    glm_model = regression.fit(assembled)
    if glm_model.summary.numIterations >= _MAX_PASSES:
        raise ModelError(f"The revenue model did not converge in {_MAX_PASSES} passes.")
    weights = dict(
        zip(PREDICTORS, glm_model.coefficients.toArray().tolist(), strict=True)
    )
    return ValueModel(glm_model.intercept + math.log(mean_revenue), weights, bounds)


def evaluate_forecast(historical_snapshot: DataFrame, model: ValueModel) -> DataFrame:
    """Compare forecast and actual revenue, grouped by holdout status and account type.

    `explained_variance` is the relative reduction in MSE compared with predicting the mean, and
    `gain_over_naive` the reduction compared with repeating each customer's last-horizon revenue.
    """
    mse = "avg(pow(expected - actual, 2))"
    naive_mse = "avg(pow(recent_revenue - actual, 2))"
    return (
        historical_snapshot.withColumns(
            column_map(expected=model.forecast(), actual="later_revenue")
        )
        .groupBy("held_out", *aliased_columns(trade_account=IS_TRADE_ACCOUNT))
        .agg(
            *aliased_columns(
                n_customers="count(*)",
                mean_expected="avg(expected)",
                mean_actual="avg(actual)",
                mean_absolute_error="avg(abs(expected - actual))",
                explained_variance=f"1 - try_divide({mse}, var_pop(actual))",
                gain_over_naive=f"1 - try_divide({mse}, {naive_mse})",
            )
        )
    )


def score_customer_value(customers: DataFrame, model: ValueModel) -> DataFrame:
    """Return `expected_revenue` per customer and a proportional base score, capped at 10."""
    forecasts = customers.select(
        "enterprise_id", *aliased_columns(expected_revenue=model.forecast())
    )
    bounds = fit_bounds(forecasts, ["expected_revenue"], (0.0, _TOP_SCORE_PERCENTILE))
    ratio = f"try_divide(expected_revenue, double({literal(bounds['expected_revenue'].upper)}))"
    score = (
        f"{literal(MAX_SCORE)} * least(coalesce({ratio}, sign(expected_revenue)), 1D)"
    )
    return forecasts.withColumns(column_map(**{BASE_SCORE: round_half_even(score, 4)}))
