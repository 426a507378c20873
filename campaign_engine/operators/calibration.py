"""Calibrate the inflated scores of a class-balanced model into conversion probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from campaign_engine.functions.numeric import logistic
from campaign_engine.functions.outcomes import HAS_OUTCOME
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.model import Bounds, PropensityModel
from campaign_engine.operators.histograms import score_histogram
from campaign_engine.operators.logistic import Objective, minimize
from campaign_engine.operators.training import aggregate_outcomes, filter_trainable_rows
from campaign_engine.workspace import materialize


@dataclass(frozen=True)
class SigmoidCalibration:
    """A linear rescaling of a model's logit. Both fields are None if no finite optimum exists."""

    slope: float | None = None
    intercept_shift: float | None = None

    def apply(self, scored: DataFrame, model: PropensityModel) -> DataFrame:
        slope, shift = (
            f"double({literal(n)})" for n in (self.slope, self.intercept_shift)
        )
        return scored.withColumns(
            column_map(
                calibrated_probability=logistic(f"{slope} * {model.logit()} + {shift}"),
                slope=slope,
                intercept_shift=shift,
            )
        )


def fit_sigmoid(customers: DataFrame, model: PropensityModel) -> SigmoidCalibration:
    """Fit Platt scaling: an unweighted, unregularized logistic regression of outcome on logit."""
    logits = filter_trainable_rows(customers).withColumns(
        column_map(logit=model.logit())
    )
    patterns = materialize(aggregate_outcomes(logits, ["logit"]))

    def overlap_expr(count_col: str, other_col: str) -> str:
        return f"max(logit) FILTER (WHERE {count_col} > 0) > min(logit) FILTER (WHERE {other_col} > 0)"

    logit_stats = patterns.select(
        *aliased_columns(
            lowest="min(logit)",
            highest="max(logit)",
            classes_overlap=overlap_expr("n_converters", "n_non_converters")
            + " AND "
            + overlap_expr("n_non_converters", "n_converters"),
        )
    ).first()
    if not logit_stats.classes_overlap:
        return SigmoidCalibration()
    objective = Objective([Bounds(logit_stats.lowest, logit_stats.highest)])
    optimum = minimize(patterns, ["logit"], {0: objective})[0]
    return SigmoidCalibration(optimum.coefficients[0], optimum.intercept)


def isotonic_mapping(scored: DataFrame) -> DataFrame:
    """Map each distinct labelled score to a conversion probability using isotonic regression."""
    histogram = materialize(score_histogram(scored.filter(HAS_OUTCOME))).withColumns(
        column_map(calibrated_probability="n_converters / n_customers")
    )
    if not histogram.isEmpty():
        observed_rates = histogram.withColumnRenamed("calibrated_probability", "rate")
        regression = IsotonicRegression(
            featuresCol="predicted_score",
            labelCol="rate",
            weightCol="n_customers",
            predictionCol="calibrated_probability",
        )
        histogram = regression.fit(observed_rates).transform(observed_rates)
    return histogram.select(
        "predicted_score", "n_customers", "n_converters", "calibrated_probability"
    )
