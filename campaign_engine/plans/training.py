"""Jobs that prepare training data, and fit, evaluate, calibrate and save the purchase model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from campaign_engine.columns import FEATURES
from campaign_engine.frames import create_local_df, run_concurrently
from campaign_engine.functions.outcomes import DECISION_THRESHOLD, HAS_OUTCOME
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.model import PropensityModel
from campaign_engine.operators import metrics
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.calibration import fit_sigmoid, isotonic_mapping
from campaign_engine.operators.sampling import (
    DEFAULT_SEED,
    split_rates_from_counts,
    stratified_split,
)
from campaign_engine.operators.score_distribution import ScoreDistribution
from campaign_engine.operators.scoring import with_scores
from campaign_engine.operators.training import (
    coefficient_table,
    fit_model,
    fit_from_patterns,
    aggregate_outcomes,
    pattern_histogram,
    filter_trainable_rows,
)
from campaign_engine.operators.winsorize import BOUNDS_NOTE, apply_bounds, fit_bounds
from campaign_engine.sources.model_store import (
    load_bounds,
    select_model,
    save_bounds,
    save_models,
)
from campaign_engine.sources.schemas import require_columns
from campaign_engine.sources.tables import replace_table, write_reports
from campaign_engine.workspace import materialize


@dataclass(frozen=True)
class TrainingRun:
    """The model as reloaded from storage, the rows it scored, and the stored reports by name."""

    model: PropensityModel
    scored: DataFrame
    reports: dict[str, DataFrame]


def train(
    customers: DataFrame,
    model_path: str,
    report_dir: str,
    seed: int = DEFAULT_SEED,
    version: str = "v1",
) -> TrainingRun:
    """Fit on 80% of the trainable customers, save the model, and evaluate it on the rest."""
    spark = customers.sparkSession
    require_columns(customers.columns, ["customer_id"], "The training file")
    split = stratified_split(filter_trainable_rows(customers), seed)
    # Materialize the aggregates so that fitting and all reports share a single scan.
    patterns = materialize(aggregate_outcomes(split, [*FEATURES, "split"]))
    fitted_model = fit_from_patterns(patterns.filter("split = 'train'"), version)

    def evaluate() -> tuple[DataFrame, ScoreBands]:
        histogram = materialize(
            pattern_histogram(patterns.filter("split = 'test'"), fitted_model.score())
        )
        return histogram, ScoreBands.of(
            ScoreDistribution(histogram, weight="n_customers")
        )

    model, (test_histogram, bands) = run_concurrently(
        spark,
        lambda: select_model(save_models(spark, [fitted_model], model_path)),
        evaluate,
    )
    scored = with_scores(split, model).withColumns(
        column_map(
            predicted_class=f"int(predicted_score > {literal(DECISION_THRESHOLD)})"
        )
    )
    banded_histogram = bands.label(test_histogram)
    coefficients = coefficient_table(spark, model)
    reports = write_reports(
        report_dir,
        split_rates=split_rates_from_counts(patterns),
        bounds=coefficients.filter("term != 'intercept'").select(
            *aliased_columns(feature="term"),
            "lower_bound",
            "upper_bound",
            *aliased_columns(note=BOUNDS_NOTE),
        ),
        coefficients=coefficients,
        top_decile_lift=metrics.top_decile_lift(banded_histogram),
        decile_table=metrics.decile_table(banded_histogram).orderBy("model_decile"),
        auc=metrics.auc(test_histogram),
        classification_report=metrics.classification_report(test_histogram),
    )
    return TrainingRun(model, scored, reports)


def fit_and_save(
    customers: DataFrame, model_path: str, version: str = "v1"
) -> PropensityModel:
    """Fit on all trainable `customers`, save the model, and return it as reloaded from storage."""
    model = fit_model(filter_trainable_rows(customers), version)
    return select_model(save_models(customers.sparkSession, [model], model_path))


def cap_outliers(customers: DataFrame, bounds_path: str) -> DataFrame:
    """Fit and save winsorization bounds on labelled rows; apply the saved bounds to all rows."""
    spark = customers.sparkSession
    save_bounds(spark, fit_bounds(customers.filter(HAS_OUTCOME)), bounds_path)
    return apply_bounds(customers, load_bounds(spark, bounds_path))


def calibrate_with_sigmoid(
    customers: DataFrame, model: PropensityModel, path: str
) -> DataFrame:
    """Fit and save Platt scaling for `model`; return all scored customers, calibrated."""
    sigmoid = fit_sigmoid(customers, model)
    calibration_params = create_local_df(
        customers.sparkSession,
        [(model.version, sigmoid.slope, sigmoid.intercept_shift)],
        "model_version string, slope double, intercept_shift double",
    )
    replace_table(calibration_params, path)
    return sigmoid.apply(with_scores(customers, model), model)


def calibrate_with_steps(
    customers: DataFrame, model: PropensityModel, path: str
) -> DataFrame:
    """Fit and save the isotonic mapping of `model`'s scores; return the stored mapping."""
    mapping = isotonic_mapping(with_scores(customers, model))
    return replace_table(
        mapping.withColumns(column_map(model_version=literal(model.version))), path
    )
