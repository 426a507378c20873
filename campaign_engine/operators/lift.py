"""Compare scores with actual outcomes. Inputs are ranked customers with their outcomes.

Each report first aggregates to deciles, sub-deciles or tiers, so its window functions run over
at most 100 rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from campaign_engine.columns import OUTCOME
from campaign_engine.frames import create_local_df
from campaign_engine.functions.numeric import MEAN_SCORE
from campaign_engine.functions.outcomes import (
    CONVERSION_RATE,
    HAS_OUTCOME,
    N_CONVERTERS,
    N_NON_CONVERTERS,
    PLANNING_BASELINE,
    format_multiple,
    format_percent,
    lift_band,
    lift_over_baseline,
)
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.operators.ordering import window_clause
from campaign_engine.operators.sampling import DEFAULT_SEED


def join_actuals(scored: DataFrame, actuals: DataFrame, how: str = "left") -> DataFrame:
    """Join the outcomes in `actuals` to scored customers.

    `actuals` is deduplicated by customer, who counts as converted if any of their rows does.
    """
    outcomes = (
        actuals.filter(HAS_OUTCOME)
        .groupBy("customer_id")
        .agg(*aliased_columns(**{OUTCOME: f"max({OUTCOME})"}))
    )
    return scored.drop(OUTCOME).join(outcomes, "customer_id", how)


def lift_table(ranked: DataFrame) -> DataFrame:
    """Compute conversion and lift per decile, in order, for customers with known outcomes."""
    return (
        ranked.filter(f"model_decile IS NOT NULL AND {HAS_OUTCOME}")
        .groupBy("model_decile")
        .agg(
            *aliased_columns(
                n_customers="count(*)",
                n_converters=N_CONVERTERS,
                avg_predicted_score=MEAN_SCORE,
                conversion_rate=CONVERSION_RATE,
            )
        )
        .withColumns(
            column_map(
                overall=f"sum(n_converters) {window_clause()} / sum(n_customers) {window_clause()}"
            )
        )
        .withColumns(
            column_map(
                lift_vs_baseline="try_divide(conversion_rate, overall)",
                population_rate="overall",
            )
        )
        .drop("overall")
        .orderBy("model_decile")
    )


def top_decile_summary(decile_lift: DataFrame) -> DataFrame:
    """Summarise decile 1 of a `lift_table` in one row: converter share, rate, baseline and lift."""

    def top_decile_expr(column: str) -> str:
        return f"max({column}) FILTER (WHERE model_decile = 1)"

    return decile_lift.select(
        *aliased_columns(
            decile_1_converter_share=f"try_divide({top_decile_expr('n_converters')}, sum(n_converters))",
            decile_1_conversion_rate=top_decile_expr("conversion_rate"),
            population_rate="max(population_rate)",
            lift_vs_baseline=top_decile_expr("lift_vs_baseline"),
        )
    )


def format_lift_report(report: DataFrame) -> DataFrame:
    """Format a lift table or top-decile summary, showing rates as 12.3% and lifts as 2.50x."""
    percent_cols = (
        name for name in report.columns if name.endswith(("_rate", "_share"))
    )
    return report.withColumns(
        column_map(
            **{name: format_percent(name) for name in percent_cols},
            lift_vs_baseline=format_multiple("lift_vs_baseline"),
        )
    )


def conversion_by_decile(
    ranked: DataFrame, baseline: float = PLANNING_BASELINE
) -> DataFrame:
    """Band each decile's conversion as above, neutral or below against the planning baseline."""
    counts = ranked.groupBy("model_decile").agg(
        *aliased_columns(buyers=N_CONVERTERS, known=f"count_if({HAS_OUTCOME})")
    )
    rates = counts.select(
        "model_decile",
        *aliased_columns(
            conversion_rate="try_divide(buyers, known)",
            overall_rate=f"try_divide(sum(buyers) {window_clause()}, sum(known) {window_clause()})",
        ),
    )
    return with_lift_band(rates, baseline)


def with_lift_band(rates: DataFrame, baseline: float = PLANNING_BASELINE) -> DataFrame:
    lift = lift_over_baseline("conversion_rate", baseline)
    return rates.withColumns(column_map(lift=lift, lift_band=lift_band(lift)))


def cumulative_gains(ranked: DataFrame) -> DataFrame:
    """Compute the cumulative share of customers and of converters by sub-decile."""

    def cumulative_share_expr(count_col: str) -> str:
        running_total = (
            f"sum({count_col}) {window_clause(order='model_decile, subdecile_rank')}"
        )
        return f"try_divide({running_total}, sum({count_col}) {window_clause()})"

    return (
        ranked.filter(HAS_OUTCOME)
        .groupBy("model_decile", "subdecile_rank")
        .agg(*aliased_columns(n_customers="count(*)", n_converters=N_CONVERTERS))
        .withColumns(
            column_map(
                cum_list_share=cumulative_share_expr("n_customers"),
                cum_converter_share=cumulative_share_expr("n_converters"),
            )
        )
        .withColumns(column_map(cum_lift="cum_converter_share / cum_list_share"))
    )


def predicted_vs_actual(ranked: DataFrame) -> DataFrame:
    """Compare mean score with conversion, per tier and overall. Class balancing inflates scores."""
    return (
        ranked.filter(HAS_OUTCOME)
        .rollup("campaign_tier")
        .agg(
            *aliased_columns(
                n_customers="count(*)",
                predicted_rate=MEAN_SCORE,
                actual_rate=CONVERSION_RATE,
                rate_gap=f"{MEAN_SCORE} - {CONVERSION_RATE}",
                brier_score=f"avg(pow(predicted_score - {OUTCOME}, 2))",
            )
        )
        .fillna({"campaign_tier": "All"})
    )


def bootstrap_lift_intervals(
    ranked: DataFrame,
    seed: int = DEFAULT_SEED,
    confidence: float = 0.95,
    n_resamples: int = 20_000,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each decile's lift.

    Resampling customers only changes the counts in the 20 (decile, outcome) cells, and those
    counts are multinomial, so a single aggregation is enough to draw all resamples on the driver.
    """
    decile_rows = sorted(
        ranked.filter(HAS_OUTCOME)
        .groupBy("model_decile")
        .agg(*aliased_columns(buyers=N_CONVERTERS, others=N_NON_CONVERTERS))
        .collect()
    )
    counts = np.array([(row.buyers, row.others) for row in decile_rows]).reshape(-1, 2)
    estimates = [(None, None, None)] * len(decile_rows)
    if counts[:, 0].any():
        n_customers = counts.sum()
        draws = np.random.default_rng(seed).multinomial(
            n_customers, counts.ravel() / n_customers, n_resamples
        )
        tail = (1 - confidence) / 2
        ci_bounds = np.nanquantile(
            _compute_lifts(draws.reshape(n_resamples, -1, 2)), [tail, 1 - tail], axis=0
        )
        estimates = np.column_stack([_compute_lifts(counts), *ci_bounds]).tolist()
    return create_local_df(
        ranked.sparkSession,
        (
            (row.model_decile, row.buyers, *lifts)
            for row, lifts in zip(decile_rows, estimates, strict=True)
        ),
        "model_decile int, n_converters bigint, lift double, lift_low double, lift_high double",
    )


def _compute_lifts(counts: np.ndarray) -> np.ndarray:
    """Compute decile lift from last-axis (converter, non-converter) counts; NaN if undefined."""
    converters = counts[..., 0]
    sizes = counts.sum(axis=-1)
    overall_rate = converters.sum(axis=-1, keepdims=True) / sizes.sum(
        axis=-1, keepdims=True
    )
    with np.errstate(invalid="ignore"):
        return converters / sizes / overall_rate
