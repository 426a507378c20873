"""Summary statistics and drift detection for model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campaign_engine.columns import BASE_SCORE, SIGNAL_COLUMNS
from campaign_engine.functions.numeric import clip, finite_or_null, is_finite
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.operators.quantiles import exact_quantiles, value_counts
from campaign_engine.workspace import materialize

# Unit-width bins over the 0 to 10 base score, plus a final bin for missing scores.
_N_SCORE_BINS = 10
_N_BINS = _N_SCORE_BINS + 1
_PSEUDO_COUNT = 0.5


def describe(df: DataFrame, columns: Sequence[str] = SIGNAL_COLUMNS) -> DataFrame:
    """Compute the count, moments, range and exact quartiles of each column's finite values.

    The columns are scanned once; all statistics except the row count come from their value counts.
    """
    counts_df = materialize(value_counts(df, columns))
    summary_df = counts_df.groupBy("column_name").agg(
        *aliased_columns(
            n_values="sum(n)",
            # Clamp the mean so that rounding error cannot give a constant column nonzero variance.
            mean_value="least(greatest(sum(n * value) / sum(n), min(value)), max(value))",
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    moments_df = (
        counts_df.join(broadcast(summary_df), "column_name")
        .groupBy(*summary_df.columns)
        .agg(
            *aliased_columns(
                std_value="sqrt(try_divide(sum(n * pow(value - mean_value, 2)), sum(n) - 1))"
            )
        )
    )
    return (
        df.selectExpr("count(*) AS n_rows")
        .withColumns(column_map(column_name=f"explode({literal(list(columns))})"))
        .join(broadcast(moments_df), "column_name", "left")
        .join(
            broadcast(exact_quantiles(counts_df, (0.25, 0.5, 0.75))),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            *aliased_columns(
                n_values="coalesce(n_values, 0)",
                n_missing="n_rows - coalesce(n_values, 0)",
            ),
            *("mean_value", "std_value", "min_value"),
            *aliased_columns(
                p25="quantiles[0]", p50="quantiles[1]", p75="quantiles[2]"
            ),
            "max_value",
        )
    )


def base_score_drift(audiences: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each campaign's base score population stability index against the customer file."""
    score_bin = f"int({clip(BASE_SCORE, 0.0, _N_SCORE_BINS - 1.0)})"
    bin_column = column_map(
        bin=f"if({is_finite(BASE_SCORE)}, {score_bin}, {_N_SCORE_BINS})"
    )
    share_exprs = [
        f"(count_if(bin = {bin_index}) + {literal(_PSEUDO_COUNT)})"
        f" / (count(*) + {literal(_PSEUDO_COUNT * _N_BINS)})"
        for bin_index in range(_N_BINS)
    ]
    baseline_shares = customers.withColumns(bin_column).selectExpr(*share_exprs).first()
    psi_expr = " + ".join(
        f"({actual} - {expected}) * ln({actual} / {expected})"
        for actual, expected in zip(
            share_exprs, map(literal, baseline_shares), strict=True
        )
    )
    return (
        audiences.select("campaign_id", "enterprise_id", BASE_SCORE)
        .distinct()
        .withColumns(bin_column)
        .groupBy("campaign_id")
        .agg(
            *aliased_columns(
                n_members="count(*)",
                mean_base_score=f"avg({finite_or_null(BASE_SCORE)})",
                stability_index=psi_expr,
            )
        )
    )
