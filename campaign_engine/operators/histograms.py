"""Aggregate scored customers into histograms, the input to all model quality metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from campaign_engine.columns import OUTCOME
from campaign_engine.functions.outcomes import N_CONVERTERS, N_NON_CONVERTERS
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.operators.ordering import RANGE_BUCKET, running_totals
from campaign_engine.workspace import materialize

# Each bucket holds at most 1,000 distinct six-decimal scores.
SCORE_BUCKET = "int(predicted_score * 1000)"


def score_histogram(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count customers per distinct score, and per outcome if the outcome column is present.

    With six-decimal scores a group has at most 1,000,001 rows, regardless of its customer count.
    """
    count_exprs = {"n_customers": "count(*)"}
    if OUTCOME in scored.columns:
        count_exprs |= {
            "n_converters": N_CONVERTERS,
            "n_non_converters": N_NON_CONVERTERS,
        }
    return (
        scored.filter("predicted_score IS NOT NULL")
        .groupBy(*group_cols, "predicted_score")
        .agg(*aliased_columns(**count_exprs))
    )


def to_histogram_rows(scored: DataFrame) -> DataFrame:
    """Convert each customer to a histogram row without aggregating, for purely additive metrics."""
    return scored.withColumns(
        column_map(
            n_customers="1",
            n_converters=f"if({OUTCOME} = 1, 1, 0)",
            n_non_converters=f"if({OUTCOME} = 0, 1, 0)",
        )
    )


def running_totals_by_score(histogram: DataFrame, **measures: str) -> DataFrame:
    """Compute `running_totals` over a score histogram in descending score order."""
    bucketed = materialize(histogram).withColumns(
        column_map(**{RANGE_BUCKET: f"-{SCORE_BUCKET}"})
    )
    return running_totals(bucketed, "predicted_score DESC", **measures)
