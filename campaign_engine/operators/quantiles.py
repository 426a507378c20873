"""Exact, linearly interpolated quantiles for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from campaign_engine.functions.numeric import is_finite
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.operators.ordering import running_totals, bucket_by_range
from campaign_engine.session import ROWS_PER_KEY
from campaign_engine.workspace import materialize


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count the occurrences (`n`) of each finite `value` per `column_name` in a single scan."""
    value_exprs = ", ".join(f"double({column})" for column in columns)
    return (
        df.selectExpr(
            *by, f"{weight} AS n", f"posexplode(array({value_exprs})) AS (place, value)"
        )
        .filter(is_finite("value"))
        .groupBy(*by, "place", "value")
        .agg(*aliased_columns(n="sum(n)"))
        .selectExpr(
            *by, f"{literal(list(columns))}[place] AS column_name", "value", "n"
        )
    )


def exact_quantiles(
    counts_df: DataFrame,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    max_cardinality: int | None = None,
) -> DataFrame:
    """Compute a `quantiles` array per group and `column_name` from the output of `value_counts`.

    Spark's `percentile` holds a group's distinct values in one task, so it is used only when no
    group exceeds `ROWS_PER_KEY`. `max_cardinality` is an upper bound on the distinct values per
    group. If omitted, it is computed from `counts_df`, which should then be materialized.
    """
    keys = [*by, "column_name"]
    if max_cardinality is None:
        group_sizes_df = counts_df.groupBy(*keys).count()
        max_cardinality = group_sizes_df.selectExpr("coalesce(max(count), 0)").first()[
            0
        ]
    if max_cardinality <= ROWS_PER_KEY.of(counts_df.sparkSession):
        quantiles_expr = f"percentile(value, {literal(list(probabilities))}, n)"
        return counts_df.groupBy(*keys).agg(*aliased_columns(quantiles=quantiles_expr))
    return _quantiles_by_sorting(counts_df, probabilities, keys)


def _quantiles_by_sorting(
    counts_df: DataFrame, probabilities: Sequence[float], keys: Sequence[str]
) -> DataFrame:
    def quantile_expr(probability: float) -> str:
        position = f"{literal(probability)} * last_position"
        lower = f"min(value) FILTER (WHERE cum_n > floor({position}))"
        upper = f"min(value) FILTER (WHERE cum_n > ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    bucketed_df = materialize(bucket_by_range(counts_df, *keys, "value"))
    return (
        running_totals(bucketed_df, "value", keys, n="n")
        .withColumns(column_map(last_position="total_n - 1"))
        .groupBy(*keys, "last_position")
        .agg(
            *aliased_columns(
                quantiles=f"array({', '.join(map(quantile_expr, probabilities))})"
            )
        )
        .drop("last_position")
    )
