"""Winsorization: fit outlier bounds on training data and apply them unchanged when scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campaign_engine.columns import FEATURES
from campaign_engine.frames import create_local_df
from campaign_engine.functions.numeric import clip, finite_or_null, is_finite
from campaign_engine.functions.sql import (
    explode_rows,
    column_map,
    case_when,
    literal,
    aliased_columns,
)
from campaign_engine.model import Bounds
from campaign_engine.operators.quantiles import exact_quantiles, value_counts
from campaign_engine.workspace import materialize

CAP_PERCENTILES = (0.02, 0.98)

# Round interpolated bounds so that floating-point error cannot push a value across a bound.
_BOUND_DECIMALS = 9

# A flag set in under 2% of the rows gets equal bounds, so clipping makes it constant.
BOUNDS_NOTE = case_when(
    [
        ("lower_bound = 0 AND upper_bound = 1", "'binary'"),
        ("lower_bound = upper_bound", "'constant'"),
    ]
)


def bounds_from_quantiles(quantiles: Sequence[float]) -> Bounds:
    return Bounds(*(round(quantile, _BOUND_DECIMALS) for quantile in quantiles))


def fit_bounds(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: tuple[float, float] = CAP_PERCENTILES,
) -> dict[str, Bounds]:
    """Compute exact percentile bounds from each feature's finite values (unbounded if none)."""
    return _bounds_from_counts(
        materialize(value_counts(train_df, features)), features, percentiles
    )


def apply_bounds(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip the features present in `df` and count each row's changed values in `n_clipped`.

    Non-finite values become null rather than a bound, so that clipping never imputes data.
    """
    clip_exprs = {
        feature: f"if({is_finite(feature)}, {clip(feature, *feature_bounds)}, NULL)"
        for feature, feature_bounds in bounds.items()
        if feature in df.columns
    }
    clipped_flags = [
        f"if({expr} != {feature}, 1, 0)" for feature, expr in clip_exprs.items()
    ]
    return df.withColumns(
        column_map(**clip_exprs, n_clipped=" + ".join(clipped_flags) or "0")
    )


def bounds_report(train_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row per feature with its bounds and the number of values outside them."""
    counts = materialize(value_counts(train_df, features))
    bounds = _bounds_from_counts(counts, features, CAP_PERCENTILES)
    bounds_df = create_local_df(
        train_df.sparkSession,
        ((feature, *bounds[feature]) for feature in features),
        "feature string, lower_bound double, upper_bound double",
    )
    outlier_counts = (
        counts.withColumnRenamed("column_name", "feature")
        .join(broadcast(bounds_df), "feature")
        .groupBy("feature")
        .agg(
            *aliased_columns(
                n_values="sum(n)",
                n_below="sum(n) FILTER (WHERE value < lower_bound)",
                n_above="sum(n) FILTER (WHERE value > upper_bound)",
            )
        )
    )
    return (
        bounds_df.join(broadcast(outlier_counts), "feature", "left")
        .fillna(0, ["n_values", "n_below", "n_above"])
        .select(
            "feature", "n_values", "lower_bound", "upper_bound", "n_below", "n_above"
        )
        .withColumns(column_map(note=BOUNDS_NOTE))
    )


def approximate_bounds(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate each column's bounds and median in one scan that shuffles only small sketches."""
    probabilities = literal([CAP_PERCENTILES[0], 0.5, CAP_PERCENTILES[1]])

    def build_summary_exprs(column: str) -> dict[str, str]:
        value = finite_or_null(column)
        return {
            "column_name": literal(column),
            "n_values": f"count({value})",
            "estimates": f"percentile_approx({value}, {probabilities}, {round(1 / rank_error)})",
        }

    return df.selectExpr(explode_rows(map(build_summary_exprs, columns))).select(
        "column_name",
        "n_values",
        *aliased_columns(
            lower_bound="estimates[0]",
            median_value="estimates[1]",
            upper_bound="estimates[2]",
        ),
    )


def _bounds_from_counts(
    counts: DataFrame, features: Sequence[str], percentiles: Sequence[float]
) -> dict[str, Bounds]:
    quantiles = dict(exact_quantiles(counts, percentiles).collect())
    return {
        feature: bounds_from_quantiles(quantiles.get(feature, ()))
        for feature in features
    }
