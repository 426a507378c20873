"""Exact ranking and classification metrics computed from a score histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from campaign_engine.functions.numeric import ratio_or_zero
from campaign_engine.functions.outcomes import DECISION_THRESHOLD
from campaign_engine.functions.sql import (
    explode_rows,
    column_map,
    literal,
    aliased_columns,
)
from campaign_engine.operators.bands import assign_deciles_by_group
from campaign_engine.operators.histograms import (
    SCORE_BUCKET,
    score_histogram,
    running_totals_by_score,
)
from campaign_engine.operators.ordering import (
    RANGE_BUCKET,
    window_clause,
    bucket_by_range,
)
from campaign_engine.workspace import materialize

# Unlike `lift_multiplier`, which is 0 when nobody converts, this is null whenever it is undefined.
TOP_DECILE_LIFT = "try_divide(decile_1_conversion_rate, population_conversion_rate)"


def auc(
    histogram: DataFrame, by: Sequence[str] = (), rounded: bool = True
) -> DataFrame:
    """Compute ROC AUC: the share of positive-negative pairs ranked correctly, with ties as 0.5.

    Pairs are counted without a cross join, using a window within each score bucket and bucket
    totals across buckets. Pass `rounded=False` for scores with more than six decimals; their
    bucket boundaries are then derived from the data.
    """
    if rounded:
        bucketed_df = histogram.withColumns(column_map(**{RANGE_BUCKET: SCORE_BUCKET}))
    else:
        bucketed_df = bucket_by_range(histogram, *by, "predicted_score")
    keys = [*by, RANGE_BUCKET]
    negatives_below = f"sum(n_non_converters) {window_clause(keys, 'predicted_score')} - n_non_converters / 2"
    bucket_totals_df = (
        bucketed_df.withColumns(column_map(beaten=negatives_below))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                buyers="sum(n_converters)",
                others="sum(n_non_converters)",
                wins="sum(n_converters * beaten)",
            )
        )
    )
    return (
        bucket_totals_df.withColumns(
            column_map(
                beaten=f"double(sum(others) {window_clause(by, RANGE_BUCKET)} - others)"
            )
        )
        .groupBy(*by)
        .agg(
            *aliased_columns(
                n_positive=_conditional_sum_expr("buyers"),
                n_negative=_conditional_sum_expr("others"),
                auc="try_divide(sum(wins + buyers * beaten), double(sum(buyers)) * sum(others))",
            )
        )
    )


def top_decile_lift(decile_histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute top-decile lift from a histogram of known outcomes with deciles assigned."""
    totals_df = decile_histogram.groupBy(*by).agg(
        *aliased_columns(
            n_customers=_conditional_sum_expr("n_customers"),
            n_converters=_conditional_sum_expr("n_converters"),
            decile_1_customers=_conditional_sum_expr("n_customers", "model_decile = 1"),
            top_converters=_conditional_sum_expr("n_converters", "model_decile = 1"),
        )
    )
    rates_df = totals_df.withColumns(
        column_map(
            decile_1_converter_share="try_divide(top_converters, n_converters)",
            decile_1_conversion_rate="try_divide(top_converters, decile_1_customers)",
            population_conversion_rate="try_divide(n_converters, n_customers)",
        )
    )
    return rates_df.drop("top_converters").withColumns(
        column_map(
            lift_multiplier=f"if(population_conversion_rate = 0, 0D, {TOP_DECILE_LIFT})"
        )
    )


def ranking_quality(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute top-decile lift and AUC for each group of scored customers with known outcomes."""
    return histogram_quality(materialize(score_histogram(scored_df, by)), by)


def histogram_quality(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `ranking_quality` metrics from a materialized histogram."""
    decile_histogram = assign_deciles_by_group(histogram, by)
    lift_df = top_decile_lift(decile_histogram, by).select(
        *(*by, "n_customers", "n_converters", "decile_1_customers"),
        *aliased_columns(top_decile_lift=TOP_DECILE_LIFT),
    )
    return lift_df.join(auc(histogram, by).select(*by, "auc"), list(by))


def decile_table(decile_histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-decile conversion and lift from a histogram of known outcomes with deciles."""
    return (
        decile_histogram.groupBy(*by, "model_decile")
        .agg(
            *aliased_columns(
                n_customers="sum(n_customers)", n_converters="sum(n_converters)"
            )
        )
        .withColumns(
            column_map(
                conversion_rate="n_converters / n_customers",
                population_rate=f"sum(n_converters) {window_clause(by)} / sum(n_customers) {window_clause(by)}",
            )
        )
        .withColumns(
            column_map(lift_vs_baseline="try_divide(conversion_rate, population_rate)")
        )
    )


def classification_report(
    histogram: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute per-class and average precision, recall and F1, plus accuracy.

    Division by zero yields 0.
    """
    predicted_positive = f"predicted_score > {literal(threshold)}"
    confusion_df = histogram.select(
        *aliased_columns(
            tp=_conditional_sum_expr("n_converters", predicted_positive),
            fp=_conditional_sum_expr("n_non_converters", predicted_positive),
            fn=_conditional_sum_expr("n_converters", f"NOT {predicted_positive}"),
            tn=_conditional_sum_expr("n_non_converters", f"NOT {predicted_positive}"),
        )
    )

    def build_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            ratio_or_zero(tp, f"{tp} + {fp}"),
            ratio_or_zero(tp, f"{tp} + {fn}"),
            ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    def build_row(label: str, values: Sequence[str], support: str) -> dict[str, str]:
        names = ("precision_value", "recall_value", "f1_value")
        metrics = dict(zip(names, values, strict=True))
        return {"label": literal(label), **metrics, "support": support}

    n_negative = "(tn + fp)"
    n_positive = "(tp + fn)"
    n_total = "(tn + fp + tp + fn)"
    negative_metrics = build_metric_exprs("tn", "fn", "fp")
    positive_metrics = build_metric_exprs("tp", "fp", "fn")
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    weighted_avg = [
        ratio_or_zero(f"{a} * {n_negative} + {b} * {n_positive}", n_total)
        for a, b in metric_pairs
    ]
    accuracy = ["double(NULL)", "double(NULL)", ratio_or_zero("tp + tn", n_total)]
    return confusion_df.selectExpr(
        explode_rows(
            [
                build_row("No Purchase", negative_metrics, n_negative),
                build_row("Purchase", positive_metrics, n_positive),
                build_row("accuracy", accuracy, n_total),
                build_row(
                    "macro avg", [f"({a} + {b}) / 2" for a, b in metric_pairs], n_total
                ),
                build_row("weighted avg", weighted_avg, n_total),
            ]
        )
    )


def threshold_curve(histogram: DataFrame) -> DataFrame:
    """Compute list size, precision, recall and false-positive rate at every score threshold."""
    totals_df = running_totals_by_score(
        histogram,
        listed="n_customers",
        buyers="n_converters",
        others="n_non_converters",
    )
    return totals_df.select(
        *aliased_columns(
            min_score="predicted_score",
            list_size="cum_listed",
            n_converters="cum_buyers",
            n_non_converters="cum_others",
            precision_value="try_divide(cum_buyers, cum_buyers + cum_others)",
            recall_value="try_divide(cum_buyers, total_buyers)",
            false_positive_rate="try_divide(cum_others, total_others)",
        )
    )


def _conditional_sum_expr(column: str, condition: str = "TRUE") -> str:
    return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"
