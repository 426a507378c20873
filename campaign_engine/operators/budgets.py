"""Select top-ranked customers within a send budget.

A budget is a customer count or a `Fraction` of the scored customers, rounded down. The cutoff
comes from the score distribution, which avoids a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import chain

from pyspark.sql import DataFrame

from campaign_engine.functions.outcomes import CONVERSION_RATE
from campaign_engine.functions.sql import (
    explode_rows,
    column_map,
    literal,
    aliased_columns,
)
from campaign_engine.functions.tiers import IN_SEND_TIERS
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.histograms import score_histogram
from campaign_engine.operators.ordering import (
    window_clause,
    running_totals,
    bucket_by_range,
)
from campaign_engine.operators.score_distribution import ScoreDistribution
from campaign_engine.session import ROWS_PER_KEY
from campaign_engine.workspace import materialize

Budget = int | Fraction


def select_within_budget(scored: DataFrame, budget: Budget) -> DataFrame:
    """Return the customers in the top sub-deciles that fit entirely within the budget."""
    scores = ScoreDistribution(scored)
    bands = ScoreBands.of(scores, subdeciles=True)
    edges = list(chain(bands.edges, *bands.inner_edges.values()))
    list_sizes = [
        *zip(edges, scores.count_above(edges), strict=True),
        (-math.inf, scores.size),
    ]
    valid_cutoffs = (
        edge for edge, size in list_sizes if size <= _budget_to_count(budget, scores)
    )
    return bands.label(
        scored.filter(f"predicted_score > {literal(min(valid_cutoffs, default=1.0))}")
    )


def budget_scenarios(
    scored: DataFrame, budgets: Mapping[str, Budget], order_value: float
) -> DataFrame:
    """Return the mailing depth, expected conversions and expected revenue for each named budget."""
    scores = ScoreDistribution(scored)
    send_counts = [_budget_to_count(budget, scores) for budget in budgets.values()]
    deciles = (
        ScoreBands.of(scores)
        .label(scored)
        .groupBy("model_decile")
        .agg(*aliased_columns(size="count(*)", rate=CONVERSION_RATE))
        .withColumns(
            column_map(ahead=f"sum(size) {window_clause(order='model_decile')} - size")
        )
    )

    def scenario_exprs(
        name: str, n_sends: int, min_score: float | None
    ) -> dict[str, str]:
        conversions = (
            f"coalesce(sum(rate * greatest(0, least(size, {n_sends} - ahead))), 0)"
        )
        return {
            "scenario": literal(name),
            "n_sends": f"bigint({n_sends})",
            "min_score": f"double({literal(min_score)})",
            "deepest_decile": f"max(model_decile) FILTER (WHERE ahead < {n_sends})",
            "expected_conversions": conversions,
            "expected_revenue": f"{conversions} * {literal(order_value)}",
        }

    return deciles.selectExpr(
        explode_rows(
            map(scenario_exprs, budgets, send_counts, scores.scores_at(send_counts))
        )
    )


def compare_strategies(scored: DataFrame, recent_days: int = 365) -> DataFrame:
    """Compare targeting recent buyers with everyone, the send tiers and a same-size model list."""
    is_recent = column_map(
        recent=f"coalesce(days_since_last_order <= {literal(recent_days)}, FALSE)"
    )
    histogram = materialize(score_histogram(scored.withColumns(is_recent), ["recent"]))
    scores = ScoreDistribution(histogram, "n_customers")
    recency_size = (
        histogram.filter("recent")
        .selectExpr("coalesce(sum(n_customers), 0)")
        .first()[0]
    )
    combined_histogram = (
        ScoreBands.of(scores)
        .label(histogram)
        .withColumns(column_map(whole_file="TRUE"))
        .unionByName(
            _top_n_histogram(scored, histogram, scores, recency_size),
            allowMissingColumns=True,
        )
    )
    strategy_filters = {
        "everyone": "whole_file",
        "recency": "whole_file AND recent",
        "model_tiers": f"whole_file AND {IN_SEND_TIERS}",
        "model_same_size": "whole_file IS NULL",
    }

    def sum_expr(count_expr: str, strategy: str) -> str:
        return f"coalesce(sum({count_expr}) FILTER (WHERE {strategy_filters[strategy]}), 0)"

    def rate_expr(strategy: str) -> str:
        n_labelled = sum_expr("n_converters + n_non_converters", strategy)
        return f"try_divide({sum_expr('n_converters', strategy)}, {n_labelled})"

    return combined_histogram.selectExpr(
        explode_rows(
            {
                "strategy": literal(strategy),
                "list_size": sum_expr("n_customers", strategy),
                "sends_saved": f"{literal(recency_size)} - {sum_expr('n_customers', strategy)}",
                "n_converters": sum_expr("n_converters", strategy),
                "conversion_rate": rate_expr(strategy),
                "lift": f"try_divide({rate_expr(strategy)}, {rate_expr('everyone')})",
            }
            for strategy in strategy_filters
        )
    )


def _top_n_histogram(
    scored: DataFrame, histogram: DataFrame, scores: ScoreDistribution, n: int
) -> DataFrame:
    """Return the score histogram of exactly the top `n` customers, breaking ties by lowest id."""
    (cutoff,) = scores.scores_at([n])
    if cutoff is None:
        return histogram.filter("FALSE")
    tied = scored.filter(f"predicted_score = {literal(cutoff)}")
    n_remaining = n - scores.count_above(cutoff)
    if scores.count_at(cutoff) <= ROWS_PER_KEY.of(scored.sparkSession):
        selected = tied.orderBy("customer_id").limit(int(n_remaining))
    else:
        bucketed = materialize(bucket_by_range(tied, "customer_id"))
        selected = running_totals(bucketed, "customer_id", n="1").filter(
            f"cum_n <= {n_remaining}"
        )
    above_cutoff = histogram.filter(f"predicted_score > {literal(cutoff)}")
    return above_cutoff.unionByName(score_histogram(selected), allowMissingColumns=True)


def _budget_to_count(budget: Budget, scores: ScoreDistribution) -> int:
    n_requested = budget * scores.size if isinstance(budget, Fraction) else budget
    return min(math.floor(n_requested), scores.size)
