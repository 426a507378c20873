"""Apply a propensity model to score, rank and explain each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from campaign_engine.functions.numeric import (
    SHARE_DECIMALS,
    all_finite,
    round_half_even,
)
from campaign_engine.functions.signals import (
    SHARE_COLUMN_ALIASES,
    SIGNAL_GROUPS,
    dominant_group_title,
)
from campaign_engine.functions.sql import pushdown_barrier, column_map, aliased_columns
from campaign_engine.model import PropensityModel
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.histograms import (
    score_histogram,
    running_totals_by_score,
)
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import window_clause
from campaign_engine.operators.score_distribution import SCORE_STEP
from campaign_engine.sources.schemas import require_columns
from campaign_engine.workspace import materialize


def with_scores(
    customers: DataFrame, model: PropensityModel, keep_unscored: bool = False
) -> DataFrame:
    """Add `predicted_score`. Customers with a null or non-finite feature are dropped, or get a
    null score if `keep_unscored` is set."""
    require_columns(customers.columns, model.features, "The frame to score")
    is_scorable = all_finite(model.features)
    if keep_unscored:
        score = f"if({is_scorable}, {model.score()}, NULL)"
        return customers.selectExpr("*", pushdown_barrier(predicted_score=score))
    return customers.filter(is_scorable).selectExpr(
        "*", pushdown_barrier(predicted_score=model.score())
    )


def with_signal_shares(scored: DataFrame, model: PropensityModel) -> DataFrame:
    """Add each signal group's percentage of the absolute contributions to the logit."""
    magnitudes = {
        f"_{group.name}": _null_if_unscored(
            f"abs({model.contribution(group.features)})"
        )
        for group in SIGNAL_GROUPS
    }
    total = f"({' + '.join(magnitudes)})"
    shares = {
        group.share_column: round_half_even(
            f"if({total} = 0, 0D, {magnitude} / {total} * 100)", SHARE_DECIMALS
        )
        for group, magnitude in zip(SIGNAL_GROUPS, magnitudes, strict=True)
    }
    return (
        scored.withColumns(column_map(**magnitudes))
        .selectExpr("*", pushdown_barrier(**shares))
        .drop(*magnitudes)
    )


def rank_customers(
    customers: DataFrame,
    model: PropensityModel,
    *,
    subdeciles: bool = False,
    shares: bool = False,
    keep_unscored: bool = False,
) -> DataFrame:
    """Score customers and assign deciles and tiers fitted to those scores, keeping all columns.

    The cut points are computed eagerly. The returned DataFrame is a plain scan with no shuffle.
    """
    scored = with_scores(customers, model, keep_unscored)
    ranked = ScoreBands.fit(scored, subdeciles).label(scored)
    return with_signal_shares(ranked, model) if shares else ranked


def build_scored_file(customers: DataFrame, model: PropensityModel) -> DataFrame:
    """Return every customer with their score, bands, tier, signal shares and clipped features."""
    require_columns(
        customers.columns, ("customer_id", *model.features), "The customer file"
    )
    ranked = rank_customers(
        customers, model, subdeciles=True, shares=True, keep_unscored=True
    )
    clipped = {
        feature: _null_if_unscored(model.clipped(feature)) for feature in model.features
    }
    return ranked.withColumns(column_map(**clipped))


def rank_with_contributions(customers: DataFrame, model: PropensityModel) -> DataFrame:
    """Return each scored customer's global rank and signed contribution per signal group."""
    scored = with_scores(customers, model)
    score_key = column_map(_key=SCORE_STEP)
    ranks = (
        running_totals_by_score(
            score_histogram(scored.select("predicted_score")), n="n_customers"
        )
        .withColumns(score_key)
        .select("_key", *aliased_columns(score_rank="cum_n - n_customers + 1"))
    )
    contributions = {
        f"{g.name}_contribution": model.contribution(g.features) for g in SIGNAL_GROUPS
    }
    return (
        join_lookup(scored.withColumns(score_key), materialize(ranks), "_key")
        .select(
            "customer_id",
            "predicted_score",
            "score_rank",
            *aliased_columns(**contributions),
        )
        .withColumns(
            column_map(
                dominant_driver=dominant_group_title(
                    [f"abs({name})" for name in contributions]
                )
            )
        )
    )


def preview_top_customers(ranked: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` customers by score, numbered from 1. Requires sub-deciles and shares."""
    return (
        ranked.orderBy(desc("predicted_score"), "customer_id")
        .limit(limit)
        .select(
            *aliased_columns(
                list_position=f"row_number() {window_clause(order='predicted_score DESC, customer_id')}"
            ),
            *(
                "customer_id",
                "predicted_score",
                "campaign_tier",
                "model_decile",
                "model_subdecile",
            ),
            *aliased_columns(**SHARE_COLUMN_ALIASES),
        )
    )


def _null_if_unscored(expr: str) -> str:
    return f"if(predicted_score IS NULL, NULL, {expr})"
