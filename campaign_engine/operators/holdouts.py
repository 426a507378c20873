"""Holdout analysis: regression-adjusted lift, campaign payback and sample size planning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from campaign_engine.columns import OUTCOME
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.model import PropensityModel
from campaign_engine.operators.experiments import IN_EXPERIMENT, IS_HOLDOUT, IS_TEST
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.scoring import with_scores
from campaign_engine.workspace import materialize, materialize_as_parquet

LIFTS_PCT = (5, 10, 20, 50, 100)

# Z multipliers for a 95% confidence interval, and for 80% power at that confidence level.
INTERVAL_Z = 1.96
POWER_Z = 2.801585

_CELL_SIZE_EXPRS = {
    "n_test": f"count_if({IS_TEST})",
    "n_holdout": f"count_if({IS_HOLDOUT})",
}


def adjusted_lift(history: DataFrame, model: PropensityModel) -> DataFrame:
    """Compute raw and regression-adjusted lift per campaign in `feature_history`.

    Conversion is regressed on the pre-send score over both cells. Unscored members are unadjusted.
    """
    members = materialize_as_parquet(
        with_scores(history.filter(IN_EXPERIMENT), model, keep_unscored=True).select(
            "campaign_id",
            "enterprise_id",
            "segment",
            OUTCOME,
            *aliased_columns(score="predicted_score"),
        )
    )
    slope = f"if(min(score) < max(score), regr_slope({OUTCOME}, score), 0D)"
    regressions = members.groupBy("campaign_id").agg(
        *aliased_columns(slope=slope, centre="avg(score)")
    )
    margin = f"{literal(INTERVAL_Z)} * adjusted_std_error"
    return (
        join_lookup(members, materialize(regressions), "campaign_id")
        .withColumns(
            column_map(adjusted=f"{OUTCOME} - slope * coalesce(score - centre, 0D)")
        )
        .groupBy("campaign_id")
        .agg(
            *aliased_columns(
                **_CELL_SIZE_EXPRS,
                rate_difference=_mean_difference_expr(OUTCOME),
                std_error=_std_error_expr(OUTCOME),
                slope="max(slope)",
                adjusted_difference=_mean_difference_expr("adjusted"),
                adjusted_std_error=_std_error_expr("adjusted"),
            )
        )
        .withColumns(column_map(ci_low=f"adjusted_difference - {margin}"))
        .withColumns(column_map(ci_high=f"adjusted_difference + {margin}"))
    )


def compute_payback(members: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute incremental revenue, cost and payback per campaign in `member_revenue`.

    Holdout members incur no cost. A campaign with no cost records has a null cost, not zero.
    """
    revenue_lift = (
        members.filter(IN_EXPERIMENT)
        .withColumns(column_map(spent="double(coalesce(revenue, 0))"))
        .groupBy("campaign_id")
        .agg(
            *aliased_columns(
                **_CELL_SIZE_EXPRS,
                incremental_revenue=f"count_if({IS_TEST}) * {_mean_difference_expr('spent')}",
                revenue_std_error=f"count_if({IS_TEST}) * {_std_error_expr('spent')}",
            )
        )
    )
    cost_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("fixed_cost", "cost_per_piece")
    }
    campaign_costs = (
        costs.dropDuplicates(["cost_id"])
        .groupBy("campaign_id")
        .agg(*aliased_columns(**cost_exprs))
    )
    total_cost = "CAST(fixed_cost + n_test * cost_per_piece AS decimal(28, 4))"
    return (
        revenue_lift.join(campaign_costs, "campaign_id", "left")
        .select(*revenue_lift.columns, *aliased_columns(total_cost=total_cost))
        .withColumns(
            column_map(
                net_return="incremental_revenue - double(total_cost)",
                payback_ratio="if(total_cost > 0, incremental_revenue / double(total_cost), NULL)",
            )
        )
    )


def plan_sample_sizes(
    members: DataFrame,
    calendar: DataFrame,
    as_of: date,
    lifts_pct: Sequence[int] = LIFTS_PCT,
) -> DataFrame:
    """Compute the cell sizes needed to detect each relative lift, per channel and campaign kind.

    The baseline rate and audience size come from campaigns that ended before `as_of`.
    `holdout_size` is the smallest sufficient holdout within that audience, or null if none exists.
    `equal_cell_size` is the minimum size of two equal cells with no limit on the audience size.
    """
    campaign_kinds = calendar.withColumns(
        column_map(kind="struct(channel, campaign_kind)")
    )
    baselines = (
        members.filter(f"({IN_EXPERIMENT}) AND window_end < {literal(as_of)}")
        .groupBy("campaign_id")
        .agg(
            *aliased_columns(
                **_CELL_SIZE_EXPRS, n_buyers=f"count_if({IS_HOLDOUT} AND {OUTCOME} = 1)"
            )
        )
        .join(campaign_kinds, "campaign_id")
        .groupBy("kind")
        .agg(
            *aliased_columns(
                n="sum(n_test + n_holdout) div count(*)",
                p="try_divide(sum(n_buyers), sum(n_holdout))",
            )
        )
    )
    next_campaigns = (
        campaign_kinds.filter(f"window_start >= {literal(as_of)}")
        .groupBy("kind")
        .agg(
            *aliased_columns(
                next_campaign_id="min_by(campaign_id, struct(window_start, campaign_id))"
            )
        )
    )

    def min_holdout_expr(root: str, test_size: str) -> str:
        """Find the smallest sufficient size among the integers near the approximate `root`."""
        has_power = f"h > 0 AND {test_size} > 0 AND var_p / h + var_q / ({test_size}) <= allowed"
        candidates = f"sequence(floor({root}) - 1, floor({root}) + 2)"
        return f"if(0 < p AND p < q AND q < 1, array_min(filter({candidates}, h -> {has_power})), NULL)"

    # The lower root of allowed * h^2 - (allowed * n + var_p - var_q) * h + var_p * n.
    half_b = "((allowed * n + var_p - var_q) / 2)"
    lower_root = f"try_divide({half_b} - sqrt(greatest(pow({half_b}, 2) - allowed * var_p * n, 0D)), allowed)"
    max_variance = f"pow((q - p) / {literal(POWER_Z)}, 2)"
    return (
        baselines.join(next_campaigns, "kind", "left")
        .withColumns(column_map(lift_pct=f"explode({literal(list(lifts_pct))})"))
        .withColumns(column_map(q="p * (1 + lift_pct / 100)"))
        .withColumns(
            column_map(var_p="p * (1 - p)", var_q="q * (1 - q)", allowed=max_variance)
        )
        .select(
            *("kind.*", "lift_pct", "next_campaign_id"),
            *aliased_columns(
                audience_size="n",
                baseline_rate="p",
                holdout_size=min_holdout_expr(lower_root, "n - h"),
                equal_cell_size=min_holdout_expr(
                    "try_divide(var_p + var_q, allowed)", "h"
                ),
            ),
        )
    )


def _mean_difference_expr(column: str) -> str:
    return f"(avg({column}) FILTER (WHERE {IS_TEST}) - avg({column}) FILTER (WHERE {IS_HOLDOUT}))"


def _std_error_expr(column: str) -> str:
    variances = (
        f"try_divide(var_pop({column}) FILTER (WHERE {cond}), count_if({cond}))"
        for cond in (IS_TEST, IS_HOLDOUT)
    )
    return f"sqrt({' + '.join(variances)})"
