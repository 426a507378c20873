"""Past campaign analysis: test (T) versus holdout (H) lift, reach and contact fatigue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from campaign_engine.columns import FEATURES, OUTCOME
from campaign_engine.functions.numeric import (
    SCORE_DECIMALS,
    finite_or_null,
    round_half_even,
)
from campaign_engine.functions.order_rules import sum_money
from campaign_engine.functions.outcomes import CONVERSION_RATE, N_CONVERTERS
from campaign_engine.functions.sql import (
    explode_rows,
    column_map,
    case_when,
    literal,
    aliased_columns,
)
from campaign_engine.model import PropensityModel
from campaign_engine.operators.bands import assign_deciles_by_group
from campaign_engine.operators.calendar import MEMBER_KEY, CampaignCalendar
from campaign_engine.operators.histograms import score_histogram
from campaign_engine.operators.metrics import decile_table
from campaign_engine.operators.ordering import window_clause
from campaign_engine.operators.score_distribution import SCORE_STEP, N_SCORE_STEPS
from campaign_engine.operators.scoring import with_scores
from campaign_engine.workspace import materialize

IS_TEST = "segment = 'T'"
IS_HOLDOUT = "segment = 'H'"
IN_EXPERIMENT = f"{IS_TEST} OR {IS_HOLDOUT}"

_CELLS = {"test": IS_TEST, "holdout": IS_HOLDOUT}
_RATE_DIFF_VARIANCE = " + ".join(
    f"try_divide({c}_rate * (1 - {c}_rate), n_{c})" for c in _CELLS
)

# Aggregate expressions over the output of `_cell_histogram`.
_CELL_SIZE_EXPRS = {f"n_{cell}": f"sum(n_{cell})" for cell in _CELLS}
_CELL_RATE_EXPRS = {
    f"{cell}_rate": f"try_divide(sum({cell}_buyers), sum(n_{cell}))" for cell in _CELLS
}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def holdout_lift(members: DataFrame) -> DataFrame:
    """Compute lift over the holdout and its standard error per campaign in `member_revenue`."""
    cells = _CELLS.items()
    totals = (
        members.filter(IN_EXPERIMENT)
        .groupBy("campaign_id")
        .agg(
            *aliased_columns(
                **{f"n_{cell}": f"count_if({cond})" for cell, cond in cells},
                **{
                    f"{cell}_rate": f"avg({OUTCOME}) FILTER (WHERE {cond})"
                    for cell, cond in cells
                },
                **{
                    f"{cell}_revenue": sum_money(f"if({cond}, revenue, 0)")
                    for cell, cond in cells
                },
            )
        )
    )
    return totals.withColumns(
        column_map(
            rate_difference="test_rate - holdout_rate",
            incremental_conversions="(test_rate - holdout_rate) * n_test",
            std_error=f"sqrt({_RATE_DIFF_VARIANCE})",
        )
    )


def decile_lift_by_campaign(history: DataFrame, model: PropensityModel) -> DataFrame:
    """Compute the model's decile lift on contacted members, per campaign in `feature_history`."""
    group_cols = ["campaign_id"]
    histogram = materialize(
        score_histogram(with_scores(history.filter(IS_TEST), model), group_cols)
    )
    return decile_table(assign_deciles_by_group(histogram, group_cols), group_cols)


def holdout_lift_by_tier(history: DataFrame, model: PropensityModel) -> DataFrame:
    """Compare test and holdout conversion by tier, ranking within campaigns and then pooling."""
    group_cols = ["campaign_id"]
    histogram = _cell_histogram(
        with_scores(history.filter(IN_EXPERIMENT), model), group_cols
    )
    return (
        assign_deciles_by_group(histogram, group_cols)
        .groupBy("campaign_tier")
        .agg(*aliased_columns(**_CELL_SIZE_EXPRS, **_CELL_RATE_EXPRS))
        .withColumns(column_map(rate_difference="test_rate - holdout_rate"))
    )


def holdout_lift_by_uplift(members: DataFrame, uplift_expr: str) -> DataFrame:
    """Compare test and holdout conversion by decile of `uplift_expr`, pooling all campaigns.

    As with scores, the uplift is rounded to six decimals and ties share a decile.
    """
    scored = members.filter(IN_EXPERIMENT).withColumns(
        column_map(predicted_score=round_half_even(uplift_expr, SCORE_DECIMALS))
    )
    mean_uplift = (
        f"sum(bigint({SCORE_STEP}) * n_customers) / sum(n_customers) / {N_SCORE_STEPS}"
    )
    return (
        assign_deciles_by_group(_cell_histogram(scored))
        .groupBy(*aliased_columns(uplift_decile="model_decile"))
        .agg(
            *aliased_columns(
                **_CELL_SIZE_EXPRS, avg_uplift=mean_uplift, **_CELL_RATE_EXPRS
            )
        )
        .withColumns(column_map(rate_difference="test_rate - holdout_rate"))
        .withColumns(column_map(std_error=f"sqrt({_RATE_DIFF_VARIANCE})"))
    )


def contact_fatigue(history: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Compute conversion by channel and by the customer's number of sends in the lookback period.

    A customer has at most one row per campaign, so the calendar size bounds each window partition.
    """
    lookback_window = (
        "OVER (PARTITION BY enterprise_id ORDER BY unix_date(window_start)"
        f" RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"
    )
    return (
        history.filter(IS_TEST)
        .withColumns(column_map(prior_sends=f"int(count(*) {lookback_window})"))
        .groupBy("channel", "prior_sends")
        .agg(
            *aliased_columns(
                n_sends="count(*)",
                n_converted=N_CONVERTERS,
                conversion_rate=CONVERSION_RATE,
            )
        )
    )


def estimate_reach(audiences: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate distinct customers contacted per channel and quarter, with null-keyed subtotals.

    One HyperLogLog sketch per campaign is built map-side, then merged at each level of the cube.
    """
    campaigns = calendar.select(
        "campaign_id",
        "channel",
        *aliased_columns(send_quarter="trunc(window_start, 'quarter')"),
    )
    return (
        audiences.filter(IS_TEST)
        .groupBy("campaign_id")
        .agg(*aliased_columns(sketch=f"hll_sketch_agg(enterprise_id, {_SKETCH_BITS})"))
        .join(campaigns, "campaign_id")
        .cube("channel", "send_quarter")
        .agg(
            *aliased_columns(
                n_campaigns="count(*)",
                approx_customers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def check_covariate_balance(history: DataFrame, max_z: float = 3.0) -> DataFrame:
    """Run a z-test on the test and holdout means of each feature, per campaign.

    The features predate the send, so a large difference means that the cells were not properly
    randomised and that the campaign's measured lift cannot be trusted.
    """
    unpivot_expr = explode_rows(
        {"feature": literal(name), "value": finite_or_null(name)} for name in FEATURES
    )
    cell_values = {cell: f"if({cond}, value, NULL)" for cell, cond in _CELLS.items()}
    inverse_sizes = " + ".join(
        f"try_divide(1, count({value}))" for value in cell_values.values()
    )
    return (
        history.filter(IN_EXPERIMENT)
        .selectExpr("campaign_id", "segment", unpivot_expr)
        .groupBy("campaign_id", "feature")
        .agg(
            *aliased_columns(
                **{
                    f"{cell}_mean": f"avg({value})"
                    for cell, value in cell_values.items()
                },
                std_error=f"sqrt(var_samp(value) * ({inverse_sizes}))",
            )
        )
        .withColumns(
            column_map(z_score="try_divide(test_mean - holdout_mean, std_error)")
        )
        .withColumns(
            column_map(is_suspect=f"coalesce(abs(z_score) > {literal(max_z)}, FALSE)")
        )
    )


def audit_suppressed_sends(
    members: DataFrame, suppression_dates: DataFrame
) -> DataFrame:
    """Count each campaign's contacted members suppressed before and since its window started."""
    window_start_ts = "CAST(window_start AS timestamp_ntz)"
    return (
        members.filter(IS_TEST)
        .join(suppression_dates, "enterprise_id", "left")
        .groupBy("campaign_id", "channel")
        .agg(
            *aliased_columns(
                n_sent="count(*)",
                n_already_suppressed=f"count_if(suppressed_since < {window_start_ts})",
                n_suppressed_later=f"count_if(suppressed_since >= {window_start_ts})",
            )
        )
        .withColumns(column_map(breach_rate="n_already_suppressed / n_sent"))
    )


def buyer_origins(
    audiences: DataFrame, calendar: DataFrame, orders: DataFrame
) -> DataFrame:
    """Break down buyers in each campaign window into contacted, held out, new and not selected.

    New customers were unknown at targeting time; those not selected were missed by targeting.
    """
    campaigns = CampaignCalendar(calendar)
    first_order_dates = orders.groupBy("enterprise_id").agg(
        *aliased_columns(debut="date(min(order_date))")
    )
    origin = case_when(
        [
            (IS_TEST, "'contacted'"),
            (IS_HOLDOUT, "'held_out'"),
            ("debut = first_day", "'new'"),
        ],
        "'not_selected'",
    )
    return (
        campaigns.orders_in_windows(orders)
        .groupBy(*MEMBER_KEY)
        .agg(*aliased_columns(first_day="min(order_day)", revenue="sum(order_value)"))
        .join(campaigns.members(audiences), MEMBER_KEY, "left")
        .join(first_order_dates, "enterprise_id")
        .groupBy("campaign_id", *aliased_columns(origin=origin))
        .agg(*aliased_columns(n_buyers="count(*)", revenue=sum_money("revenue")))
        .withColumns(
            column_map(
                buyer_share=f"n_buyers / sum(n_buyers) {window_clause(['campaign_id'])}"
            )
        )
    )


def _cell_histogram(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count members and buyers in the test and holdout cells at each score."""
    size_exprs = {f"n_{cell}": f"count_if({cond})" for cell, cond in _CELLS.items()}
    buyer_exprs = {
        f"{c}_buyers": f"count_if({cond} AND {OUTCOME} = 1)"
        for c, cond in _CELLS.items()
    }
    count_cols = aliased_columns(n_customers="count(*)", **size_exprs, **buyer_exprs)
    return materialize(scored.groupBy(*group_cols, "predicted_score").agg(*count_cols))
