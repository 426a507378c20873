"""Jobs that score customers, export the scores and validate them against campaign results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr

from campaign_engine.columns import BASE_SCORE, OUTCOME, PURCHASE_FLAGS
from campaign_engine.frames import run_concurrently
from campaign_engine.functions.signals import SIGNAL_GROUPS, is_dominant_group
from campaign_engine.functions.sql import literal, aliased_columns
from campaign_engine.functions.tiers import IN_SEND_TIERS
from campaign_engine.model import PropensityModel
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.features import with_window_flags
from campaign_engine.operators.lift import (
    join_actuals,
    format_lift_report,
    top_decile_summary,
    lift_table,
)
from campaign_engine.operators.scoring import (
    rank_customers,
    build_scored_file,
    with_scores,
)
from campaign_engine.operators.segments import ANY_SIGNAL, select_segment
from campaign_engine.operators.suppression import exclude_suppressed
from campaign_engine.sources.csv_files import replace_csv
from campaign_engine.sources.schemas import SCORED_SCHEMA, require_columns
from campaign_engine.sources.tables import read_table, replace_table
from campaign_engine.workspace import materialize_as_parquet

PLACEMENT_COLUMNS = ("customer_id", "predicted_score", "model_decile", "campaign_tier")

# Maps deliverable columns to the headers that email platforms and CRMs expect.
BUSINESS_HEADERS = {
    "customer_id": "Customer ID",
    "predicted_score": "Conversion Likelihood",
    "campaign_tier": "Campaign Tier",
    "model_decile": "Decile",
    "model_subdecile": "Subdecile",
    "base_score_contribution_pct": "Customer Health Score %",
    "recent_behavior_contribution_pct": "Seasonal Return Signal %",
    "momentum_contribution_pct": "Recent Activity Signal %",
}

# Maps segment columns to the headers that the creative team uses.
SEGMENT_HEADERS = {
    "customer_id": "Customer ID",
    "model_subdecile": "Subdecile",
    "campaign_tier": "Campaign Tier",
    "predicted_score": "Propensity Score",
    OUTCOME: "Converted",
    "base_score_contribution_pct": "Health Score %",
    "recent_behavior_contribution_pct": "Seasonal Signal %",
    "momentum_contribution_pct": "Activity Signal %",
}


def write_scored_file(
    customers: DataFrame, model: PropensityModel, path: str
) -> DataFrame:
    """Score all customers and overwrite the scored CSV, sorted by descending score, nulls last."""
    return replace_csv(
        _sort_by_score_desc(build_scored_file(customers, model).select(*SCORED_SCHEMA)),
        path,
    )


def write_working_table(
    customers: DataFrame, model: PropensityModel, path: str
) -> DataFrame:
    """Overwrite the reporting table with the scored file's columns plus tier and outcome."""
    require_columns(customers.columns, [OUTCOME], "The customer file")
    scored_df = build_scored_file(customers, model).select(
        *SCORED_SCHEMA, "campaign_tier", OUTCOME
    )
    return replace_table(scored_df, path)


def write_deliverable(
    customers: DataFrame, model: PropensityModel, path: str
) -> DataFrame:
    """Overwrite the campaign team's CSV, using business headers and sorting by descending score."""
    ranked_df = rank_customers(customers, model, subdeciles=True, shares=True)
    sorted_df = _sort_by_score_desc(ranked_df.select(*BUSINESS_HEADERS))
    return replace_csv(sorted_df.toDF(*BUSINESS_HEADERS.values()), path)


def write_segment(
    customers: DataFrame,
    model: PropensityModel,
    path: str,
    tiers: Sequence[str] = (),
    signal: str = ANY_SIGNAL,
    min_score: float = 0.0,
) -> DataFrame:
    """Overwrite the CSV for one message-specific segment, sorted by descending score.

    Ranks are computed over all customers before filtering to the segment.
    """
    segment_df = select_segment(
        _rank_with_outcome(customers, model), tiers, signal, min_score
    )
    sorted_df = _sort_by_score_desc(segment_df.select(*SEGMENT_HEADERS))
    return replace_csv(sorted_df.withColumnsRenamed(SEGMENT_HEADERS), path).toDF(
        *SEGMENT_HEADERS
    )


def export_segments(
    customers: DataFrame, model: PropensityModel, output: str
) -> DataFrame:
    """Export segment CSVs partitioned by tier and dominant signal, and write their `sizes` table.

    Each segment is written to `segments/current/tier=<tier>/driver=<signal>`, sorted by descending
    score. Customers with tied signals appear in multiple segments. All segments are overwritten
    together, so any that became empty are removed. Returns all segments, read back from storage.
    """
    dominant_signals = ", ".join(
        f"if({is_dominant_group(g)}, {literal(g.name)}, NULL)" for g in SIGNAL_GROUPS
    )
    partition_exprs = {
        "tier": "replace(lower(campaign_tier), ' ', '_')",
        "driver": f"explode(array_compact(array({dominant_signals})))",
    }
    members = (
        _rank_with_outcome(customers, model)
        .select(*SEGMENT_HEADERS, *aliased_columns(**partition_exprs))
        .orderBy(*partition_exprs, desc("predicted_score"), "customer_id")
        .withColumnsRenamed(SEGMENT_HEADERS)
    )
    exported_df = replace_csv(
        members, f"{output}/segments", split_by=list(partition_exprs)
    )
    segments_df = exported_df.toDF(*SEGMENT_HEADERS, *partition_exprs).drop("tier")
    sizes = segments_df.groupBy("campaign_tier", "driver").agg(
        *aliased_columns(n_customers="count(*)")
    )
    replace_table(sizes, f"{output}/sizes")
    return segments_df


def score_for_window(
    customers: DataFrame,
    orders: DataFrame,
    model: PropensityModel,
    first_day: date,
    last_day: date,
    path: str,
) -> DataFrame:
    """Score customers for a campaign window, recomputing purchase flags from order history."""
    base_scores = customers.select("customer_id", BASE_SCORE)
    features_df = with_window_flags(
        base_scores, orders, first_day, last_day, PURCHASE_FLAGS
    )
    scored_df = materialize_as_parquet(
        with_scores(features_df, model).select("customer_id", "predicted_score")
    )
    return replace_table(
        ScoreBands.fit(scored_df).label(scored_df).select(*PLACEMENT_COLUMNS), path
    )


def write_send_list(
    customers: DataFrame, model: PropensityModel, suppression_path: str, path: str
) -> DataFrame:
    """Write the unsuppressed customers in the send tiers, without backfilling from lower tiers."""
    suppression_df = read_table(customers.sparkSession, suppression_path)
    candidates = (
        rank_customers(customers, model)
        .filter(IN_SEND_TIERS)
        .select(*PLACEMENT_COLUMNS)
    )
    return replace_table(exclude_suppressed(candidates, suppression_df), path)


def validate_lift(scored_df: DataFrame, actuals: DataFrame, output: str) -> DataFrame:
    """Join scores to actual purchases, then write the lift table and two CSV reports."""
    matched_df = join_actuals(scored_df, actuals, "inner")
    lift_df = replace_table(lift_table(matched_df), f"{output}/lift_table")
    run_concurrently(
        lift_df.sparkSession,
        partial(
            replace_csv,
            format_lift_report(lift_df).orderBy("model_decile"),
            f"{output}/lift_report",
        ),
        partial(
            replace_csv,
            format_lift_report(top_decile_summary(lift_df)),
            f"{output}/headline",
        ),
    )
    return lift_df


def _rank_with_outcome(customers: DataFrame, model: PropensityModel) -> DataFrame:
    """Rank customers, adding a null outcome column if it is missing, e.g. before the campaign."""
    ranked_df = rank_customers(customers, model, subdeciles=True, shares=True)
    return (
        ranked_df
        if OUTCOME in ranked_df.columns
        else ranked_df.withColumn(OUTCOME, expr("int(NULL)"))
    )


def _sort_by_score_desc(scored_df: DataFrame) -> DataFrame:
    # Sorting by score also orders deciles. The ID lets Spark spread a skewed score across tasks.
    return scored_df.orderBy(desc_nulls_last("predicted_score"), "customer_id")
