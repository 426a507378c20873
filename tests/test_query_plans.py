"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, datetime

import pytest

from campaign_engine.frames import create_local_df
from campaign_engine.functions.order_rules import ORDER_VALUE, DormancyRules
from campaign_engine.functions.sql import column_map
from campaign_engine.operators.pool_history import pool_history
from campaign_engine.operators.scoring import rank_customers
from campaign_engine.operators.segments import select_segment
from campaign_engine.operators.upserts import get_latest_contacts
from campaign_engine.queries.catalog import QUERIES
from campaign_engine.sources.model_store import select_model
from tests.support.shuffles import count_shuffled_rows
from tests.support.warehouses import make_table_df, order


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_segment_uses_single_scan_and_computes_score_once(awkward, plan_of):
    model = select_model(awkward["scoring_models"], "v1")
    ranked_df = rank_customers(
        awkward["customer_signals"], model, subdeciles=True, shares=True
    )
    plan = plan_of(
        select_segment(ranked_df, ["Priority"], "seasonal").select("model_subdecile")
    )
    assert plan.count("EXP(") == 1
    assert not re.search("Exchange|Python|lifetime_value", plan)


def test_order_exclusions_use_column_pruning_and_predicate_pushdown(
    spark, awkward, plan_of
):
    plan = plan_of(QUERIES["excluded_orders"](spark, awkward.location))
    assert (
        "EqualTo(payment_type,REP)" in plan
        and "EqualTo(adjustment_type,Cancel)" in plan
    )
    assert not re.search("agent_note|quantity", plan)


def test_feature_describe_does_not_rescan_columns_after_value_counts(
    spark, awkward, plan_of
):
    plan = plan_of(QUERIES["feature_describe"](spark, awkward.location))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<>"]


def test_contacts_are_deduplicated_per_partition_before_shuffle(awkward, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        get_latest_contacts(awkward["contact_records"])
    )


@pytest.mark.parametrize("name", ["holdout_balance_check", "holdout_incremental_lift"])
def test_order_campaign_join_avoids_nested_loop(spark, awkward, plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian", plan_of(QUERIES[name](spark, awkward.location))
    )


def test_pool_history_shuffles_only_qualifying_account_months(spark):
    # All 100 customers are dormant in the first of the 25 months and lapsed in the rest.
    old_timestamps = dict.fromkeys(["order_date", "loaded_at"], datetime(2022, 6, 15))
    orders = [order(key, key % 100, **old_timestamps) for key in range(300)]
    history_df = pool_history(
        make_table_df(spark, "order_headers", orders).withColumns(
            column_map(order_value=ORDER_VALUE)
        ),
        make_table_df(spark, "order_adjustments", []),
        create_local_df(
            spark, [], "enterprise_id bigint, suppressed_since timestamp_ntz"
        ),
        date(2024, 6, 1),
        DormancyRules(date(2026, 6, 1)),
    )
    assert 0 < count_shuffled_rows(history_df) <= 3 * len(orders)
    assert [row.left_on for row in history_df.collect()] == [date(2024, 7, 1)] * 100
