"""Tests for row-level rules and their SQL expression builders."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.functions.numeric import clip, finite_or_null, round_half_even
from campaign_engine.functions.order_rules import DormancyRules
from campaign_engine.functions.outcomes import (
    format_multiple,
    format_percent,
    lift_band,
    lift_over_baseline,
)
from campaign_engine.functions.signals import dominant_group_title, get_signal_group
from campaign_engine.functions.sql import literal, is_in
from campaign_engine.functions.windows import flag_date_ranges
from tests.support.warehouses import EDGE_CASE_TEXTS, ONE_MICROSECOND


def evaluate_expressions(spark, *expressions, **columns):
    df = spark.range(1).selectExpr(
        *(f"{literal(v)} AS {name}" for name, v in columns.items())
    )
    return list(df.selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    values = [
        True,
        -(2**63),
        -1.5,
        1e-300,
        math.inf,
        Decimal("-0.10"),
        date(2024, 2, 29),
        [1, 2],
    ]
    # The injection-style strings are synthetic test inputs.
    values += [
        datetime(2025, 1, 2, 3, 4, 5, 6),
        "x') OR TRUE --",
        "${env:HOME}",
        *EDGE_CASE_TEXTS,
    ]
    assert evaluate_expressions(spark, *map(literal, values)) == values


@settings(max_examples=10)
@given(st.lists(st.text() | st.floats(allow_nan=False), min_size=20, max_size=40))
def test_arbitrary_string_and_float_literals_round_trip(spark, values):
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_is_in_with_empty_list_never_matches(spark):
    assert evaluate_expressions(spark, is_in("1", []), is_in("int(NULL)", [])) == [
        False,
        None,
    ]


def test_rounds_ties_to_even(spark):
    ties = (round_half_even(literal(value), 1) for value in (12.25, 12.75, -0.25))
    assert evaluate_expressions(spark, *ties) == [12.2, 12.8, -0.2]


def test_clip_applies_upper_bound_last(spark):
    cases = (
        clip("5", 0.0, 1.0),
        clip("5", None, None),
        clip("0", 2.0, None),
        clip("0", 2.0, 1.0),
    )
    assert evaluate_expressions(spark, *cases) == [1.0, 5.0, 2.0, 1.0]


def test_nan_and_infinity_become_null(spark):
    values = (math.nan, math.inf, -math.inf, -(2**31))
    assert evaluate_expressions(
        spark, *(finite_or_null(literal(v)) for v in values)
    ) == [None] * 3 + [-(2**31)]


def test_lift_band_thresholds_are_inclusive(spark):
    bands = (lift_band(literal(lift)) for lift in (1.05, 1.049, 0.951, 0.95, None))
    assert evaluate_expressions(spark, *bands) == [
        "above",
        "neutral",
        "neutral",
        "below",
        None,
    ]
    assert evaluate_expressions(
        spark, lift_over_baseline("0.2D", 0.1), lift_over_baseline("0.2D", 0.0)
    ) == [2.0, 1.0]


def test_formats_rates_and_lifts_for_display(spark):
    expressions = (
        format_percent("0.1234D"),
        format_percent("0D"),
        format_multiple("2.5D"),
        format_percent("NULL"),
    )
    assert evaluate_expressions(spark, *expressions) == ["12.3%", "0.0%", "2.50x", None]


def test_dominant_signal_breaks_ties_by_group_order(spark):
    titles = evaluate_expressions(
        spark,
        dominant_group_title(["1", "1", "1"]),
        dominant_group_title(["0", "2", "2"]),
    )
    assert [get_signal_group(title).name for title in titles] == ["health", "seasonal"]


def test_date_ranges_clamp_to_month_end(spark):
    ranges = flag_date_ranges(literal(date(2024, 3, 31)), literal(date(2024, 4, 2)))
    actual = evaluate_expressions(
        spark, *(f"concat({start}, ' ', {end})" for start, end in ranges.values())
    )
    assert actual == [
        "2023-03-31 2023-04-02",
        "2022-03-31 2022-04-02",
        "2024-02-29 2024-03-30",
        "2024-01-31 2024-02-28",
        "2023-12-31 2024-01-30",
        "2024-03-31 2024-04-02",
    ]


@pytest.mark.parametrize(
    ("last_order", "status"),
    [
        (datetime(2025, 5, 1) + ONE_MICROSECOND, "active"),
        (datetime(2025, 5, 1), "dormant"),
        (datetime(2024, 6, 1), "dormant"),
        (datetime(2024, 6, 1) - ONE_MICROSECOND, "lapsed"),
        (None, None),
    ],
)
def test_dormancy_window_bounds_are_inclusive(spark, last_order, status):
    rules = DormancyRules(date(2026, 6, 1))
    assert evaluate_expressions(spark, rules.status(), last_order_date=last_order) == [
        status
    ]


def test_company_patterns_match_literally(spark):
    rules = SuppressionRules(company_addresses=("O'Hare 100%",), company_domains=())
    is_company_address = rules.address_rules()["company_address"]
    assert evaluate_expressions(
        spark, is_company_address, address="Dock 1, o'hare 100% Park"
    ) == [True]
    assert evaluate_expressions(spark, is_company_address, address="O'Hare 1000") == [
        False
    ]
    assert evaluate_expressions(spark, rules.is_internal_order()) == [False]
