"""Synthetic customers generated from a known ground-truth model, for demos and load tests.

Every value is a function of the seed and the customer id, so task retries are deterministic.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import BASE_SCORE, CUSTOMER_COLUMNS, OUTCOME
from campaign_engine.functions.draws import random_uniform
from campaign_engine.functions.numeric import logistic, round_half_even
from campaign_engine.functions.sql import (
    column_map,
    case_when,
    literal,
    aliased_columns,
)
from campaign_engine.model import PropensityModel

# The ground-truth purchase model that outcomes are sampled from.
TRUE_MODEL = PropensityModel(
    version="synthetic",
    intercept=-3.784,
    coefficients={
        "base_propensity_score": 0.0068,
        "purchased_same_period_1yr_ago": 1.037,
        "purchased_same_period_2yr_ago": 0.704,
        "purchased_month_minus_1": 0.821,
        "purchased_month_minus_2": 0.560,
        "purchased_month_minus_3": 0.463,
    },
)

# Log odds of each purchase flag as (slope on the base score, intercept).
FLAG_LOG_ODDS = {
    "purchased_same_period_1yr_ago": (0.3, -1.5),
    "purchased_same_period_2yr_ago": (0.25, -1.8),
    "purchased_month_minus_1": (0.2, -2.2),
    "purchased_month_minus_2": (0.15, -2.5),
    "purchased_month_minus_3": (0.12, -2.8),
}

# Distribution parameters for the remaining columns.
OCCASION_RATES = {"birthday_occasion_flag": 0.08, "anniversary_occasion_flag": 0.05}
BASE_GAMMA_SHAPE = 2
BASE_GAMMA_SCALE = 1.8
MAX_BASE_SCORE = 10.0
MEAN_ORDERS = 3.5
MIN_ORDER_VALUE, MAX_ORDER_VALUE = 40.0, 120.0
MAX_DAYS_SINCE_ORDER = 729


def generate_customers(
    spark: SparkSession, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Generate `size` customers with a conversion rate of about 7%."""

    def uniform(salt: str) -> str:
        return random_uniform("customer_id", seed, salt)

    def bernoulli(salt: str, probability: str) -> str:
        return f"int({uniform(salt)} < {probability})"

    # A gamma variable with integer shape k is the sum of k exponential variables.
    product = " * ".join(uniform(f"base {i}") for i in range(BASE_GAMMA_SHAPE))
    base_score = f"least({literal(-BASE_GAMMA_SCALE)} * ln({product}), {literal(MAX_BASE_SCORE)})"
    flag_probabilities = {
        flag: logistic(f"{literal(slope)} * {BASE_SCORE} + {literal(intercept)}")
        for flag, (slope, intercept) in FLAG_LOG_ODDS.items()
    } | {flag: literal(rate) for flag, rate in OCCASION_RATES.items()}
    value_range = literal(MAX_ORDER_VALUE - MIN_ORDER_VALUE)
    order_value = (
        f"({literal(MIN_ORDER_VALUE)} + {value_range} * {uniform('order value')})"
    )

    return (
        spark.range(1, size + 1)
        .select(*aliased_columns(customer_id="id"))
        .withColumns(
            column_map(
                **{BASE_SCORE: round_half_even(base_score, 4)},
                order_draw=uniform("orders"),
            )
        )
        .withColumns(
            column_map(
                **{
                    flag: bernoulli(flag, probability)
                    for flag, probability in flag_probabilities.items()
                },
                total_orders_lifetime=f"greatest({_poisson_inverse_cdf('order_draw', MEAN_ORDERS)}, 1)",
                days_since_last_order=f"int(ceil({uniform('days')} * {MAX_DAYS_SINCE_ORDER}))",
            )
        )
        .withColumns(
            column_map(
                lifetime_value=round_half_even(
                    f"total_orders_lifetime * {order_value}", 2
                ),
                **{OUTCOME: bernoulli(OUTCOME, TRUE_MODEL.probability())},
            )
        )
        .select(*CUSTOMER_COLUMNS)
    )


def _poisson_inverse_cdf(uniform_expr: str, mean: float) -> str:
    """Build SQL for the Poisson inverse CDF, truncated where the tail probability is negligible."""
    counts = range(math.ceil(mean + 12 * math.sqrt(mean)))
    pmf = (math.exp(-mean) * mean**count / math.factorial(count) for count in counts)
    cdf_steps = zip(accumulate(pmf), counts, strict=True)
    return case_when(
        ((f"{uniform_expr} <= {literal(cdf)}", str(count)) for cdf, count in cdf_steps),
        str(len(counts)),
    )
