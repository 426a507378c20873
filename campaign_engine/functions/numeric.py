"""Numeric SQL expressions shared by training, scoring and reporting."""

from __future__ import annotations

import math
from collections.abc import Iterable

from campaign_engine.functions.sql import all_of, literal

SCORE_DECIMALS = 6
SHARE_DECIMALS = 1


def is_finite(value: str) -> str:
    """Return a predicate that is false for infinities and NaN, and null for null input.

    Spark orders NaN above positive infinity, so the range check also excludes it.
    """
    return f"({value} > {literal(-math.inf)} AND {value} < {literal(math.inf)})"


def all_finite(values: Iterable[str]) -> str:
    return all_of(map(is_finite, values))


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, double({value}), NULL)"


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip a non-null `value` to `lower`, then to `upper`. A bound of None is ignored."""
    clipped = f"double({value})"
    if lower is not None:
        clipped = f"greatest({clipped}, {literal(lower)})"
    if upper is not None:
        clipped = f"least({clipped}, {literal(upper)})"
    return clipped


def logistic(logit: str) -> str:
    return f"(1D / (1D + exp(-({logit}))))"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even in floating point; `bround` would allocate a decimal for every row."""
    scale = literal(10.0**decimals)
    return f"(rint(({value}) * {scale}) / {scale})"


def mean_of_rounded(value: str, decimals: int) -> str:
    """Average values rounded to `decimals` places.

    Values are scaled to whole numbers before summing, so the result is independent of row order.
    """
    scale = literal(10.0**decimals)
    return f"try_divide(sum(rint({value} * {scale})), count({value}) * {scale})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


MEAN_SCORE = mean_of_rounded("predicted_score", SCORE_DECIMALS)
