"""Fitted purchase propensity model and the SQL expressions used to score it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from campaign_engine.functions.numeric import (
    SCORE_DECIMALS,
    clip,
    logistic,
    round_half_even,
)
from campaign_engine.functions.sql import literal


class Bounds(NamedTuple):
    """Clipping bounds for a feature's outliers. None leaves that side unbounded."""

    lower: float | None = None
    upper: float | None = None


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression model and the clipping bounds applied to its training data.

    The scoring methods return SQL expressions over the raw, non-null feature columns.
    """

    version: str
    intercept: float
    coefficients: Mapping[str, float]
    bounds: Mapping[str, Bounds] = field(default_factory=dict)
    n_rows: int | None = None
    n_converters: int | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.coefficients)

    def bounds_of(self, feature: str) -> Bounds:
        return self.bounds.get(feature, Bounds())

    def clipped(self, feature: str) -> str:
        return clip(feature, *self.bounds_of(feature))

    def contribution(self, features: Iterable[str]) -> str:
        """Return the combined contribution of `features` to the logit."""
        terms = (
            f"{literal(self.coefficients[name])} * {self.clipped(name)}"
            for name in features
        )
        return f"({' + '.join(terms)})"

    def logit(self) -> str:
        return f"({self.contribution(self.features)} + {literal(self.intercept)})"

    def probability(self) -> str:
        return logistic(self.logit())

    def score(self) -> str:
        """Return the probability rounded to six decimals, giving at most 1,000,001 distinct scores."""
        return round_half_even(self.probability(), SCORE_DECIMALS)
