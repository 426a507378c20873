"""Assign deciles and sub-deciles by score value, so tied scores always get the same label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from campaign_engine.functions.sql import column_map, case_when, literal
from campaign_engine.functions.tiers import CAMPAIGN_TIER
from campaign_engine.operators.histograms import SCORE_BUCKET
from campaign_engine.operators.ordering import RANGE_BUCKET, running_totals
from campaign_engine.operators.score_distribution import ScoreDistribution

N_BANDS = 10

_INNER_EDGE_NUMBERS = range(1, N_BANDS)
_SCORE_SENTINEL = -1.0


@dataclass(frozen=True)
class ScoreBands:
    """Decile cut points of a scored dataset. Applying them requires no shuffle or join.

    `edges` holds the nine decile edges in ascending order, or is empty for an empty dataset.
    `inner_edges`, when fitted, maps each decile to its sub-decile edges. Deciles with fewer than
    ten customers are not subdivided, and those with many ties have fewer than ten sub-deciles.
    """

    edges: tuple[float, ...]
    inner_edges: Mapping[int, Sequence[float]] | None = None

    @classmethod
    def fit(cls, scored: DataFrame, subdeciles: bool = False) -> ScoreBands:
        return cls.of(ScoreDistribution(scored), subdeciles)

    @classmethod
    def of(cls, scores: ScoreDistribution, subdeciles: bool = False) -> ScoreBands:
        edges = (
            tuple(scores.tenths(_INNER_EDGE_NUMBERS, 0, scores.size).tolist())
            if scores.size
            else ()
        )
        return cls(
            edges, _compute_subdecile_edges(scores, edges) if subdeciles else None
        )

    @classmethod
    def estimate(cls, scored: DataFrame, rank_error: float) -> ScoreBands:
        """Approximate the decile edges in one scan, each within `rank_error` of its true rank."""
        percentiles = literal([step / N_BANDS for step in _INNER_EDGE_NUMBERS])
        edges_expr = f"percentile_approx(predicted_score, {percentiles}, {round(1 / rank_error)})"
        return cls(tuple(scored.selectExpr(edges_expr).first()[0] or ()))

    def label(self, scored: DataFrame) -> DataFrame:
        """Add `model_decile`, `campaign_tier` and, if fitted, sub-deciles; null for unscored rows."""
        labelled = _with_decile(
            scored, [f"predicted_score > {literal(e)}" for e in self.edges]
        )
        if self.inner_edges is None:
            return labelled
        return labelled.withColumns(
            column_map(subdecile_rank=self._subdecile_rank())
        ).withColumns(
            column_map(model_subdecile="concat(model_decile, '_', subdecile_rank)")
        )

    def _subdecile_rank(self) -> str:
        # Use a padded lookup table instead of 100 CASE branches to keep the generated code small.
        padding = [_SCORE_SENTINEL] * len(_INNER_EDGE_NUMBERS)
        edge_table = [
            [*self.inner_edges.get(decile, ()), *padding][: len(padding)]
            for decile in range(1, N_BANDS + 1)
        ]
        edge_indicators = (
            f"int(element_at({literal(column)}, model_decile) >= predicted_score)"
            for column in zip(*edge_table, strict=True)
        )
        return f"1 + {' + '.join(edge_indicators)}"


def assign_deciles_by_group(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign a within-group decile and tier to each row of a materialized `score_histogram`.

    The edge values are never computed: an edge is below a score if and only if its position in
    the sorted group precedes that of the first customer with that score.
    """
    bucketed = histogram.withColumns(column_map(**{RANGE_BUCKET: SCORE_BUCKET}))
    cumulative = running_totals(bucketed, "predicted_score", by, n="n_customers")
    edge_conditions = [
        f"{step} * (total_n - 1) < {N_BANDS} * (cum_n - n_customers)"
        for step in _INNER_EDGE_NUMBERS
    ]
    return _with_decile(cumulative, edge_conditions).drop("cum_n", "total_n")


def _compute_subdecile_edges(
    scores: ScoreDistribution, edges: Sequence[float]
) -> dict[int, list[float]]:
    cum_counts = np.array([*scores.count_above(edges[::-1]), scores.size])
    sizes = np.diff(cum_counts, prepend=0)
    split_indices = np.flatnonzero(sizes >= N_BANDS)
    offsets = scores.size - cum_counts[split_indices, None]
    cut_points = scores.tenths(range(N_BANDS + 1), offsets, sizes[split_indices, None])
    return {
        int(i) + 1: np.unique(row)[1:-1].tolist()
        for i, row in zip(split_indices, cut_points, strict=True)
    }


def _with_decile(scored: DataFrame, edge_conditions: Sequence[str]) -> DataFrame:
    """Add decile and tier, given one "score is above the edge" predicate per edge, lowest first."""
    branches = [
        (cond, str(decile))
        for decile, cond in enumerate(reversed(edge_conditions), start=1)
    ]
    decile = case_when([*branches, ("predicted_score IS NOT NULL", str(N_BANDS))])
    return scored.withColumns(column_map(model_decile=decile)).withColumns(
        column_map(campaign_tier=CAMPAIGN_TIER)
    )
