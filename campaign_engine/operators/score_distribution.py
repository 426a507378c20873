"""Exact ranks and percentiles of a file's scores, without sorting or shuffling the file."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from campaign_engine.functions.numeric import SCORE_DECIMALS
from campaign_engine.functions.sql import aliased_columns, is_in

# Scores are quantized to integer steps of one millionth, from 0 to 1,000,000.
N_SCORE_STEPS = 10**SCORE_DECIMALS
SCORE_STEP = f"int(rint(predicted_score * {N_SCORE_STEPS}))"

_BIN_BITS = 8
_N_BINS = (N_SCORE_STEPS >> _BIN_BITS) + 1


class ScoreDistribution:
    """A histogram of customer scores, with 3,907 bins of 256 possible scores each.

    Exact per-score counts are computed lazily, only for the bins that a query needs. Each
    aggregation is one narrow scan in which a task emits a few thousand partial counts, regardless
    of file size or score skew.
    """

    def __init__(self, scored: DataFrame, weight: str = "1"):
        self._steps = scored.filter("predicted_score IS NOT NULL").select(
            *aliased_columns(step=SCORE_STEP, weight=weight)
        )
        # Until a bin is resolved, its total count is stored at its first step.
        self._counts = np.zeros(_N_BINS << _BIN_BITS, dtype=np.int64)
        self._count(
            self._steps, f"shiftleft(shiftright(step, {_BIN_BITS}), {_BIN_BITS})"
        )
        self._unresolved = np.flatnonzero(self._counts) >> _BIN_BITS
        self.size = int(self._counts.sum())

    def scores_at(self, ranks: Sequence[int]) -> list[float | None]:
        """Return the score at each 1-based descending rank, or None if the rank is out of range."""
        valid_ranks = [rank for rank in ranks if 0 < rank <= self.size]
        scores = (
            self._steps_at([self.size - rank for rank in valid_ranks]) / N_SCORE_STEPS
        )
        return list(
            map(dict(zip(valid_ranks, scores.tolist(), strict=True)).get, ranks)
        )

    def count_above(self, scores: ArrayLike) -> np.ndarray:
        """Count the customers scoring strictly above each of `scores`."""
        steps = np.floor(np.round(np.multiply(scores, N_SCORE_STEPS), 3)).astype(int)
        self._resolve(steps)
        return self.size - self._counts.cumsum()[steps]

    def count_at(self, score: float) -> int:
        step = round(score * N_SCORE_STEPS)
        self._resolve(step)
        return int(self._counts[step])

    def tenths(
        self, deciles: ArrayLike, start: ArrayLike, size: ArrayLike
    ) -> np.ndarray:
        """Return interpolated decile edges for the `size` customers after the lowest `start`.

        The arguments follow NumPy broadcasting rules. Integer arithmetic keeps floating-point
        error from shifting a percentile past a score that it equals.
        """
        offset, remainder = np.divmod(np.multiply(deciles, np.subtract(size, 1)), 10)
        lower, upper = self._steps_at(
            [start + offset, start + offset + (remainder > 0)]
        )
        return (lower * 10 + (upper - lower) * remainder) / (N_SCORE_STEPS * 10)

    def _steps_at(self, positions: ArrayLike) -> np.ndarray:
        self._resolve(self._counts.cumsum().searchsorted(positions, side="right"))
        return self._counts.cumsum().searchsorted(positions, side="right")

    def _resolve(self, steps: ArrayLike) -> None:
        bins = np.intersect1d(np.right_shift(steps, _BIN_BITS), self._unresolved)
        if bins.size:
            self._counts[bins << _BIN_BITS] = 0
            bin_filter = is_in(f"shiftright(step, {_BIN_BITS})", bins.tolist())
            self._count(self._steps.filter(bin_filter), "step")
            self._unresolved = np.setdiff1d(self._unresolved, bins)

    def _count(self, df: DataFrame, index_expr: str) -> None:
        counts = (
            df.groupBy(*aliased_columns(place=index_expr))
            .agg(*aliased_columns(n="sum(weight)"))
            .toArrow()
        )
        self._counts[counts["place"].to_numpy()] = counts["n"].to_numpy()
