"""PCA whitening of embeddings, using a covariance matrix that is exact up to one final rounding.

Embeddings are quantized to integers. Tasks then aggregate only sums of squares: one for each
centred dimension and one for the sum of each pair of dimensions. The polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

gives the cross-covariances. Integer arithmetic avoids the catastrophic cancellation this would
cause in floating point, and makes the result independent of partitioning. No vectors are shuffled,
and the driver collects one value per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from campaign_engine.errors import ConfigurationError, InputError
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.llm.ragged import nest, unnest
from campaign_engine.llm.workers import prepare_workers

# Limits the covariance matrix on the driver and the broadcast projection matrix to 32 MiB each.
MAX_DIMENSIONS = 2048

# Within this limit, the squared pair sums of a trillion vectors still fit in 38 decimal digits.
MAX_GRID_VALUE = 2**40

_EXACT = pa.decimal128(38, 0)
_EXACT_SQL = "decimal(38, 0)"
_IS_FINITE_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), FALSE))"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each entry c to the integer floor(scale * c) + offset."""

    scale: float = 1024
    offset: int = 0

    def matrix(self, embeddings: pa.Array, width: int = 0) -> np.ndarray:
        """Return one quantized row per embedding, padded with quantized zeros to at least `width`."""
        entries, offsets = unnest(embeddings)
        lengths = np.diff(offsets)
        width = lengths.max(initial=width)
        if width > MAX_DIMENSIONS:
            raise InputError(
                f"Embeddings may have at most {MAX_DIMENSIONS} dimensions."
            )
        values = (
            np.floor(self.scale * entries.to_numpy().astype(np.float64)) + self.offset
        )
        if np.abs(values).max(initial=0) > MAX_GRID_VALUE:
            raise InputError(
                "An embedding's entry is too large for the grid; lower its scale."
            )
        matrix = np.full((len(lengths), width), self.offset, np.int64)
        matrix[np.arange(width) < lengths[:, None]] = values
        return matrix


@dataclass(frozen=True, eq=False)
class ExactMean:
    """The mean of `n` vectors quantized with `grid`, stored exactly as `whole + remainder / n`."""

    grid: QuantizationGrid
    n: int
    whole: np.ndarray
    remainder: np.ndarray

    def offsets_from_whole(self, embeddings: pa.Array) -> np.ndarray:
        matrix = self.grid.matrix(embeddings, len(self.whole))
        if matrix.shape[1] > len(self.whole):
            raise InputError(
                f"The whitening was fitted on {len(self.whole)} dimensions only."
            )
        return matrix - self.whole


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening model.

    The columns of `components` are unit eigenvectors of the covariance matrix, in descending order
    of variance. `explained` holds the explained variance ratio of each component.
    """

    centre: ExactMean
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = MAX_DIMENSIONS,
    grid: QuantizationGrid = QuantizationGrid(),
) -> Whitening:
    """Fit the top principal components of `embedding`, using the population covariance (divisor n).

    Vectors that are null or have a null or non-finite entry are dropped, duplicates are kept, and
    shorter vectors are zero-padded to the longest. Zero-variance directions cannot be whitened and
    are omitted, so empty input or identical rows yield no components. Each component's largest-
    magnitude entry is positive. Components with equal variance are an arbitrary basis of their
    eigenspace.
    """
    if n_components < 1:
        raise ConfigurationError("Whitening needs a component or more.")
    mean, covariance = exact_covariance(embeddings, grid)
    variances, eigenvectors = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    signs = [np.sign(max(eigenvectors[:, index], key=abs)) for index in top_indices]
    return Whitening(
        mean,
        eigenvectors[:, top_indices] * signs,
        variances[top_indices],
        variances[top_indices] / covariance.trace(),
    )


def exact_covariance(
    embeddings: DataFrame, grid: QuantizationGrid = QuantizationGrid()
) -> tuple[ExactMean, np.ndarray]:
    """Compute the mean and correctly rounded covariance of the valid embeddings in two scans."""
    prepare_workers(embeddings.sparkSession)
    valid_df = embeddings.select("embedding").filter(_IS_FINITE_EMBEDDING)
    mean = _compute_mean(valid_df, grid)
    squared_sums = _pairwise_squared_sums(valid_df, mean).toArrow()
    first = squared_sums["first"].to_numpy()
    second = squared_sums["second"].to_numpy()
    is_diagonal = first == second

    # The squares are centred on the mean's integer part. Recentre them on the exact mean, which
    # gives the variances times n squared.
    remainder = mean.remainder.astype(object)
    pair_remainders = remainder[first] + np.where(is_diagonal, 0, remainder[second])
    scaled_variances = (
        mean.n * _decimals_to_integers(squared_sums["squares"]) - pair_remainders**2
    )

    diagonal = np.zeros(len(mean.whole), object)
    diagonal[first[is_diagonal]] = scaled_variances[is_diagonal]
    numerators = np.where(
        is_diagonal,
        2 * scaled_variances,
        scaled_variances - diagonal[first] - diagonal[second],
    )
    covariance = np.zeros((len(diagonal), len(diagonal)))
    covariance[first, second] = covariance[second, first] = numerators / (2 * mean.n**2)
    return mean, covariance


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Return one row per valid input row, with `whitened` and `deviation` columns added.

    `whitened` is the centred vector projected onto each component, in standard deviations.
    `deviation` is the squared distance from the mean times n squared, which is an integer; it is
    null only if it exceeds 38 digits. Ids are not read, so they may be null or duplicated.
    """
    prepare_workers(embeddings.sparkSession)
    broadcast_model = embeddings.sparkSession.sparkContext.broadcast(model)
    output_columns = ("whitened", "deviation")

    @arrow_udf(f"whitened array<double>, deviation {_EXACT_SQL}")
    def project(vectors: pa.Array) -> pa.Array:
        fitted_model = broadcast_model.value
        mean = broadcast_model.value.centre
        offsets = mean.offsets_from_whole(vectors)
        centred = offsets - mean.remainder / mean.n
        projected = centred @ fitted_model.components / np.sqrt(fitted_model.variances)
        whitened = nest(
            projected.ravel(), np.arange(len(offsets) + 1) * projected.shape[1]
        )
        return pa.StructArray.from_arrays(
            [whitened, _compute_deviations(offsets, mean)], output_columns
        )

    result = project("embedding")
    return embeddings.filter(_IS_FINITE_EMBEDDING).withColumns(
        {name: result[name] for name in output_columns}
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the largest absolute entry of cov(`whitened`) minus the identity, or 0 if empty.

    The covariance is computed from the vectors themselves, so on new data this measures drift.
    """

    def compute_moments(batches: Batches) -> Batches:
        n, mean, scatter = 0, 0.0, 0.0
        for batch in filter(len, batches):
            rows = batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
            centred = rows - rows.mean(axis=0)
            delta = rows.mean(axis=0) - mean
            batch_weight = len(rows) / (n + len(rows))
            scatter = (
                scatter
                + centred.T @ centred
                + n * batch_weight * np.outer(delta, delta)
            )
            n = n + len(rows)
            mean = mean + batch_weight * delta
        if n:
            i, j = np.triu_indices(len(mean))
            columns = [i, j, np.full(len(i), n), mean[i], mean[j], scatter[i, j]]
            yield pa.record_batch(columns, ["i", "j", "n", "a", "b", "scatter"])

    prepare_workers(whitened_df.sparkSession)
    covariance_expr = (
        "(sum(scatter + n * a * b) - sum(n * a) * sum(n * b) / sum(n)) / sum(n)"
    )
    return (
        whitened_df.select("whitened")
        .filter("size(whitened) > 0")
        .mapInArrow(
            compute_moments,
            "i long, j long, n long, a double, b double, scatter double",
        )
        .groupBy("i", "j")
        .agg(*aliased_columns(covariance=covariance_expr))
        .selectExpr("coalesce(max(abs(covariance - int(i = j))), 0D)")
        .first()[0]
    )


def _compute_mean(valid_df: DataFrame, grid: QuantizationGrid) -> ExactMean:
    """Compute the exact mean. Sums exclude the grid offset so that missing entries contribute 0."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            totals = [
                len(batch),
                *(grid.matrix(batch["embedding"]) - grid.offset).sum(0).tolist(),
            ]
            columns = [np.arange(len(totals)), pa.array(totals, _EXACT)]
            yield pa.record_batch(columns, ["place", "total"])

    grouped = valid_df.mapInArrow(
        compute_partial_sums, f"place long, total {_EXACT_SQL}"
    ).groupBy("place")
    totals_table = (
        grouped.agg(*aliased_columns(total="sum(total)")).toArrow().sort_by("place")
    )
    n, *totals = _decimals_to_integers(totals_table["total"]).tolist() or [0]
    quotient, remainder = (
        np.array([divmod(total, n) for total in totals], np.int64).reshape(-1, 2).T
    )
    return ExactMean(grid, n, quotient + grid.offset, remainder)


def _pairwise_squared_sums(valid_df: DataFrame, mean: ExactMean) -> DataFrame:
    """Sum (a + b)^2 for each pair of centred dimensions, and a^2 for each single dimension."""
    width = len(mean.whole)

    def compute_partial_squares(batches: Batches) -> Batches:
        totals = [np.zeros(width - first, object) for first in range(width)]
        for batch in batches:
            offsets = mean.offsets_from_whole(batch["embedding"])
            upper_bound = len(offsets) * (2 * int(np.abs(offsets).max(initial=0))) ** 2
            dimensions = np.ascontiguousarray(
                offsets.T, _select_integer_dtype(upper_bound)
            )
            for first, total in enumerate(totals):
                pair_sums = dimensions[first:] + dimensions[first]
                pair_sums[0] = dimensions[first]
                total += np.einsum("pr,pr->p", pair_sums, pair_sums).astype(object)
        for first, total in enumerate(totals):
            columns = [
                np.full(len(total), first),
                np.arange(first, width),
                pa.array(total, _EXACT),
            ]
            yield pa.record_batch(columns, ["first", "second", "squares"])

    partial_sums_df = valid_df.mapInArrow(
        compute_partial_squares, f"first long, second long, squares {_EXACT_SQL}"
    )
    return partial_sums_df.groupBy("first", "second").agg(
        *aliased_columns(squares="sum(squares)")
    )


def _compute_deviations(offsets: np.ndarray, mean: ExactMean) -> pa.Array:
    """Sum (n * offset - remainder)^2 per row, expanded to minimise big-integer multiplications."""
    max_abs_offset = int(np.abs(offsets).max(initial=0))
    n = mean.n
    offsets = offsets.astype(
        _select_integer_dtype(
            offsets.shape[1] * max_abs_offset * max(max_abs_offset, n)
        )
    )
    squared_norms = np.einsum("rd,rd->r", offsets, offsets).astype(object)
    cross_terms = (offsets @ mean.remainder.astype(offsets.dtype)).astype(object)
    deviations = (
        n * n * squared_norms
        - 2 * n * cross_terms
        + sum(r * r for r in mean.remainder.tolist())
    )
    return pa.array(
        np.where(deviations < 10**_EXACT.precision, deviations, None), _EXACT
    )


def _select_integer_dtype(upper_bound: int) -> type:
    """Return int64 if `upper_bound` fits, otherwise object for arbitrary-precision Python ints."""
    return np.int64 if upper_bound < 2**63 else object


def _decimals_to_integers(decimals: pa.ChunkedArray) -> np.ndarray:
    return np.fromiter(
        (int(value.as_py()) for value in decimals), object, len(decimals)
    )
