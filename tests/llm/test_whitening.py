import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from campaign_engine.errors import InputError
from campaign_engine.frames import create_local_df
from campaign_engine.llm.queries import whitened_embeddings
from campaign_engine.llm.whitening import (
    QuantizationGrid,
    exact_covariance,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import get_shuffle_schemas

INVALID_VECTORS = [None, [None, 1.0, 2.0], [math.nan, 0.0, 0.0], [1.0, -math.inf, 0.0]]


def embeddings(spark, vectors):
    rows = [(vec_id, vector, 7, 7) for vec_id, vector in enumerate(vectors)]
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>, whitened int, n int"
    )


def make_correlated_vectors(n_rows, width, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, width)) @ rng.normal(size=(width, width))


def scaled_offsets(vectors, grid):
    """Return n * x - sum(x) for the quantized vectors, using exact Python integers."""
    points = [
        [math.floor(grid.scale * value) + grid.offset for value in row]
        for row in vectors
    ]
    points = np.array(points, object)
    return len(points) * points - points.sum(axis=0)


def run_whitening_report(spark, folder, vectors):
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), folder / "embeddings.parquet")
    return whitened_embeddings(spark, str(folder))


def test_report_matches_numpy_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    n = len(table)
    offsets = scaled_offsets(
        table["embedding"].to_pylist(), QuantizationGrid(1024, 100_000)
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        (offsets / n).astype(float), full_matrices=False
    )

    report_df = whitened_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in report_df.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    rows = report_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {name: rows[name].to_numpy().reshape(n, 8) for name in report_df.columns}
    assert (actual["component"] == np.arange(1, 9)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == (offsets**2).sum(axis=1)).all()
    expected = left_vectors[:, :8] * math.sqrt(n)
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]), expected
    )
    assert np.allclose(
        actual["explained"], singular_values[:8] ** 2 / (singular_values**2).sum()
    )
    assert actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "grid",
    [QuantizationGrid(3, 10**12), QuantizationGrid(2**36)],
    ids=["far_off", "beyond_64_bits"],
)
@pytest.mark.parametrize("n_partitions", [1, 7])
def test_covariance_is_correctly_rounded(spark, grid, n_partitions):
    vectors = (make_correlated_vectors(60, 4) * [1, 1, 1e-9, 0.3]).tolist()
    offsets = scaled_offsets(vectors, grid)
    expected = [
        [float(Fraction(value, 60**3)) for value in row] for row in offsets.T @ offsets
    ]
    df = embeddings(spark, vectors).repartition(n_partitions)
    assert exact_covariance(df, grid)[1].tolist() == expected
    rows = whiten(df, fit_whitening(df, 2, grid)).orderBy("vec_id").collect()
    assert [int(row.deviation) for row in rows] == (offsets**2).sum(axis=1).tolist()


def test_drops_invalid_rows_pads_short_vectors_and_counts_duplicates(spark):
    full_vectors = make_correlated_vectors(20, 3).tolist() + [[1.0, 2.0, 3.0]] * 10
    df = embeddings(spark, [[0.5], [], *full_vectors, *INVALID_VECTORS])
    grid = QuantizationGrid(64, 1000)
    model = fit_whitening(df.repartition(40), grid=grid)
    padded_model = fit_whitening(
        embeddings(spark, [[0.5, 0, 0], [0.0] * 3, *full_vectors]), grid=grid
    )
    assert model.centre.n == 32 and (model.components == padded_model.components).all()
    whitened_df = whiten(df, model)
    assert not get_shuffle_schemas(whitened_df)
    rows = whitened_df.collect()
    assert sorted(row.vec_id for row in rows) == list(range(32)) and {
        row.n for row in rows
    } == {7}
    assert np.allclose(
        np.cov([row.whitened for row in rows], rowvar=False, bias=True), np.eye(3)
    )


def test_whitens_equal_variance_components_and_drops_zero_variance_components(spark):
    df = embeddings(
        spark, [[x, y, x, y, 5.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    )
    model = fit_whitening(df)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert identity_error(whiten(df, model)) < 1e-12


def test_identity_error_is_computed_from_input_rows(spark):
    model = fit_whitening(embeddings(spark, make_correlated_vectors(200, 3).tolist()))
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    drifted_df = whiten(
        embeddings(session, (make_correlated_vectors(150, 3, seed=1) + 9).tolist()),
        model,
    )
    covariance = np.cov(
        [row.whitened for row in drifted_df.collect()], rowvar=False, bias=True
    )
    assert identity_error(drifted_df) == pytest.approx(
        np.abs(covariance - np.eye(3)).max()
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[1.0, 2.0]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    report_df = run_whitening_report(spark, tmp_path, vectors)
    assert report_df.collect() == [] and dict(report_df.dtypes)["explained"] == "double"


def test_deviation_overflowing_int64_is_stored_in_wide_column(spark, tmp_path):
    rows = (
        run_whitening_report(spark, tmp_path, [[0.0], [2.0**25]])
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.deviation, row.wide_deviation, row.whitened) for row in rows] == [
        (None, 2**70, -1.0),
        (None, 2**70, 1.0),
    ]


def test_rejects_value_outside_quantization_range():
    with pytest.raises(InputError, match="too large"):
        QuantizationGrid().matrix(pa.array([[1e30]]))
