"""Tests for the qd SVD solver against LAPACK and exact determinants, and whitening against NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from gaugebook.llm import whitening
from gaugebook.llm.bidiagonal import Bidiagonal
from gaugebook.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
    build_whitening_report,
)
from tests.llm.support import CONFLICTING_COLUMN_NAMES


def make_vectors_df(spark, rows, element_type="double"):
    data = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    extra_cols = (
        F.lit(0).alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "pos", "col", "part", "n")
    )
    vectors_df = spark.createDataFrame(
        data, f"vec_id long, embedding array<{element_type}>"
    )
    return vectors_df.select("*", *extra_cols)


def make_matrix_with_singular_values(values, rows: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    num_cols = len(values)
    left, right = (
        np.linalg.qr(rng.normal(size=(n, num_cols)))[0] for n in (rows, num_cols)
    )
    return left * values @ right.T


def assert_valid_decomposition(matrix: np.ndarray) -> None:
    bidiagonal = Bidiagonal.of(matrix)
    values = bidiagonal.singular_values()
    assert values == pytest.approx(np.linalg.svd(matrix)[1], abs=1e-13 * values[0])
    positive_values = values[values > 1e-13 * values[0]]
    vectors = bidiagonal.right_vectors(positive_values)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(positive_values)), abs=1e-13)
    residual = matrix.T @ (matrix @ vectors) - vectors * positive_values**2
    assert residual == pytest.approx(0, abs=1e-11 * values[0] ** 2)


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 0.9, 64),
        np.logspace(0, -12, 30),
        np.repeat([1.0, 0.5, 0.0], 12),
        1 + np.arange(20) * 1e-15,
        1 + np.arange(20) * 1e-13,
        1 + np.arange(20) * 1e-9,
    ],
    ids=["flat", "graded", "tied", "within rounding", "barely apart", "close"],
)
def test_svd_handles_clustered_and_graded_spectra(values):
    assert_valid_decomposition(make_matrix_with_singular_values(values, len(values)))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.integers(1, 7).flatmap(
        lambda n: arrays(float, (n, n), elements=st.integers(-2, 2))
    )
)
def test_svd_handles_small_matrices_with_zeros_and_ties(matrix):
    assert_valid_decomposition(matrix)


def test_tiny_singular_values_retain_relative_accuracy():
    for diagonal in (
        np.logspace(0, -20, 21),
        np.logspace(-20, 0, 21),
        np.full(21, 1e-3),
    ):
        values = Bidiagonal(
            diagonal, np.sqrt(diagonal[1:]), np.eye(21)
        ).singular_values()
        assert np.log(values).sum() == pytest.approx(np.log(diagonal).sum(), abs=1e-11)


def test_report_matches_numpy_and_excludes_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS_PER_MERGE", 2)
    matrix = np.random.default_rng(1).integers(0, [9, 90, 30, 5, 60], (200, 5)) + 10**9
    matrix[:70], ids = matrix[0], [None, *[1] * 69, *range(70, 200)]
    invalid_rows = [(900, None), (901, [1, None, 3, 4, 5]), (902, [1, 2]), (903, [])]
    vectors_df = make_vectors_df(
        spark, [*zip(ids, matrix), *invalid_rows], "long"
    ).repartition(5)
    rows = build_whitening_report(vectors_df, components=3).collect()

    scaled = 200 * matrix - matrix.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(scaled.T / 200, bias=True))
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(5)])
    whitened = scaled / 200 @ axes / np.sqrt(variances)
    assert sorted((row[:2] for row in rows), key=repr) == sorted(
        ((vec_id, k) for vec_id in ids for k in (1, 2, 3)), key=repr
    )
    for row in rows:
        index = ids.index(row.vec_id)
        assert (row.n, row.deviation) == (
            200,
            sum(int(entry) ** 2 for entry in scaled[index]),
        )
        assert row.whitened == pytest.approx(whitened[index, -row.component], abs=1e-7)
        assert row.explained == pytest.approx(
            variances[-row.component] / variances.sum(), 1e-12
        )
        assert row.identity_error < 1e-12


def test_whitens_components_below_covariance_matrix_precision(spark):
    matrix = make_matrix_with_singular_values(np.logspace(0, -10, 6), rows=5_000)
    invalid_rows = [
        (-1, [value, 0.0, 0.0, 0.0, 0.0, 0.0])
        for value in (np.nan, np.inf, -np.inf, None)
    ]
    vectors_df = make_vectors_df(spark, [*enumerate(matrix), *invalid_rows]).coalesce(2)
    model = fit_whitening(vectors_df)
    whitened = np.array([row.embedding for row in whiten(vectors_df, model).collect()])
    assert whitened.shape == matrix.shape
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-4)
    assert identity_error(
        make_vectors_df(spark, enumerate(2 * matrix)), model
    ) == pytest.approx(3, 1e-3)


def test_drops_zero_variance_components(spark):
    collinear_df = make_vectors_df(
        spark, [(i, [i * 0.1, 7.3, i * -0.2]) for i in range(50)]
    )
    assert fit_whitening(collinear_df).explained == pytest.approx([1])
    assert (
        len(fit_whitening(make_vectors_df(spark, [(1, [0.1, 0.7])] * 30)).spreads) == 0
    )
    for rows in ([], [(1, None), (2, [])], [(1, [4, 5])]):
        assert (
            build_whitening_report(make_vectors_df(spark, rows, "long")).collect() == []
        )


def test_report_returns_null_deviation_on_overflow_and_rejects_float_vectors(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [-(2**31)]), (1, [1]), (2, [2**31])], "long"
    )
    actual = build_whitening_report(vectors_df).select("vec_id", "deviation").collect()
    assert sorted(actual) == [(0, None), (1, 4), (2, None)]
    with pytest.raises(TypeError, match="integers"):
        build_whitening_report(make_vectors_df(spark, []))


@pytest.mark.parametrize("count", [0, 1, 40])
def test_model_save_and_load_round_trip_is_exact(spark, tmp_path, count):
    matrix = np.random.default_rng(2).integers(0, 99, (count, 3)) + 10**12
    model = fit_whitening(
        make_vectors_df(spark, enumerate(matrix), "long"), components=2
    )
    model.save(spark, str(tmp_path))
    for name, value in vars(WhiteningModel.load(spark, str(tmp_path))).items():
        np.testing.assert_array_equal(value, getattr(model, name), strict=True)
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_streaming_whitening_matches_batch(spark, tmp_path):
    matrix = make_matrix_with_singular_values([3.0, 2.0, 1.0], rows=20)
    vectors_df = make_vectors_df(spark, enumerate(matrix)).select("vec_id", "embedding")
    vectors_df.write.parquet(f"{tmp_path}/in")
    model = fit_whitening(vectors_df)
    stream_reader = spark.readStream.schema(vectors_df.schema)
    writer = whiten(stream_reader.parquet(f"{tmp_path}/in"), model).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    rows = sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    assert np.array([row.embedding for row in rows]) == pytest.approx(
        model.apply(matrix)
    )
