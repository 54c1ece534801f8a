"""Test rank-one updates and whitening against a direct eigendecomposition."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from macrotide.llm.queries import read_table, whitened_embeddings
from macrotide.llm.spectrum import Spectrum, rank_one_update
from macrotide.llm.whitening import fit_whitening, identity_error, whiten
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_eigendecomposition(
    eigvals: np.ndarray, eigvecs: np.ndarray, matrix: np.ndarray, within: float = 1e-13
) -> None:
    assert (np.diff(eigvals) >= 0).all()
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() <= within
    assert (
        np.abs(eigvecs * eigvals @ eigvecs.T - matrix).max()
        <= within * np.abs(matrix).max()
    )


@pytest.mark.parametrize("seed", range(60))
def test_rank_one_update_is_accurate_for_repeated_clustered_and_graded_eigenvalues(
    seed,
):
    rng = np.random.default_rng(seed)
    size = rng.integers(1, 40)
    samples = rng.random(size)
    spectra = [
        0 * samples,
        np.floor(3 * samples),
        1 + 1e-13 * samples,
        10 ** (28 * samples - 20),
    ]
    eigvals, (eigvecs, _) = np.sort(spectra[seed % 4]), np.linalg.qr(
        rng.normal(size=(size, size))
    )
    scale = [1.0, rng.integers(0, 2, size), 10 ** rng.uniform(-18, 3, size)][seed % 3]
    update = eigvecs @ (rng.normal(size=size) * scale)
    assert_eigendecomposition(
        *rank_one_update(eigvals, eigvecs, update),
        eigvecs * eigvals @ eigvecs.T + np.outer(update, update),
    )


def test_eigenvectors_orthogonal_to_update_are_unchanged():
    eigvals, eigvecs = rank_one_update(
        np.array([1.0, 2.0, 9.0]), np.eye(3), np.array([0.0, 2.0, 0.0])
    )
    assert (
        eigvals.tolist() == pytest.approx([1, 6, 9])
        and (eigvecs[:, [0, 2]] == np.eye(3)[:, [0, 2]]).all()
    )


@pytest.mark.parametrize("block_rows", [1, 5, 100])
def test_block_updates_and_merge_match_centred_scatter_matrix_with_large_mean(
    block_rows,
):
    points = (
        np.random.default_rng(1).normal(size=(200, 12))
        + np.linspace(1e6, 1e6 + 9, 200)[:, None]
    )
    halves = [Spectrum.empty(), Spectrum.empty()]
    for start in range(0, 200, block_rows):
        halves[start // 100] = halves[start // 100].with_rows(
            points[start : start + block_rows]
        )
    merged = halves[0].merged(halves[1])
    assert merged.n == 200
    assert_eigendecomposition(
        merged.values, merged.axes, 200 * np.cov(points.T, bias=True), within=1e-9
    )


@pytest.mark.parametrize("partitions", [1, 40])
def test_fit_matches_direct_decomposition_with_heavily_duplicated_vector(
    frame, partitions
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 20)) @ rng.normal(size=(20, 20)) + 1e5
    points[::3] = points[0]
    df = frame(VECTORS_SCHEMA, enumerate(points.tolist())).repartition(partitions)
    model = fit_whitening(df, components=4, block_values=2000)
    variances, eigvecs = np.linalg.eigh(np.cov(points.T, bias=True))
    assert model.explained == pytest.approx(
        variances[::-1][:4] / variances.sum(), rel=1e-9
    )
    assert np.abs(model.axes.T @ eigvecs[:, ::-1][:, :4]) == pytest.approx(
        np.eye(4), abs=1e-9
    )
    assert (model.axes.max(axis=0) == np.abs(model.axes).max(axis=0)).all()
    assert identity_error(whiten(df, model), 4) < 1e-9
    assert identity_error(df.withColumnRenamed("embedding", "whitened"), 4) > 1


def test_handles_edge_case_vectors_and_column_name_collisions(
    frame, carries_extra_columns
):
    valid_rows = [(1, [3.0, 0.0, 0.0]), (None, [-3.0]), (3, []), (3, [])]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [1.0, math.inf]),
    ]
    df = (
        frame(VECTORS_SCHEMA, valid_rows + invalid_rows)
        .withColumn("vector", F.lit("x"))
        .repartition(3)
    )
    model = fit_whitening(df)
    assert (
        model.n == 4
        and model.variances == pytest.approx([4.5])
        and model.explained == pytest.approx([1])
    )
    whitened = dict(rows(whiten(df, model), "vec_id", "whitened"))
    assert [*whitened[1], *whitened[None], *whitened[3]] == pytest.approx(
        [2**0.5, -(2**0.5), 0]
    )
    assert [whitened[vec_id] for vec_id, _ in invalid_rows] == [None] * 4
    assert carries_extra_columns(df, lambda input_df: whiten(input_df, model))


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[0.1, 1e5 / 3]] * 7, [[], []]])
def test_zero_variance_yields_no_components(spark, frame, tmp_path, vectors):
    df = frame(VECTORS_SCHEMA, enumerate(vectors))
    model = fit_whitening(df)
    assert (model.n, len(model.variances)) == (len(vectors), 0)
    assert rows(whiten(df, model), "whitened") == [([],)] * len(vectors)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, tmp_path).isEmpty()


def test_whitens_data_with_equal_variances(frame):
    df = frame(VECTORS_SCHEMA, enumerate(np.vstack([np.eye(5), -np.eye(5)]).tolist()))
    assert identity_error(whiten(df, fit_whitening(df)), 5) < 1e-12


def test_max_covariance_error_for_high_dimensional_vectors_with_large_mean(frame):
    points = np.random.default_rng(3).normal(size=(300, 384)) + 1e6
    df = frame(
        "whitened array<double>", [(None,), *((point,) for point in points.tolist())]
    ).repartition(3)
    expected = np.abs(np.cov(points.T, bias=True) - np.eye(384)).max()
    assert identity_error(df, 384) == pytest.approx(expected, rel=1e-9)


def test_whitened_embeddings_query_on_sample_data(spark, corpus_dir):
    ids, vectors = zip(
        *rows(read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding"),
        strict=True,
    )
    points = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    variances, eigvecs = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    expected = (points - points.mean(axis=0)) @ eigvecs[:, :8] / np.sqrt(variances[:8])

    actual = (
        whitened_embeddings(spark, corpus_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(len(ids), 8)
        for name in actual.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert (actual["n"] == len(ids)).all() and actual["identity_error"].max() < 1e-12
    assert (
        actual["deviation"].T
        == ((len(ids) * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["explained"][0] == pytest.approx(
        variances[:8] / variances.sum(), rel=1e-11
    )
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-9
    )
