"""Whitening against the eigenvectors and covariances that numpy finds."""

import numpy as np
import pytest

from mailframe.llm import whitening


def made(rng, eigenvalues):
    q = np.linalg.qr(rng.standard_normal((len(eigenvalues),) * 2))[0]
    return q, (q * eigenvalues) @ q.T


@pytest.mark.parametrize("eigenvalues", [
    np.arange(1, 65), np.geomspace(1e-9, 1e4, 30), np.r_[np.zeros(5), 1, 2, 3], np.r_[1, 1, 1, 5, 5, 9], np.r_[-3, -1, 1, 3], [2.5], [1, 1 + 1e-9]])
def test_components_are_eigenvectors(eigenvalues):
    eigenvalues = np.array(eigenvalues, float)
    _, a = made(np.random.default_rng(1), eigenvalues)
    a = (a + a.T) / 2
    found = whitening.largest_components(a, 8)
    top = np.sort(eigenvalues)[::-1][:8]
    assert np.abs(found.T @ found - np.eye(len(top))).max() < 1e-13
    assert np.abs(a @ found - found * top).max() < 1e-13 * np.abs(eigenvalues).max() * len(a)


def test_polar_factor_is_the_matrix_sign():
    values = np.r_[-4, -1e-7, 1e-5, 2, 30]
    q, a = made(np.random.default_rng(2), values)
    assert np.abs(whitening.polar_factor((a + a.T) / 2) - (q * np.sign(values)) @ q.T).max() < 1e-8


def table(spark, rows, tmp_path):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit("kept"))
    rows.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return whitening.whitened_embeddings(spark, str(tmp_path)).collect()


def test_rows_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    odd = [(500, None), (501, [None] * 12), (502, [float("nan")] * 12), (503, [float("inf")] + [0.0] * 11), (504, []), (505, [1.0])]
    got = table(spark, rows + odd, tmp_path)

    x = np.floor(np.array([v for _, v in rows], float) * 1024).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - sums / n) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 8 * n
    by_component = {c: sorted((r for r in got if r.component == c), key=lambda r: r.vec_id) for c in range(1, 9)}
    order = sorted(range(n), key=lambda i: rows[i][0])
    for c, found in by_component.items():
        assert [r.vec_id for r in found] == [rows[i][0] for i in order]
        assert [r.deviation for r in found] == [int(((n * x[i] - sums) ** 2).sum()) for i in order]
        w = np.array([r.whitened for r in found])
        assert min(np.abs(w - white[order, c - 1]).max(), np.abs(w + white[order, c - 1]).max()) < 1e-8
        assert found[0].explained == pytest.approx(values[::-1][c - 1] / values.sum())
    assert {r.n for r in got} == {n} and len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_vectors_without_spread_and_empty_tables(spark, tmp_path):
    assert table(spark, [], tmp_path / "none") == []
    assert table(spark, [(1, [1.0, 2.0])] * 3, tmp_path / "same") == []
    line = table(spark, [(i, [float(i), 1.0, 3e38]) for i in range(5)], tmp_path / "line")
    assert len(line) == 5 and {r.component for r in line} == {1}
    assert line[0].explained == pytest.approx(1)


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(1 << 31, np.zeros(2, np.int64), np.eye(2), np.ones(2), 2.0)
    assert model.deviation(np.array([[1, 0], [1, 1]])) == [1 << 62, None]
