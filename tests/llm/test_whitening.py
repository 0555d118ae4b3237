"""Exact spectra against numpy and known matrices; whitened vectors against a plain version, on rows made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vigilkit.llm import jobs, spectrum, whitening


def _spectrum(matrix, count):
    matrix = np.array(matrix).astype(object)
    residues = {p: spectrum.polynomial_modulo(matrix, p).tolist() for p in spectrum.primes_for(matrix)}
    polynomial = spectrum.combine(residues)
    roots, shift = spectrum.largest_roots(polynomial, count, int(matrix.trace()))
    return polynomial, [root / 2 ** shift for root in roots], spectrum.unit_eigenvectors(matrix, roots, shift)


@pytest.mark.parametrize("seed", range(4))
def test_spectrum_of_random_matrices(seed):
    data = np.random.default_rng(seed).integers(-9, 10, (12, 8))
    data[:, 3] = data[:, 1]  # one eigenvalue is zero
    matrix = data.T @ data
    polynomial, roots, vectors = _spectrum(matrix, 8)
    assert polynomial[-2:] == [-matrix.trace(), 1] and polynomial[0] == 0 and len(roots) == 7
    assert np.allclose(roots, np.linalg.eigvalsh(matrix)[:0:-1], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * roots, atol=1e-11) and np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-15)


def test_multiple_and_close_eigenvalues():
    polynomial, roots, vectors = _spectrum(np.diag([5, 3, 5, 0, 5]), 4)
    assert polynomial == [0, 375, -350, 120, -18, 1] and roots == [5, 5, 5, 3]
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-15) and np.allclose(vectors[[1, 3], :3], 0)
    huge = 10 ** 30
    _, _, vectors = _spectrum([[huge, 1, 0], [1, huge, 0], [0, 0, huge - 5]], 3)  # apart by 10^-30 of their size
    assert np.allclose(np.abs(vectors), [[.5 ** .5, .5 ** .5, 0], [.5 ** .5, .5 ** .5, 0], [0, 0, 1]], atol=1e-15)


def _write(spark, rows, path):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string").repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_whitened_embeddings_match_plain_ones(spark, tmp_path):
    chance = np.random.default_rng(3)
    data = (chance.normal(size=(400, 20)) @ np.diag(np.linspace(0.1, 4, 20)) + 1).astype(np.float32)
    data[200:300] = data[0]
    odd = [None, [], [None] * 20, [float("nan")] + [1.0] * 19, [float("inf")] + [1.0] * 19, [1.0] * 3]
    rows = [*((i, v.tolist(), "x") for i, v in enumerate(data)), *((1000 + i, v, "x") for i, v in enumerate(odd))]
    got = jobs.whitened_embeddings(spark, _write(spark, rows, tmp_path)).toPandas()
    points = np.floor(data.astype(float) * 64).astype(int) + 1_000_000
    fitted = np.unique(points, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[:3:-1], vectors[:, :3:-1]
    white = (points - sums / n) @ vectors / np.sqrt(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert len(got) == 400 * 16 and list(table.index) == list(range(400)) and list(table.columns) == list(range(1, 17))
    assert np.allclose(np.abs(table), np.abs(white), atol=1e-8) and set(got.n) == {n}
    first = got[got.component == 1].set_index("vec_id").sort_index()
    assert list(first.deviation) == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in points]
    assert np.allclose(got[got.vec_id == 7].sort_values("component").explained, values / np.cov(fitted.T, bias=True).trace(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(i, [x * 1e9, 1.0, x * x]) for i, x in enumerate((1.0, 2.0, 3.5, -7.25))] + [(None, [1e9, 1.0, 1.0]), (9, [1e300, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    model = whitening.fit(vectors, "v")
    got = whitening.transform(vectors, "id", "v", model).where("component = 1").collect()
    points = [[math.floor(64 * x) for x in v] for _, v in rows[:4]]
    sums = [sum(column) for column in zip(*points)]
    plain = [sum((4 * x - s) ** 2 for x, s in zip(point, sums)) for point in points]
    assert [int(r.deviation) for r in sorted(got, key=lambda r: (r.id is None, r.id))] == [*plain, plain[0]] and len(model.eigenvalues) == 2


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert jobs.whitened_embeddings(spark, _write(spark, rows, tmp_path)).collect() == []
