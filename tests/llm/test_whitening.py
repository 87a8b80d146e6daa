"""Whitening agrees with plain linear algebra, also where eigenvalues repeat, vanish or vectors are odd."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from stagehand.llm import whitening
from stagehand.llm.jobs import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def by_elimination(matrix: list[list[int]]) -> list[int]:
    """Characteristic polynomial by the Faddeev-LeVerrier recurrence in whole numbers."""
    a = np.array(matrix, dtype=object)
    d = len(a)
    one = np.array([[int(i == j) for j in range(d)] for i in range(d)], dtype=object)
    out, m = [1], one
    for k in range(1, d + 1):
        am = a @ m
        c = -int(np.trace(am)) // k
        out.append(c)
        m = am + c * one
    return out[::-1]


@pytest.mark.parametrize("rank", [1, 3, 7])
def test_polynomial_and_roots_are_exact(spark, rank):
    draw = np.random.default_rng(rank)
    half = draw.integers(-9999, 9999, (rank, 7)).astype(object)
    matrix = half.T @ half
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == by_elimination(matrix.tolist())
    assert next(i for i, c in enumerate(found) if c) == 7 - rank
    roots, shift = whitening.greatest_roots(found, rank, int(np.trace(matrix)))
    expected = np.linalg.eigvalsh(matrix.astype(float))[::-1][:rank]
    assert np.allclose([r / 2**shift for r in roots], expected)


def expected_rows(rows: dict[int, list[float]], fit: np.ndarray, model: whitening.Whitening) -> None:
    """The model's components are eigenvectors of the fit's covariance, and whiten it."""
    covariance = np.cov(fit.T, bias=True)
    assert np.allclose(covariance @ model.axes, model.axes * model.variances, atol=1e-9 * np.trace(covariance))
    assert np.allclose(model.axes.T @ model.axes, np.eye(model.axes.shape[1]), atol=1e-14)
    assert np.allclose(model.explained, model.variances / np.trace(covariance))
    for i, values in rows.items():
        assert np.allclose(values, (fit[i] - fit.mean(axis=0)) @ model.axes / np.sqrt(model.variances))


def test_repeated_eigenvalues_get_separate_components(spark):
    corners = [[a, b, c] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-0.5, 0.5)]
    vectors = spark.createDataFrame([(i, v, "taken") for i, v in enumerate(corners)], SCHEMA)
    model = whitening.fit(vectors)
    rows: dict[int, list[float]] = {}
    for r in whitening.transform(vectors, model, ["vec_id"]).orderBy("vec_id", "component").collect():
        rows.setdefault(r.vec_id, []).append(r.whitened)
    expected_rows(rows, 256 * np.array(corners), model)
    assert model.identity_error < 1e-12 and model.variances[0] == model.variances[1] == 65536


def test_odd_vectors(spark, tmp_path):
    draw = random.Random(5)
    good = [[draw.gauss(0, s) for s in (3, 2, 1, 0.5, 0.1)] + [0.0] for _ in range(40)]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, None) for i, v in enumerate([*good, *good[:10], *odd])] + [(None, good[0], "x")]
    folder = f"{tmp_path}/embeddings.parquet"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(folder)
    found = whiten_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 4 * 51 and {r.n for r in found} == {40}
    grid = np.floor(256 * np.array(good, dtype=np.float32).astype(float)).astype(int)
    for r in found:
        i = (r.vec_id or 0) % 40
        assert r.deviation == ((40 * grid[i] - grid.sum(axis=0)) ** 2).sum()
    whole = np.array([[r.whitened for r in sorted((x for x in found if x.vec_id == i), key=lambda x: x.component)] for i in range(40)])
    assert np.allclose(np.cov(whole.T, bias=True), np.eye(4), atol=1e-9)


def test_distant_vectors_stay_exact(spark):
    rows = [(i, [float(x * 2**30), float(i)], None) for i, x in enumerate([1, -3, 5, 7, -11])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit(vectors)
    grid = np.array([[int(x) * 256 for x in v] for _, v, _ in rows], dtype=object)
    for r in whitening.transform(vectors, model, ["vec_id"]).collect():
        assert int(r.deviation) == ((5 * grid[r.vec_id] - grid.sum(axis=0)) ** 2).sum()


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None)] * 3, [(1, [math.nan], None)]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        assert whitening.transform(vectors, whitening.fit(vectors), ["vec_id"]).count() == 0
