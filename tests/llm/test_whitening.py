"""Whitened vectors and eigenvectors against numpy's own."""

from __future__ import annotations

import numpy as np
import pytest

from digisales.llm import whitening


@pytest.mark.parametrize("spread", [[9, 4, 1, 0.5, 0.1, 0.01], [5, 5, 5, 2, 2, 1], [3, 1, 0, 0, 0, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0, 0]])
def test_eigenvectors_of_separate_close_and_equal_values(spread):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(spread) @ turn.T
    values, axes = whitening.leading_eigenvectors((matrix + matrix.T) / 2, 4)
    assert np.allclose(values, sorted(spread, reverse=True)[:4], atol=1e-13)
    assert np.allclose(axes @ axes.T, np.eye(4), atol=1e-12)
    assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-13)


@pytest.mark.parametrize("element", ["long", "double", "float"])
def test_whitened_matches_numpy(spark, element):
    r = np.random.default_rng(2)
    x = np.floor(r.standard_normal((300, 5)) @ r.standard_normal((5, 5)) * 100)
    x[:, 4] = x[:, 0]
    number = int if element == "long" else float
    rows = [(i, [number(v) for v in row], "own") for i, row in enumerate(x)]
    odd = [(900, None), (901, []), (902, [None] * 5), (903, [number(1)] * 3)]
    if element != "long":
        odd += [(904, [float("nan")] * 5), (905, [1.0, float("inf"), 0.0, 0.0, 0.0])]
    rows += [(*o, "own") for o in odd]
    vectors = spark.createDataFrame(rows, f"vec_id long, embedding array<{element}>, component string").repartition(4)
    found = whitening.whitened(vectors).collect()
    assert {v.component for v in found} == {1, 2, 3, 4} and len(found) == 1200
    white = np.zeros((300, 4))
    for v in found:
        white[v.vec_id, v.component - 1] = v.whitened
    assert np.allclose(white.T @ white / 300, np.eye(4), atol=1e-9)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    own = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(own), atol=1e-8)
    by_hand = ((x * 300 - x.sum(0)) ** 2).sum(1)
    assert all(v.deviation == by_hand[v.vec_id] and v.n == 300 and v.identity_error < 1e-9 for v in found)
    assert np.isclose(sum(v.explained for v in found if v.vec_id == 0), 1)


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(i, [s * 2**40, i]) for i, s in enumerate([1, -1, 1, -1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    assert {v.deviation for v in whitening.whitened(vectors).collect()} == {None}


def test_no_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).count() == 0
