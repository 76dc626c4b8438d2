"""Whitening against NumPy's own eigenvectors. All vectors are made up."""

from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from roamledger.llm import charpoly, whitening


def test_polynomial_roots_and_components_of_a_known_matrix(spark):
    matrix = [[7, 0, 0, 0], [0, 7, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]]
    polynomial = charpoly.characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -17, 91, -147, 0]
    assert [charpoly.roots_above(polynomial, b) for b in (1, 3, 6, 7)] == [3, 2, 2, 0]
    shares, vectors = charpoly.top_components(spark, matrix, 4)
    assert shares == pytest.approx([7 / 17, 7 / 17, 3 / 17])
    assert np.allclose(vectors @ vectors.T, np.eye(3)) and np.allclose(np.abs(vectors[2]), [0, 0, 1, 0])


def test_polynomial_modulo_a_prime_needs_row_swaps():
    matrix = np.array([[0, 0, 2, 1], [0, 5, 1, 0], [2, 1, 0, 4], [1, 0, 4, 3]])
    want = np.rint(np.poly(matrix)).astype(int) % 10007
    assert charpoly.polynomial_modulo(matrix, 10007).tolist() == want.tolist()


def brute_force(rows, count):
    x = np.array([np.floor(np.array(v) * 256) for v in rows])
    fit = np.unique(x, axis=0)
    mean = fit.mean(0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    top = np.argsort(-values)[:count]
    n, s = len(fit), [int(v) for v in fit.sum(0)]
    deviation = [sum((n * int(a) - b) ** 2 for a, b in zip(v, s)) for v in x]
    return n, (x - mean) @ vectors[:, top] / np.sqrt(values[top]), values[top] / values.sum(), deviation


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    rows = (rng.standard_normal((300, 7)) * [3, 2, 1.5, 1, 0.5, 0.4, 0.1] + rng.standard_normal(7)).tolist()
    rows += rows[:40] * 3
    odd = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [float("nan")], [float("-inf")] + [0.0] * 6, [1.0, 2.0]]
    data = [(i, v, i) for i, v in enumerate(rows + odd)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, component int").repartition(5)
    model = whitening.fit_whitening(df, components=3)
    n, want, shares, deviation = brute_force(rows, 3)
    assert model.rows == n and model.identity_error < 1e-9
    got = {}
    for r in whitening.whiten(df, model).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    assert sorted(got) == list(range(len(rows)))
    assert all(int(got[i][1].deviation) == deviation[i] for i in got)
    mine = np.array([[got[i][c].whitened for c in (1, 2, 3)] for i in range(len(rows))])
    sign = np.sign((mine * want).sum(0))
    assert np.allclose(mine * sign, want, atol=1e-9)
    assert [got[0][c].explained for c in (1, 2, 3)] == pytest.approx(shares.tolist())


def test_very_large_entries_are_summed_exactly(spark):
    rows = [(0, [2.0 ** 50, 1.0]), (1, [-(2.0 ** 50), 2.0]), (2, [0.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(df)
    assert model.rows == 3 and model.sums == [0, 7 * 256]
    assert len(model.shares) == 2 and all(a >= b for a, b in pairwise(model.shares))
    found = {(r.vec_id, r.component): r for r in whitening.whiten(df, model).collect()}
    assert found[0, 1].deviation == Decimal((3 * 2 ** 58) ** 2 + (3 * 256 - 7 * 256) ** 2)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[0.5, 0.5]] * 3])
def test_vectors_without_variance_have_no_components(spark, rows):
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(df)
    assert model.shares == [] and whitening.whiten(df, model).count() == 0
