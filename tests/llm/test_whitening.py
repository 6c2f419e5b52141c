"""Whitened vectors against numpy's eigenvectors of the exact covariance."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from verdictflow.llm.whitening import leading_pairs, minres, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def expected(rows, width, components):
    kept = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, v in rows}
    n = len(kept)
    sums = [sum(v[k] for v in kept.values()) for k in range(width)]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in kept.items()}
    y = {i: np.array([float(Fraction(n * c - s, n)) for c, s in zip(v, sums)]) for i, v in kept.items()}
    m = np.array(list(y.values()))
    values, vectors = np.linalg.eigh(m.T @ m / n)
    return n, deviation, y, values[::-1][:components], vectors[:, ::-1][:, :components], np.trace(m.T @ m / n)


@pytest.mark.parametrize("width", [5, 64])
def test_matches_dense_eigenvectors(spark, width):
    draw = np.random.default_rng(3)
    good = [(i, (draw.standard_normal(width) * (1 + np.arange(width)) / width).tolist()) for i in range(300)]
    good += [(1_000 + i, good[0][1]) for i in range(100)]
    odd = [(-1, None), (-2, []), (-3, [None] * width), (-4, [float("nan")] * width), (-5, [float("inf")] * width),
           (-6, [0.0] * (width - 1)), (-7, [1e30] * width)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in good + odd], SCHEMA).repartition(5)
    n, deviation, y, values, vectors, trace = expected(good, width, 32)
    found = whiten(table).collect()
    assert len(found) == len(good) * min(width, 32)
    scores = {(r.vec_id, r.component): r for r in found}
    for k in range(min(width, 32)):
        sign = np.sign(scores[0, k + 1].whitened * (y[0] @ vectors[:, k]))
        for i, v in y.items():
            r = scores[i, k + 1]
            assert r.n == n and r.deviation == deviation[i] and r.identity_error < 1e-9
            assert abs(r.whitened * sign - v @ vectors[:, k] / np.sqrt(values[k])) < 1e-7
            assert abs(r.explained - values[k] / trace) < 1e-12


def test_large_space_needs_few_products():
    draw = np.random.default_rng(5)
    turn = np.linalg.qr(draw.standard_normal((400, 400)))[0]
    spectrum = 1 / np.arange(1, 401) ** 1.5
    matrix, products = (turn * spectrum) @ turn.T, []

    def times(block):
        products.append(block.shape[1])
        return matrix @ block

    values, vectors = leading_pairs(times, 400, 12)
    assert np.abs(values - spectrum[:12]).max() < 1e-14
    assert np.abs(np.abs((vectors * turn[:, :12]).sum(axis=0)) - 1).max() < 1e-12
    assert len(products) < 60


def test_minres_solves_indefinite_systems():
    draw = np.random.default_rng(6)
    a = draw.standard_normal((12, 12))
    a, right = a + a.T, draw.standard_normal((12, 3))
    assert np.abs(a @ minres(lambda t: a @ t, right, 12) - right).max() < 1e-8


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], None) for i in range(4)], SCHEMA)
    found = whiten(same).collect()
    assert len(found) == 8 and all((r.whitened, r.explained, r.deviation, r.identity_error) == (None, 0, 0, 0) for r in found)
    assert whiten(same.limit(0)).collect() == whiten(spark.createDataFrame([(1, None, None)], SCHEMA)).collect() == []
    line = spark.createDataFrame([(1, [0.0, 0.0], None), (2, [1.0, 1.0], None)], SCHEMA)
    found = {(r.vec_id, r.component): r.whitened for r in whiten(line).collect()}
    assert abs(abs(found[1, 1]) - 1) < 1e-12 and found[1, 2] is None
